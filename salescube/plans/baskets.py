"""Products bought together: frequent sets of products over the orders' baskets."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.sources import shared_work_dir


def frequent_sets(baskets: DataFrame, least_baskets: int = 2) -> DataFrame:
    """Rules given, product, baskets, confidence for all sets of products that enough baskets contain.

    ``baskets`` has a column ``items`` with distinct products. Sets grow by one product a step:
    only a set found in enough baskets goes on, with each basket's later products, so no basket
    is spread into all its subsets. The rows of a step are counted and joined by Spark, which
    keeps them on disk when they are many. ``given`` is what remains of a set without ``product``.
    """
    spark, work = baskets.sparkSession, shared_work_dir(baskets.sparkSession, "frequent-sets")
    items = baskets.schema["items"].dataType.simpleString()
    grown_schema, sets_schema = f"chosen {items}, later {items}, n bigint", f"chosen {items}, baskets bigint"
    baskets.groupBy(F.array_sort("items").alias("later")).agg(F.count("*").alias("n")).select(
        F.array().cast(items).alias("chosen"), "later", "n").write.parquet(f"{work}/grown-0")
    for size in itertools.count(1):
        grown = spark.read.schema(grown_schema).parquet(f"{work}/grown-{size - 1}")
        longer = grown.select("*", F.posexplode("later").alias("at", "item")).select(
            F.array_append("chosen", F.col("item")).alias("chosen"), F.slice("later", F.col("at") + 2, F.size("later")).alias("later"), "n")
        longer.groupBy("chosen").agg(F.sum("n").alias("baskets")).where(F.col("baskets") >= least_baskets).write.parquet(
            f"{work}/sets/products={size}")
        frequent = spark.read.schema(sets_schema).parquet(f"{work}/sets/products={size}")
        if frequent.isEmpty():
            break
        longer.where(F.size("later") > 0).join(frequent, "chosen", "left_semi").write.parquet(f"{work}/grown-{size}")

    sets = spark.read.schema(f"{sets_schema}, products int").parquet(f"{work}/sets")
    rules = sets.where("products > 1").select("chosen", "baskets", F.explode("chosen").alias("product")).select(
        F.array_remove("chosen", F.col("product")).alias("given"), "product", "baskets")
    return rules.join(sets.select(F.col("chosen").alias("given"), F.col("baskets").alias("n")), "given").select(
        "given", "product", "baskets", (F.col("baskets") / F.col("n")).alias("confidence"))


def products_bought_together(spark: SparkSession, base_path: str, least_baskets: int = 2) -> DataFrame:
    """How surely a product is bought with others, for every set of products in two or more orders."""
    orders = spark.read.parquet(f"{base_path}/orders.parquet").select(F.col("o_orderkey").alias("l_orderkey"))
    lines = spark.read.parquet(f"{base_path}/lineitem.parquet").select("l_orderkey", F.col("l_partkey").cast("bigint").alias("product"))
    baskets = lines.where("product IS NOT NULL").join(orders, "l_orderkey", "left_semi").groupBy("l_orderkey").agg(
        F.collect_set("product").alias("items"))
    rules, n_orders = frequent_sets(baskets.select("items"), least_baskets), orders.count()
    return rules.select(
        F.array_join(F.array_sort("given").cast("array<string>"), ",").alias("givenProducts"), "product", "baskets",
        (F.col("baskets") / F.lit(n_orders)).alias("support"), "confidence")


# Check SQL (DuckDB dialect): the same result by counting every subset of every basket, for the tests.
PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH RECURSIVE lines AS (
  SELECT DISTINCT l_orderkey AS o, CAST(l_partkey AS BIGINT) AS p FROM lineitem
  WHERE l_partkey IS NOT NULL AND l_orderkey IN (SELECT o_orderkey FROM orders)
),
subsets AS (
  SELECT o, [p] AS items, p AS last FROM lines
  UNION ALL
  SELECT s.o, list_append(s.items, l.p), l.p FROM subsets s JOIN lines l ON l.o = s.o AND l.p > s.last
),
frequent AS (SELECT items, count(*) AS n FROM subsets GROUP BY items HAVING count(*) >= 2),
rules AS (
  SELECT list_filter(items, lambda x: x <> product) AS given, product, n
  FROM (SELECT items, n, unnest(items) AS product FROM frequent WHERE len(items) > 1)
)
SELECT array_to_string(r.given, ',') AS givenProducts, r.product, r.n AS baskets,
  r.n / (SELECT count(*) FROM orders) AS support, r.n / f.n AS confidence
FROM rules r JOIN frequent f ON r.given = f.items
"""
