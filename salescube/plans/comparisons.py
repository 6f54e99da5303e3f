"""Comparisons that explain revenue: year against year, and products within a year.

Two years are compared without a self-join. Totals are summed once; each total then
counts as this year's in its own year and as last year's in the next one, and both
meet in one aggregation over these few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescube.plans import reports
from salescube.plans.audits import null_safe_join
from salescube.sources.typed import TYPED_INPUTS_SQL

# Shares of the year's revenue at which classes A and B are full.
CLASS_A_SHARE = 0.8
CLASS_B_SHARE = 0.95
# Steps per factor e of revenue in which products are ranked.
RANKING_STEPS = 16


def beside_previous_year(totals: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Each measure with last year's value as ``prev_<measure>``, one row per year and keys.

    ``totals`` has one row per year and keys, without NULL measures. A year without
    rows of its own has NULL measures, one without rows the year before NULL ``prev_`` ones.
    """
    own = F.struct(
        F.col("year"), *[F.col(m) for m in measures], *[F.lit(None).cast("double").alias(f"prev_{m}") for m in measures]
    )
    following = F.struct(
        (F.col("year") + 1).alias("year"),
        *[F.lit(None).cast("double").alias(m) for m in measures],
        *[F.col(m).alias(f"prev_{m}") for m in measures],
    )
    both = totals.select(*keys, F.inline(F.array(own, following)))
    columns = [*measures, *[f"prev_{m}" for m in measures]]
    return both.groupBy("year", *keys).agg(*[F.sum(c).alias(c) for c in columns])


def _total(measure: str) -> F.Column:
    return F.sum(F.coalesce(F.col(measure).cast("double"), F.lit(0.0)))


def revenue_change_bridge(spark: SparkSession, base_path: str) -> DataFrame:
    """Each division's revenue change from the year before, split by its causes.

    A product sold in both years with positive units changes revenue by volume (more or
    fewer units at last year's price) and by price (the rest). Products without sales the
    year before or this year are new or dropped; what is left, such as products with
    returns only, is the other effect. The five effects add up to the change.
    """
    enriched = reports.load_enriched(spark, base_path).where(F.col("year").isNotNull())
    totals = enriched.groupBy("year", "division", "productId").agg(
        _total("netSales").alias("net"), _total("salesUnits").alias("units")
    )
    net, previous = F.col("net"), F.col("prev_net")
    at_old_price = F.col("units") * previous / F.col("prev_units")
    in_both = net.isNotNull() & previous.isNotNull()
    priced = in_both & (F.col("units") > 0) & (F.col("prev_units") > 0)
    effects = {
        "prevNet": previous,
        "volumeEffect": F.when(priced, at_old_price - previous),
        "priceEffect": F.when(priced, net - at_old_price),
        "newProducts": F.when(previous.isNull(), net),
        "droppedProducts": F.when(net.isNull(), -previous),
        "otherEffect": F.when(in_both & ~priced, net - previous),
        "net": net,
    }
    return (
        beside_previous_year(totals, ["division", "productId"], ["net", "units"])
        .groupBy("year", "division")
        .agg(
            *[F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in effects.items()],
            F.count("net").alias("_now"),
            F.count("prev_net").alias("_before"),
        )
        .where((F.col("_now") > 0) & (F.col("_before") > 0))
        .drop("_now", "_before")
    )


def like_for_like_growth(spark: SparkSession, base_path: str) -> DataFrame:
    """Revenue growth per country over the stores' months that traded in both years.

    A store's month counts only if the store also sold in that month of the year before,
    so openings and closures change nothing.
    """
    enriched = reports.load_enriched(spark, base_path, calendar_extra=("calendardate",))
    day = F.col("calendardate").try_cast("date")
    months = enriched.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), "storeId", F.trim("country").alias("country")
    ).agg(_total("netSales").alias("net"))
    comparable = beside_previous_year(months, ["month", "storeId", "country"], ["net"]).dropna(subset=["net", "prev_net"])
    stores = comparable.groupBy("year", "country", "storeId").agg(
        F.sum("net").alias("net"), F.sum("prev_net").alias("prevNet")
    )
    countries = stores.groupBy("year", "country").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("net").alias("net"), F.sum("prevNet").alias("prevNet")
    )
    growth = F.when(F.col("prevNet") != 0, (F.col("net") - F.col("prevNet")) / F.col("prevNet"))
    return countries.select("year", "country", "stores", "net", "prevNet", growth.alias("growth"))


def product_abc_classes(spark: SparkSession, base_path: str) -> DataFrame:
    """Each year's products with positive revenue, ranked and put into classes A, B and C.

    The products that carry the first 80% of the year's revenue are class A, those up to
    95% class B, the rest class C; the one that crosses a limit keeps the better class.
    Products are ranked within narrow steps of revenue, and every step starts from the
    count and revenue of the steps above it, so no task ranks a whole year.
    """
    enriched = reports.load_enriched(spark, base_path)
    products = (
        enriched.groupBy("year", "productId")
        .agg(F.round(F.sum("netSales"), 2).cast("decimal(28,2)").alias("net"))
        .where(F.col("net") > 0)
        .withColumn("_step", F.floor(F.log(F.col("net").cast("double")) * RANKING_STEPS))
    )
    above = Window.partitionBy("year").orderBy(F.col("_step").desc()).rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        products.groupBy("year", "_step")
        .agg(F.count(F.lit(1)).alias("_products"), F.sum("net").alias("_net"))
        .select(
            "year",
            "_step",
            F.coalesce(F.sum("_products").over(above), F.lit(0)).alias("_productsAbove"),
            F.coalesce(F.sum("_net").over(above), F.lit(0)).alias("_netAbove"),
            F.sum("_net").over(Window.partitionBy("year")).alias("_netOfYear"),
        )
    )
    within = Window.partitionBy("year", "_step").orderBy(F.col("net").desc(), "productId")
    up_to_here = F.col("_netAbove") + F.sum("net").over(within.rowsBetween(Window.unboundedPreceding, 0))

    def share(part: F.Column) -> F.Column:
        return F.round(part.cast("double") / F.col("_netOfYear").cast("double"), 6)

    ranked = null_safe_join(products, steps, ["year", "_step"]).select(
        "year",
        "productId",
        F.col("net").cast("double").alias("net"),
        (F.col("_productsAbove") + F.row_number().over(within)).cast("int").alias("position"),
        share(up_to_here).alias("cumulativeShare"),
        share(up_to_here - F.col("net")).alias("_before"),
    )
    abc_class = F.when(F.col("_before") < CLASS_A_SHARE, "A").when(F.col("_before") < CLASS_B_SHARE, "B").otherwise("C")
    return ranked.withColumn("abcClass", abc_class).drop("_before")


# Check SQL (DuckDB dialect) for these jobs: the same results stated independently, for the tests.
REVENUE_CHANGE_BRIDGE_SQL = f"""WITH {TYPED_INPUTS_SQL},
p AS (
  SELECT year, division, productId, sum(coalesce(netSales, 0.0)) AS net, CAST(sum(coalesce(salesUnits, 0)) AS DOUBLE) AS units
  FROM enriched_sales WHERE year IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT coalesce(c.year, q.year + 1) AS year, CASE WHEN c.year IS NULL THEN q.division ELSE c.division END AS division,
         c.net, c.units, q.net AS prevNet, q.units AS prevUnits,
         c.units > 0 AND q.units > 0 AS priced
  FROM p c FULL JOIN p q
    ON c.year = q.year + 1 AND c.division IS NOT DISTINCT FROM q.division AND c.productId = q.productId
)
SELECT year, division, sum(prevNet) AS prevNet,
       coalesce(sum((units - prevUnits) * prevNet / prevUnits) FILTER (WHERE priced), 0.0) AS volumeEffect,
       coalesce(sum(net - units * prevNet / prevUnits) FILTER (WHERE priced), 0.0) AS priceEffect,
       coalesce(sum(net) FILTER (WHERE prevNet IS NULL), 0.0) AS newProducts,
       coalesce(sum(-prevNet) FILTER (WHERE net IS NULL), 0.0) AS droppedProducts,
       coalesce(sum(net - prevNet) FILTER (WHERE NOT priced), 0.0) AS otherEffect,
       sum(net) AS net
FROM pairs GROUP BY year, division HAVING count(net) > 0 AND count(prevNet) > 0
"""
LIKE_FOR_LIKE_GROWTH_SQL = f"""WITH {TYPED_INPUTS_SQL},
months AS (
  SELECT year(CAST(calendardate AS DATE)) AS y, month(CAST(calendardate AS DATE)) AS m, storeId,
         trim(country) AS country, sum(coalesce(netSales, 0.0)) AS net
  FROM enriched_sales GROUP BY ALL
)
SELECT CAST(c.y AS INTEGER) AS year, c.country, count(DISTINCT c.storeId) AS stores, sum(c.net) AS net,
       sum(p.net) AS prevNet, CASE WHEN sum(p.net) <> 0 THEN (sum(c.net) - sum(p.net)) / sum(p.net) END AS growth
FROM months c JOIN months p
  ON p.y = c.y - 1 AND p.m = c.m AND p.storeId = c.storeId AND p.country IS NOT DISTINCT FROM c.country
GROUP BY c.y, c.country
"""
PRODUCT_ABC_CLASSES_SQL = f"""WITH {TYPED_INPUTS_SQL},
p AS (
  SELECT year, productId, CAST(round(sum(netSales), 2) AS DECIMAL(28, 2)) AS net
  FROM enriched_sales GROUP BY year, productId HAVING round(sum(netSales), 2) > 0
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY net DESC, productId) AS position,
         sum(net) OVER (PARTITION BY year ORDER BY net DESC, productId ROWS UNBOUNDED PRECEDING) AS upTo,
         sum(net) OVER (PARTITION BY year) AS total
  FROM p
)
SELECT year, productId, CAST(net AS DOUBLE) AS net, CAST(position AS INTEGER) AS position,
       round(CAST(upTo AS DOUBLE) / CAST(total AS DOUBLE), 6) AS cumulativeShare,
       CASE WHEN round(CAST(upTo - net AS DOUBLE) / CAST(total AS DOUBLE), 6) < 0.8 THEN 'A'
            WHEN round(CAST(upTo - net AS DOUBLE) / CAST(total AS DOUBLE), 6) < 0.95 THEN 'B' ELSE 'C' END AS abcClass
FROM r
"""
