"""Stored tables that answer questions by product without going through the sales again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.plans.coverage import day_of_date_id
from salescube.sources import SALES_TABLE, read_raw, replace_partitions, shared_work_dir, typed_sales
from salescube.sources.sinks import path_exists
from salescube.sources.typed import TYPED_INPUTS_SQL

# Sales lines that one bucket of the table by product holds on average.
LINES_A_BUCKET = 5_000_000
LEAST_BUCKETS = 8
SALES_BY_PRODUCT = "sales_by_product"
# Each summary has 2^14 counters: estimates are off by under 1 % as a rule.
SUMMARY_LOG2_COUNTERS = 14
DAILY_PRODUCTS_SCHEMA = "day DATE, products BINARY, month STRING"
# Months and lengths for which distinct products are reported by default.
FIRST_MONTH, LAST_MONTH, PERIOD_MONTHS = "2017-01-01", "2023-12-01", (1, 3, 12)


def store_sales_by_product(sales: DataFrame, table: str, path: str, buckets: int | None = None) -> None:
    """Write sales as a table in buckets by product, replacing the table if it exists.

    Lines are dealt to the tasks as the table deals them to its buckets, so a bucket is one
    sorted file. Joins and sums by product then read bucket by bucket, without a shuffle.
    """
    buckets = buckets or max(LEAST_BUCKETS, -(-sales.count() // LINES_A_BUCKET))
    (
        sales.repartition(buckets, "productId")
        .write.mode("overwrite")
        .bucketBy(buckets, "productId")
        .sortBy("productId")
        .option("path", path)
        .saveAsTable(table)
    )


def sales_table_by_product(spark: SparkSession, base_path: str) -> DataFrame:
    """All typed sales lines from a table stored by product, as read back."""
    sales = typed_sales(read_raw(spark, base_path, SALES_TABLE), keep=("loadedAt",))
    store_sales_by_product(sales, SALES_BY_PRODUCT, shared_work_dir(spark, "sales-by-product"))
    return spark.table(SALES_BY_PRODUCT)


def add_daily_products(spark: SparkSession, path: str, sold: DataFrame) -> None:
    """Add products (day, productId) to the stored summaries of their days.

    A summary is a sketch of the distinct products of a day. Summaries merge, and a product
    added twice changes nothing, so late and repeated lines can be added at any time. Only
    the months that have new lines are read and written again.
    """
    month = F.date_format("day", "yyyy-MM").alias("month")
    new = sold.groupBy("day").agg(F.hll_sketch_agg("productId", F.lit(SUMMARY_LOG2_COUNTERS)).alias("products"))
    new = new.select("day", "products", month)
    if path_exists(spark, path):
        stored = spark.read.schema(DAILY_PRODUCTS_SCHEMA).parquet(path)
        touched = sold.select(month).distinct()
        new = stored.join(touched, "month", "left_semi").select("day", "products", "month").union(new)
        new = new.groupBy("day", "month").agg(F.hll_union_agg("products").alias("products")).select("day", "products", "month")
        staged = shared_work_dir(spark, "daily-products")
        new.write.parquet(staged)
        new = spark.read.schema(DAILY_PRODUCTS_SCHEMA).parquet(staged)
    replace_partitions(new, path, ["month"])


def count_products(spark: SparkSession, path: str, periods: DataFrame) -> DataFrame:
    """``periods`` (with firstDay and lastDay) and the estimated distinct products sold in each.

    Reads the stored summaries alone. Each day's summary is merged into the periods that hold the day.
    """
    asked = periods.withColumn("day", F.explode(F.sequence("firstDay", "lastDay")))
    summaries = spark.read.schema(DAILY_PRODUCTS_SCHEMA).parquet(path).select("day", "products")
    merged = F.hll_sketch_estimate(F.hll_union_agg("products")).cast("double")
    return asked.join(summaries, "day", "left").groupBy(*periods.columns).agg(
        F.coalesce(merged, F.lit(0.0)).alias("estimatedProducts"))


def recent_months(spark: SparkSession) -> DataFrame:
    """Periods of 1, 3 and 12 months that end with each reported month."""
    months = spark.sql(f"SELECT explode(sequence(DATE'{FIRST_MONTH}', DATE'{LAST_MONTH}', INTERVAL 1 MONTH)) AS month")
    return months.select("month", F.explode(F.array(*map(F.lit, PERIOD_MONTHS))).alias("months")).select(
        F.date_format("month", "yyyy-MM").alias("lastMonth"), "months",
        F.expr("add_months(month, 1 - months)").alias("firstDay"), F.last_day("month").alias("lastDay"))


def products_sold_in_period(spark: SparkSession, base_path: str) -> DataFrame:
    """Distinct products sold in the last 1, 3 and 12 months of each month, from daily summaries."""
    sales = typed_sales(read_raw(spark, base_path, SALES_TABLE)).where("salesUnits > 0 AND productId IS NOT NULL")
    path = f"{shared_work_dir(spark, 'products-by-day')}/summaries"
    add_daily_products(spark, path, sales.join(day_of_date_id(spark, base_path), "dateId").select("day", "productId"))
    return count_products(spark, path, recent_months(spark)).select("lastMonth", "months", "estimatedProducts")


# Check SQL (DuckDB dialect) for the exact number of products; estimates lie within 5 % of it.
PRODUCTS_SOLD_IN_PERIOD_SQL = f"""WITH {TYPED_INPUTS_SQL},
days AS (SELECT dateId, min(TRY_CAST(calendardate AS DATE)) AS day FROM typed_calendar GROUP BY dateId),
sold AS (
  SELECT DISTINCT d.day, s.productId FROM typed_sales s JOIN days d ON s.dateId = d.dateId
  WHERE s.salesUnits > 0 AND s.productId IS NOT NULL
),
asked AS (
  SELECT CAST(month AS DATE) AS month, months
  FROM unnest(generate_series(DATE '2017-01-01', DATE '2023-12-01', INTERVAL 1 MONTH)) m(month), unnest([1, 3, 12]) l(months)
)
SELECT strftime(month, '%Y-%m') AS lastMonth, months, count(DISTINCT productId) AS products
FROM asked LEFT JOIN sold ON day >= month - to_months(months - 1) AND day < month + INTERVAL 1 MONTH
GROUP BY month, months
"""
SALES_TABLE_BY_PRODUCT_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT saleId, netSales, salesUnits, storeId, dateId, productId, loadedAt FROM typed_sales
"""
