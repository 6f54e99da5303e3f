"""Jobs that look for sales that did not happen: silent stores and missing products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescube.functions import iso_day_number
from salescube.plans import reports
from salescube.plans.histories import CURRENT_TYPED_SQL, current_sales
from salescube.plans.inputs import _calendar, _store
from salescube.plans.loading import current_inputs

# Year whose assortment is compared by default.
DEFAULT_ASSORTMENT_YEAR = 2023


def day_of_date_id(spark: SparkSession, base_path: str) -> DataFrame:
    """The calendar day of each dateId; the earliest where the calendar names several."""
    days = _calendar(spark, base_path, keep=("calendardate",)).where("dateId IS NOT NULL")
    first = F.min(F.date_from_unix_date(iso_day_number("calendardate"))).alias("day")
    return days.groupBy("dateId").agg(first).where("day IS NOT NULL")


def silent_periods(stores: DataFrame, sold_days: DataFrame) -> DataFrame:
    """Longest runs of days without a sale: storeId, firstDay, lastDay.

    ``sold_days`` has a row for each storeId and day with a sale. The days run from the
    earliest to the latest of them, so a run may lie before a store's first sale, between
    two sales, after its last one, or be all days of a store that never sold.
    """
    span = sold_days.agg(F.min("day").alias("start"), F.max("day").alias("stop")).where("start IS NOT NULL")
    # A made-up sale on the day after the last one closes each store's last run.
    closing = stores.select("storeId").join(F.broadcast(span)).select("storeId", F.date_add("stop", 1).alias("day"), "start")
    days = sold_days.select("storeId", "day", F.lit(None).cast("date").alias("start")).union(closing)
    order = Window.partitionBy("storeId").orderBy("day")
    store_start = F.max("start").over(Window.partitionBy("storeId"))
    first = F.coalesce(F.date_add(F.lag("day").over(order), 1), store_start)
    runs = days.select("storeId", first.alias("firstDay"), F.date_sub("day", 1).alias("lastDay"))
    return runs.where("firstDay <= lastDay")


def store_silent_periods(spark: SparkSession, base_path: str) -> DataFrame:
    """Periods in which a store sold nothing, with what the country's other stores sold meanwhile.

    The silent store has no sales in its period, so the others' sales are the country's.
    Those are summed by day first, and each period looks up its days: the work grows with
    stores and days, not with sales, and no range join is needed.
    """
    stores = _store(spark, base_path).where("storeId IS NOT NULL").groupBy("storeId").agg(
        F.min(F.trim("country")).alias("country"))
    sales = current_sales(spark, base_path).where("salesUnits > 0").join(day_of_date_id(spark, base_path), "dateId")
    store_days = sales.join(stores, "storeId").groupBy("storeId", "country", "day").agg(
        F.sum("netSales").alias("net"), F.sum("salesUnits").alias("units"))
    country_days = store_days.groupBy("country", "day").agg(F.sum("net").alias("net"), F.sum("units").alias("units"))
    runs = silent_periods(stores, store_days.select("storeId", "day")).join(stores, "storeId")
    silent = runs.withColumn("day", F.explode(F.sequence("firstDay", "lastDay")))
    known = F.col("country").isNotNull()
    return silent.join(country_days, ["country", "day"], "left").groupBy("storeId", "firstDay", "lastDay", "country").agg(
        F.sum("net").alias("net"), F.sum("units").alias("units")
    ).select(
        "storeId", "firstDay", "lastDay", (F.datediff("lastDay", "firstDay") + 1).alias("days"), "country",
        F.when(known, F.round(F.coalesce("net", F.lit(0.0)), 2)).alias("othersNet"),
        F.when(known, F.coalesce("units", F.lit(0))).cast("bigint").alias("othersUnits"))


def assortment_gaps(spark: SparkSession, base_path: str, year: int = DEFAULT_ASSORTMENT_YEAR) -> DataFrame:
    """Products that at least half of a channel's stores sell but a store doesn't, with a carrier's average revenue.

    Each store of a channel meets the channel's common products only. At least half of
    these pairs are sold ones, so they are never more than twice the sold pairs.
    """
    rows = reports.enriched_from_inputs(current_inputs(spark, base_path)).where(F.col("year") == year).select(
        F.upper(F.trim("channel")).alias("channel"), "storeId", "productId", "netSales", "salesUnits"
    ).where("channel IS NOT NULL")
    pairs = rows.groupBy("channel", "storeId", "productId").agg(
        F.max(F.coalesce(F.col("salesUnits") > 0, F.lit(False))).alias("carried"),
        F.sum(F.coalesce("netSales", F.lit(0.0))).alias("net"))
    stores = pairs.select("channel", "storeId").distinct()
    sizes = stores.groupBy("channel").agg(F.count("*").alias("stores"))
    carried = pairs.where("carried")
    common = carried.groupBy("channel", "productId").agg(
        F.count("*").alias("carriers"), (F.sum("net") / F.count("*")).alias("missedNet")
    ).join(sizes, "channel").where("2 * carriers >= stores")
    return stores.join(common, "channel").join(carried, ["channel", "storeId", "productId"], "left_anti").select(
        "channel", "storeId", "productId", "stores", "carriers", "missedNet")


# Check SQL (DuckDB dialect) for these jobs: the same results stated independently, for the tests.
STORE_SILENT_PERIODS_SQL = f"""WITH {CURRENT_TYPED_SQL},
stores AS (SELECT storeId, min(trim(country, ' ')) AS country FROM typed_store WHERE storeId IS NOT NULL GROUP BY storeId),
days AS (SELECT dateId, min(TRY_CAST(calendardate AS DATE)) AS day FROM typed_calendar GROUP BY dateId),
lines AS (
  SELECT s.storeId, st.country, d.day, s.netSales, s.salesUnits
  FROM typed_sales s JOIN days d ON s.dateId = d.dateId JOIN stores st ON s.storeId = st.storeId WHERE s.salesUnits > 0
),
span AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM lines),
silent AS (
  SELECT st.storeId, st.country, span.day,
    span.day - CAST(row_number() OVER (PARTITION BY st.storeId ORDER BY span.day) AS INTEGER) AS run
  FROM stores st CROSS JOIN span
  WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.storeId = st.storeId AND l.day = span.day)
),
runs AS (
  SELECT storeId, any_value(country) AS country, min(day) AS firstDay, max(day) AS lastDay FROM silent GROUP BY storeId, run
),
totals AS (SELECT country, day, sum(netSales) AS net, sum(salesUnits) AS units FROM lines GROUP BY country, day)
SELECT r.storeId, r.firstDay, r.lastDay, CAST(r.lastDay - r.firstDay + 1 AS INTEGER) AS days, any_value(r.country) AS country,
  CASE WHEN any_value(r.country) IS NOT NULL THEN round(coalesce(sum(t.net), 0), 2) END AS othersNet,
  CASE WHEN any_value(r.country) IS NOT NULL THEN CAST(coalesce(sum(t.units), 0) AS BIGINT) END AS othersUnits
FROM runs r LEFT JOIN totals t ON r.country = t.country AND t.day BETWEEN r.firstDay AND r.lastDay
GROUP BY r.storeId, r.firstDay, r.lastDay
"""
ASSORTMENT_GAPS_SQL = f"""WITH {CURRENT_TYPED_SQL},
rows_of_year AS (
  SELECT upper(trim(channel, ' ')) AS channel, storeId, productId, netSales, salesUnits FROM enriched_sales
  WHERE year = {DEFAULT_ASSORTMENT_YEAR} AND channel IS NOT NULL
),
stores AS (SELECT DISTINCT channel, storeId FROM rows_of_year),
carried AS (SELECT DISTINCT channel, storeId, productId FROM rows_of_year WHERE salesUnits > 0),
common AS (
  SELECT c.channel, c.productId, count(DISTINCT c.storeId) AS carriers,
    sum(coalesce(r.netSales, 0)) / count(DISTINCT c.storeId) AS missedNet
  FROM carried c JOIN rows_of_year r ON r.channel = c.channel AND r.storeId = c.storeId AND r.productId = c.productId
  GROUP BY c.channel, c.productId
)
SELECT s.channel, s.storeId, m.productId, n.stores, m.carriers, m.missedNet
FROM common m JOIN stores s ON s.channel = m.channel
JOIN (SELECT channel, count(*) AS stores FROM stores GROUP BY channel) n ON n.channel = m.channel
WHERE 2 * m.carriers >= n.stores
  AND NOT EXISTS (SELECT 1 FROM carried c WHERE c.channel = s.channel AND c.storeId = s.storeId AND c.productId = m.productId)
"""
