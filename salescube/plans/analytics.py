"""Analyses built on the enriched sales lines and on the reports.

Rankings use window functions over already-aggregated rows; Spark pushes a
rank filter below the shuffle (a per-task group limit), so each task keeps only
its own top rows per group before the exchange. Week-by-week series (running
totals, moving averages, smoothing) work on the 52-week rows of each segment,
which are produced already clustered by segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescube.functions import SEGMENT, WEEKS, loaded_before_day_offset, normalized_label
from salescube.operators.weeks import fill_missing_weeks as fill_missing_weeks_of
from salescube.operators.weeks import week_pivot
from salescube.plans import reports
from salescube.plans.audits import null_safe_join
from salescube.plans.inputs import _calendar, _sales
from salescube.sources.typed import TYPED_INPUTS_SQL

LABELS = ["channel", "division", "gender", "category"]
# Weight of the newest week in exponential smoothing.
SMOOTHING_WEIGHT = 0.3
# Days after the sale day (exclusive, from 00:00 UTC) within which a line is on time.
ON_TIME_DAYS = 7


def _yearly(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.yearly_report(reports.load_enriched(spark, base_path))


def _dense(spark: SparkSession, base_path: str) -> DataFrame:
    return fill_missing_weeks_of(reports.load_enriched(spark, base_path), SEGMENT, ("netSales",))


def yoy_segment_growth(spark: SparkSession, base_path: str) -> DataFrame:
    """Year-over-year change of net revenue for each segment with a known year."""
    yearly = _yearly(spark, base_path).where(F.col("year").isNotNull())
    prev = yearly.select(*LABELS, (F.col("year") + 1).alias("year"), F.col("netSales").alias("prevNet"))
    joined = null_safe_join(yearly, prev, ["year", *LABELS], "left")
    growth = F.when(F.col("prevNet") != 0, (F.col("netSales") - F.col("prevNet")) / F.col("prevNet"))
    return joined.select(*SEGMENT, F.col("netSales").alias("net"), "prevNet", growth.alias("growth"))


def top_segments_per_year(spark: SparkSession, base_path: str, top: int = 10) -> DataFrame:
    """The segments ranked 1..``top`` by net revenue in each year (ties share a rank)."""
    yearly = _yearly(spark, base_path).where(F.col("year").isNotNull() & F.col("netSales").isNotNull())
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("netSales").desc()))
    return (
        yearly.select(*SEGMENT, "uniqueKey", F.col("netSales").alias("net"), rank.alias("rank"))
        .where(F.col("rank") <= top)
    )


def channel_mix_by_division(spark: SparkSession, base_path: str) -> DataFrame:
    """Each channel's share of a division's yearly revenue (channel normalised)."""
    enriched = reports.load_enriched(spark, base_path)
    totals = enriched.groupBy("year", "division", normalized_label("channel").alias("channel")).agg(
        F.sum("netSales").alias("net")
    )
    whole = F.sum("net").over(Window.partitionBy("year", "division"))
    return totals.select(
        "year", "division", "channel", "net", F.when(whole != 0, F.col("net") / whole).alias("share")
    )


def country_yearly_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Net revenue, units and selling stores per store country and year."""
    enriched = reports.load_enriched(spark, base_path)
    return enriched.groupBy(F.trim("country").alias("country"), "year").agg(
        F.sum("netSales").alias("net"),
        F.sum("salesUnits").cast("bigint").alias("units"),
        F.count_distinct("storeId").alias("stores"),
    )


def division_rollup(spark: SparkSession, base_path: str) -> DataFrame:
    """Yearly revenue by division, gender and category with every subtotal level.

    Lines are summed to the finest level first; only those few rows are repeated per level.
    """
    levels = ["year", "division", "gender", "category"]
    finest = reports.load_enriched(spark, base_path).groupBy(*levels).agg(
        F.sum("netSales").alias("net"), F.sum("salesUnits").cast("bigint").alias("units")
    )
    rolled = finest.rollup(*levels).agg(
        F.sum("net").alias("net"),
        F.sum("units").cast("bigint").alias("units"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 4).when(F.col("_gid") == 1, 3).when(F.col("_gid") == 3, 2).when(F.col("_gid") == 7, 1)
    )
    return rolled.where(F.col("_gid") != 15).select(
        level.alias("level"), "year", "division", "gender", "category", "net", "units"
    )


def store_yearly_ranking(spark: SparkSession, base_path: str) -> DataFrame:
    """Stores ranked by yearly net revenue within their country (NULL net last)."""
    enriched = reports.load_enriched(spark, base_path)
    totals = enriched.groupBy("year", F.trim("country").alias("country"), "storeId").agg(F.sum("netSales").alias("net"))
    rank = F.rank().over(Window.partitionBy("year", "country").orderBy(F.col("net").desc_nulls_last()))
    return totals.select("year", "country", "storeId", "net", rank.alias("rank"))


def best_sellers_per_week(spark: SparkSession, base_path: str, top: int = 5) -> DataFrame:
    """The ``top`` products by units in each year and season week (ties share a rank)."""
    enriched = reports.load_enriched(spark, base_path)
    units = enriched.groupBy("year", "weekTag", "productId").agg(
        F.sum(F.coalesce(F.col("salesUnits"), F.lit(0))).cast("bigint").alias("units")
    )
    rank = F.rank().over(Window.partitionBy("year", "weekTag").orderBy(F.col("units").desc()))
    return units.select("year", "weekTag", "productId", "units", rank.alias("rank")).where(F.col("rank") <= top)


def average_selling_price(spark: SparkSession, base_path: str) -> DataFrame:
    """Average net price per unit for each segment, over lines with both measures."""
    enriched = reports.load_enriched(spark, base_path).where(
        F.col("netSales").isNotNull() & F.col("salesUnits").isNotNull()
    )
    totals = enriched.groupBy(*SEGMENT).agg(
        F.sum("netSales").alias("net"), F.sum("salesUnits").cast("bigint").alias("units")
    )
    return totals.select(*SEGMENT, "net", "units", F.when(F.col("units") != 0, F.col("net") / F.col("units")).alias("price"))


def returns_by_segment(spark: SparkSession, base_path: str) -> DataFrame:
    """Returned units and refunded revenue per segment with at least one return."""
    enriched = reports.load_enriched(spark, base_path)
    is_return = (F.col("salesUnits") < 0) | (F.col("netSales") < 0)
    totals = enriched.groupBy(*SEGMENT).agg(
        F.count(F.when(is_return, True)).alias("returnRows"),
        F.count(F.lit(1)).alias("_rows"),
        (-F.coalesce(F.sum(F.when(F.col("salesUnits") < 0, F.col("salesUnits"))), F.lit(0))).cast("bigint").alias(
            "returnedUnits"
        ),
        (-F.coalesce(F.sum(F.when(F.col("netSales") < 0, F.col("netSales"))), F.lit(0.0))).alias("refunded"),
    )
    return totals.where(F.col("returnRows") > 0).select(
        *SEGMENT, "returnRows", "returnedUnits", "refunded", (F.col("returnRows") / F.col("_rows")).alias("returnShare")
    )


def _segment_weeks() -> Window:
    return Window.partitionBy(*SEGMENT).orderBy("weekNumber")


def cumulative_weekly_net(spark: SparkSession, base_path: str) -> DataFrame:
    """Running year-to-date net revenue per segment across the 52 weeks."""
    dense = _dense(spark, base_path)
    running = F.sum("netSales").over(_segment_weeks().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dense.select(*SEGMENT, "weekNumber", F.col("netSales").alias("weekNet"), running.alias("cumulativeNet"))


def moving_average_4_weeks(spark: SparkSession, base_path: str) -> DataFrame:
    """Trailing four-week average of weekly net revenue (fewer weeks at the start)."""
    dense = _dense(spark, base_path)
    avg4 = F.avg("netSales").over(_segment_weeks().rowsBetween(-3, Window.currentRow))
    return dense.select(*SEGMENT, "weekNumber", avg4.alias("avg4"))


def smoothed_weekly_net(spark: SparkSession, base_path: str, weight: float = SMOOTHING_WEIGHT) -> DataFrame:
    """Exponentially smoothed weekly net revenue per segment.

    The recursion runs over each segment's 52-cell array with ``aggregate``,
    inside the JVM, on the pivoted row of the segment.
    """
    enriched = reports.load_enriched(spark, base_path)
    pivoted = week_pivot(enriched, SEGMENT, {"netSales": F.col("netSales")})
    cells = F.array(*[F.coalesce(F.col(f"netSales_W{n}"), F.lit(0.0)) for n in range(1, WEEKS + 1)])
    smoothed = F.aggregate(
        F.slice(cells, 2, WEEKS - 1),
        F.array(F.element_at(cells, 1)),
        lambda acc, x: F.concat(acc, F.array(F.lit(weight) * x + F.lit(1.0 - weight) * F.element_at(acc, -1))),
    )
    return pivoted.select(*SEGMENT, F.posexplode(smoothed).alias("_pos", "smoothed")).select(
        *SEGMENT, (F.col("_pos") + 1).alias("weekNumber"), "smoothed"
    )


def weeks_without_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """How many of the 52 weeks each segment had no sale line."""
    enriched = reports.load_enriched(spark, base_path)
    weeks = enriched.groupBy(*SEGMENT).agg(F.count_distinct("weekTag").cast("int").alias("weeksWithSales"))
    return weeks.select(*SEGMENT, "weeksWithSales", (F.lit(WEEKS) - F.col("weeksWithSales")).alias("emptyWeeks"))


def product_first_sale(spark: SparkSession, base_path: str) -> DataFrame:
    """Each product's earliest day with a sale, that day's year and its line count."""
    sales = _sales(spark, base_path).where(F.col("productId").isNotNull())
    days = (
        _calendar(spark, base_path).where(F.col("dateId").isNotNull()).groupBy("dateId").agg(F.min("year").alias("year"))
    )
    per_day = sales.join(days, "dateId").groupBy("productId", "dateId").agg(
        F.count(F.lit(1)).alias("lines"), F.first("year").alias("year")
    )
    first = per_day.groupBy("productId").agg(F.min(F.struct("dateId", "year", "lines")).alias("_f"))
    return first.select(
        "productId",
        F.col("_f.dateId").alias("firstDateId"),
        F.col("_f.year").alias("firstYear"),
        F.col("_f.lines").alias("lines"),
    )


def segment_week_anomalies(spark: SparkSession, base_path: str, threshold: float = 3.0) -> DataFrame:
    """Segment weeks whose net revenue lies over ``threshold`` deviations from the segment's mean."""
    dense = _dense(spark, base_path)
    segment = Window.partitionBy(*SEGMENT)
    stats = dense.select(
        *SEGMENT,
        "weekNumber",
        "netSales",
        F.avg("netSales").over(segment).alias("mean"),
        F.stddev_pop("netSales").over(segment).alias("_dev"),
    )
    return stats.where(
        (F.col("_dev") > 0) & (F.abs(F.col("netSales") - F.col("mean")) > F.lit(threshold) * F.col("_dev"))
    ).select(*SEGMENT, "weekNumber", "netSales", "mean", ((F.col("netSales") - F.col("mean")) / F.col("_dev")).alias("z"))


def channel_week_totals(spark: SparkSession, base_path: str) -> DataFrame:
    """Revenue and units per normalised channel, year and season week."""
    enriched = reports.load_enriched(spark, base_path)
    return enriched.groupBy("year", normalized_label("channel").alias("channel"), "weekTag").agg(
        F.sum("netSales").alias("net"), F.sum("salesUnits").cast("bigint").alias("units")
    )


def store_week_totals(spark: SparkSession, base_path: str) -> DataFrame:
    """Revenue, units and lines per known store, year and season week."""
    enriched = reports.load_enriched(spark, base_path)
    return enriched.groupBy("storeId", "year", "weekTag").agg(
        F.sum("netSales").alias("net"),
        F.sum("salesUnits").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def late_sales_restatement(spark: SparkSession, base_path: str, on_time_days: int = ON_TIME_DAYS) -> DataFrame:
    """How much lines landing late change each segment's weekly revenue."""
    enriched = reports.load_enriched(spark, base_path, sales_extra=("loadedAt",), calendar_extra=("calendardate",))
    on_time = loaded_before_day_offset("loadedAt", "calendardate", on_time_days)
    return enriched.groupBy(*SEGMENT, "weekTag").agg(
        F.coalesce(F.sum(F.when(on_time, F.col("netSales"))), F.lit(0.0)).alias("onTimeNet"),
        F.coalesce(F.sum("netSales"), F.lit(0.0)).alias("allNet"),
        F.count(F.when(~on_time, True)).alias("lateRows"),
    )


# Check SQL (DuckDB dialect) for the analyses: the same results stated independently, for the tests.
_SEG = "year, channel, division, gender, category"
_YEARLY_CTE = f"""yearly AS (
  SELECT {_SEG}, uniqueKey, sum(netSales) AS net FROM enriched_sales GROUP BY {_SEG}, uniqueKey
)"""
YOY_SEGMENT_GROWTH_SQL = f"""WITH {TYPED_INPUTS_SQL},
yearly AS (SELECT {_SEG}, sum(netSales) AS net FROM enriched_sales GROUP BY {_SEG})
SELECT y.year, y.channel, y.division, y.gender, y.category, y.net, p.net AS prevNet,
       CASE WHEN p.net <> 0 THEN (y.net - p.net) / p.net END AS growth
FROM yearly y LEFT JOIN yearly p
  ON p.year = y.year - 1 AND p.channel IS NOT DISTINCT FROM y.channel AND p.division IS NOT DISTINCT FROM y.division
 AND p.gender IS NOT DISTINCT FROM y.gender AND p.category IS NOT DISTINCT FROM y.category
WHERE y.year IS NOT NULL
"""
TOP_SEGMENTS_PER_YEAR_SQL = f"""WITH {TYPED_INPUTS_SQL}, {_YEARLY_CTE}
SELECT * FROM (
  SELECT {_SEG}, uniqueKey, net, CAST(rank() OVER (PARTITION BY year ORDER BY net DESC) AS INTEGER) AS rank
  FROM yearly WHERE year IS NOT NULL AND net IS NOT NULL
) WHERE rank <= 10
"""
CHANNEL_MIX_BY_DIVISION_SQL = f"""WITH {TYPED_INPUTS_SQL},
t AS (SELECT year, division, upper(trim(channel)) AS channel, sum(netSales) AS net FROM enriched_sales GROUP BY 1, 2, 3)
SELECT year, division, channel, net,
       CASE WHEN sum(net) OVER (PARTITION BY year, division) <> 0 THEN net / sum(net) OVER (PARTITION BY year, division) END
         AS share
FROM t
"""
COUNTRY_YEARLY_SALES_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT trim(country) AS country, year, sum(netSales) AS net, CAST(sum(salesUnits) AS BIGINT) AS units,
       count(DISTINCT storeId) AS stores
FROM enriched_sales GROUP BY 1, 2
"""
DIVISION_ROLLUP_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT 4 AS level, year, division, gender, category, sum(netSales) AS net, CAST(sum(salesUnits) AS BIGINT) AS units
FROM enriched_sales GROUP BY year, division, gender, category
UNION ALL SELECT 3, year, division, gender, NULL, sum(netSales), CAST(sum(salesUnits) AS BIGINT)
FROM enriched_sales GROUP BY year, division, gender
UNION ALL SELECT 2, year, division, NULL, NULL, sum(netSales), CAST(sum(salesUnits) AS BIGINT)
FROM enriched_sales GROUP BY year, division
UNION ALL SELECT 1, year, NULL, NULL, NULL, sum(netSales), CAST(sum(salesUnits) AS BIGINT)
FROM enriched_sales GROUP BY year
"""
STORE_YEARLY_RANKING_SQL = f"""WITH {TYPED_INPUTS_SQL},
t AS (SELECT year, trim(country) AS country, storeId, sum(netSales) AS net FROM enriched_sales GROUP BY 1, 2, 3)
SELECT year, country, storeId, net,
       CAST(rank() OVER (PARTITION BY year, country ORDER BY net DESC NULLS LAST) AS INTEGER) AS rank
FROM t
"""
BEST_SELLERS_PER_WEEK_SQL = f"""WITH {TYPED_INPUTS_SQL},
t AS (SELECT year, weekTag, productId, CAST(sum(coalesce(salesUnits, 0)) AS BIGINT) AS units
      FROM enriched_sales GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT year, weekTag, productId, units,
         CAST(rank() OVER (PARTITION BY year, weekTag ORDER BY units DESC) AS INTEGER) AS rank
  FROM t
) WHERE rank <= 5
"""
AVERAGE_SELLING_PRICE_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT {_SEG}, sum(netSales) AS net, CAST(sum(salesUnits) AS BIGINT) AS units,
       CASE WHEN sum(salesUnits) <> 0 THEN sum(netSales) / sum(salesUnits) END AS price
FROM enriched_sales WHERE netSales IS NOT NULL AND salesUnits IS NOT NULL GROUP BY {_SEG}
"""
RETURNS_BY_SEGMENT_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT {_SEG}, count(*) FILTER (WHERE salesUnits < 0 OR netSales < 0) AS returnRows,
       CAST(-coalesce(sum(salesUnits) FILTER (WHERE salesUnits < 0), 0) AS BIGINT) AS returnedUnits,
       -coalesce(sum(netSales) FILTER (WHERE netSales < 0), 0.0) AS refunded,
       count(*) FILTER (WHERE salesUnits < 0 OR netSales < 0) / count(*) AS returnShare
FROM enriched_sales GROUP BY {_SEG}
HAVING count(*) FILTER (WHERE salesUnits < 0 OR netSales < 0) > 0
"""
_DENSE_CTE = f"""segment_weeks AS (
  SELECT {_SEG}, weekNumber, sum(netSales) AS net FROM enriched_sales GROUP BY ALL
),
segments AS (SELECT DISTINCT {_SEG} FROM enriched_sales),
dense AS (
  SELECT s.year, s.channel, s.division, s.gender, s.category, CAST(w.n AS INTEGER) AS weekNumber,
         coalesce(t.net, 0.0) AS netSales
  FROM segments s CROSS JOIN range(1, 53) w(n)
  LEFT JOIN segment_weeks t ON s.year IS NOT DISTINCT FROM t.year AND s.channel IS NOT DISTINCT FROM t.channel
   AND s.division IS NOT DISTINCT FROM t.division AND s.gender IS NOT DISTINCT FROM t.gender
   AND s.category IS NOT DISTINCT FROM t.category AND t.weekNumber = w.n
)"""
CUMULATIVE_WEEKLY_NET_SQL = f"""WITH {TYPED_INPUTS_SQL}, {_DENSE_CTE}
SELECT {_SEG}, weekNumber, netSales AS weekNet,
       sum(netSales) OVER (PARTITION BY {_SEG} ORDER BY weekNumber ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulativeNet
FROM dense
"""
MOVING_AVERAGE_4_WEEKS_SQL = f"""WITH {TYPED_INPUTS_SQL}, {_DENSE_CTE}
SELECT {_SEG}, weekNumber,
       avg(netSales) OVER (PARTITION BY {_SEG} ORDER BY weekNumber ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS avg4
FROM dense
"""
SEGMENT_WEEK_ANOMALIES_SQL = f"""WITH {TYPED_INPUTS_SQL}, {_DENSE_CTE},
stats AS (
  SELECT *, avg(netSales) OVER (PARTITION BY {_SEG}) AS mean, stddev_pop(netSales) OVER (PARTITION BY {_SEG}) AS dev
  FROM dense
)
SELECT {_SEG}, weekNumber, netSales, mean, (netSales - mean) / dev AS z
FROM stats WHERE dev > 0 AND abs(netSales - mean) > 3 * dev
"""
WEEKS_WITHOUT_SALES_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT {_SEG}, CAST(count(DISTINCT weekTag) AS INTEGER) AS weeksWithSales,
       CAST(52 - count(DISTINCT weekTag) AS INTEGER) AS emptyWeeks
FROM enriched_sales GROUP BY {_SEG}
"""
PRODUCT_FIRST_SALE_SQL = f"""WITH {TYPED_INPUTS_SQL},
days AS (SELECT dateId, min(year) AS year FROM typed_calendar WHERE dateId IS NOT NULL GROUP BY dateId),
per_day AS (
  SELECT s.productId, s.dateId, count(*) AS lines, any_value(d.year) AS year
  FROM typed_sales s JOIN days d ON s.dateId = d.dateId WHERE s.productId IS NOT NULL GROUP BY 1, 2
)
SELECT productId, min(dateId) AS firstDateId, arg_min_null(year, dateId) AS firstYear, arg_min_null(lines, dateId) AS lines
FROM per_day GROUP BY productId
"""
CHANNEL_WEEK_TOTALS_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT year, upper(trim(channel)) AS channel, weekTag, sum(netSales) AS net, CAST(sum(salesUnits) AS BIGINT) AS units
FROM enriched_sales GROUP BY 1, 2, 3
"""
STORE_WEEK_TOTALS_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT storeId, year, weekTag, sum(netSales) AS net, CAST(sum(salesUnits) AS BIGINT) AS units, count(*) AS lines
FROM enriched_sales GROUP BY 1, 2, 3
"""
LATE_SALES_RESTATEMENT_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT {_SEG}, weekTag,
       coalesce(sum(netSales) FILTER (WHERE CAST(loadedAt AS DATE) < CAST(calendardate AS DATE) + 7), 0.0) AS onTimeNet,
       coalesce(sum(netSales), 0.0) AS allNet,
       count(*) FILTER (WHERE NOT (CAST(loadedAt AS DATE) < CAST(calendardate AS DATE) + 7)) AS lateRows
FROM enriched_sales GROUP BY {_SEG}, weekTag
"""
