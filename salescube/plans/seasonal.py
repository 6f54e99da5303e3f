"""Week-of-year views, forecasts and store profiles built on the weekly series."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescube.functions import WEEKS
from salescube.operators.seasons import infer_seasons
from salescube.operators.weeks import dense_weeks, week_pivot
from salescube.plans import reports
from salescube.plans.audits import null_safe_join
from salescube.plans.inputs import _calendar
from salescube.sources import calendar_week_tags, shared_work_dir
from salescube.plans.report_jobs import _KEY_SQL, _SEGMENT_SQL, _WEEK_CELLS_NET_FILLED, _WEEK_CELLS_UNITS
from salescube.sources.typed import TYPED_INPUTS_SQL

LABELS = ["channel", "division", "gender", "category"]
# Number of store groups the clustering forms.
STORE_CLUSTERS = 4
# Past years whose weeks feed the forecast.
FORECAST_HISTORY_YEARS = 3


def calendar_season_inference(spark: SparkSession, base_path: str) -> DataFrame:
    """Each calendar day's inferred season and week of the year."""
    return infer_seasons(calendar_week_tags(_calendar(spark, base_path)))


def weekly_sales_report_week_of_year(spark: SparkSession, base_path: str) -> DataFrame:
    """Weekly documents keyed by inferred week of the year instead of week of the season.

    Enriched lines are joined to the inferred weeks on day and year; days whose
    week of the year is not inferred or falls outside 1-52 are dropped.
    """
    enriched = reports.load_enriched(spark, base_path)
    weeks = (
        calendar_season_inference(spark, base_path)
        .where(F.col("weekOfYear").between(1, WEEKS))
        .select("dateId", "year", "weekOfYear")
    )
    by_year_week = enriched.drop("weekNumber").join(weeks, ["dateId", "year"]).withColumnRenamed(
        "weekOfYear", "weekNumber"
    )
    return reports.weekly_rows(by_year_week)


def lines_by_week_of_year(spark: SparkSession, base_path: str) -> DataFrame:
    """Enriched sales lines with the week of the calendar year as ``weekNumber``.

    Days 1 to 7 of a year are week 1; week 52 also takes the last day or two, so
    every day of the year is in one of the 52 weeks.
    """
    enriched = reports.load_enriched(spark, base_path, calendar_extra=("calendardate",))
    week = F.least(F.lit(WEEKS), F.ceil(F.dayofyear(F.col("calendardate").try_cast("date")) / 7))
    return enriched.withColumn("weekNumber", week.cast("int"))


def label_week_totals(spark: SparkSession, base_path: str) -> DataFrame:
    """Net revenue per segment labels, year and week of the year, kept as a table.

    Forecast and backtest read this small table several times and the sales once.
    """
    path = shared_work_dir(spark, "label-weeks")
    lines = lines_by_week_of_year(spark, base_path).where(F.col("year").isNotNull())
    lines.groupBy(*LABELS, "year", "weekNumber").agg(
        F.coalesce(F.sum("netSales"), F.lit(0.0)).alias("netSales")
    ).write.parquet(path)
    return spark.read.parquet(path)


def weekly_net_forecast(spark: SparkSession, base_path: str, history_years: int = FORECAST_HISTORY_YEARS) -> DataFrame:
    """Next year's weekly net revenue per segment labels, from the same week of past years.

    The forecast of each (channel, division, gender, category) is the latest year's
    revenue, spread over the weeks as the revenue of the last ``history_years`` years was.
    Labels with no revenue in the latest year are forecast at zero, so a product line
    that stopped selling drops out, and a new line needs no more than one year.
    """
    return forecast_weeks(label_week_totals(spark, base_path), history_years)


def forecast_weeks(totals: DataFrame, history_years: int = FORECAST_HISTORY_YEARS) -> DataFrame:
    """The weekly forecast of the year after the newest year in ``totals``.

    ``totals`` has net revenue per segment labels, year and week. The newest year is a
    scalar subquery, so no value passes through the driver.
    """
    recent = (
        totals.withColumn("lastYear", totals.select(F.max("year")).scalar())
        .where(F.col("year") > F.col("lastYear") - history_years)
        .withColumn("sold", F.greatest("netSales", F.lit(0.0)))  # weeks of returns have no share
    )
    pivoted = week_pivot(recent, [*LABELS, "lastYear"], {"sold": F.col("sold")})
    dense = dense_weeks(pivoted, [*LABELS, "lastYear"], ["sold"])
    level = recent.groupBy(*LABELS).agg(
        F.sum("sold").alias("_allSold"),
        F.sum(F.when(F.col("year") == F.col("lastYear"), F.col("netSales"))).alias("_latest"),
    )
    forecast = F.when(F.col("_latest") > 0, F.col("_latest") * F.col("sold") / F.col("_allSold")).otherwise(F.lit(0.0))
    return null_safe_join(dense, level, LABELS).select(
        *LABELS,
        (F.col("lastYear") + 1).cast("int").alias("forecastYear"),
        F.col("weekNumber").cast("int").alias("weekNumber"),
        forecast.alias("forecastNet"),
    )


def weekly_net_forecast_backtest(
    spark: SparkSession, base_path: str, history_years: int = FORECAST_HISTORY_YEARS
) -> DataFrame:
    """How well the weekly forecast would have predicted the newest year.

    The forecast is built from the years before the newest one and compared, week by
    week, with that year's net revenue. One row per segment labels with a forecast or
    with sales in the newest year, where labels that first sold in it have a forecast of
    zero: the summed absolute error of the forecast and, as a baseline, of repeating the
    previous year's same week.
    """
    return score_forecast(label_week_totals(spark, base_path), history_years)


def score_forecast(totals: DataFrame, history_years: int = FORECAST_HISTORY_YEARS) -> DataFrame:
    """The backtest over net revenue per segment labels, year and week."""
    dated = totals.withColumn("_newest", totals.select(F.max("year")).scalar())
    age = F.col("_newest") - F.col("year")
    forecast = forecast_weeks(dated.where(age > 0).drop("_newest"), history_years)
    sold = dated.where(age <= 1).select(
        *LABELS,
        "weekNumber",
        F.lit(0.0).alias("forecastNet"),
        F.when(age == 0, F.col("netSales")).otherwise(F.lit(0.0)).alias("actual"),
        F.when(age == 1, F.col("netSales")).otherwise(F.lit(0.0)).alias("previous"),
        F.col("_newest").alias("backtestYear"),
    )
    predicted = forecast.select(
        *LABELS,
        "weekNumber",
        "forecastNet",
        F.lit(0.0).alias("actual"),
        F.lit(0.0).alias("previous"),
        F.col("forecastYear").alias("backtestYear"),
    )
    weeks = sold.unionByName(predicted).groupBy(*LABELS, "weekNumber").agg(
        F.max("backtestYear").alias("backtestYear"), *[F.sum(c).alias(c) for c in ("forecastNet", "actual", "previous")]
    )
    return weeks.groupBy(*LABELS).agg(
        F.max("backtestYear").alias("backtestYear"),
        F.sum("actual").alias("actualNet"),
        F.sum("forecastNet").alias("forecastNet"),
        F.sum(F.abs(F.col("forecastNet") - F.col("actual"))).alias("absError"),
        F.sum(F.abs(F.col("previous") - F.col("actual"))).alias("lastYearAbsError"),
    )


def store_week_profile(spark: SparkSession, base_path: str) -> DataFrame:
    """Each store's net revenue and share of its revenue in every week of the year, all years together.

    52 rows per store with sales: ``net`` sums the store's lines of that week
    (0.0 where none or only NULLs) and ``share`` divides it by the store's total
    (0.0 when the total is 0). This is the profile the store clustering groups.
    """
    return week_shares(lines_by_week_of_year(spark, base_path))


def week_shares(lines: DataFrame) -> DataFrame:
    """Net revenue and its share of the store's total, 52 rows per store."""
    pivoted = week_pivot(lines, ["storeId"], {"net": F.col("netSales")})
    dense = dense_weeks(pivoted, ["storeId"], ["net"])
    total = F.sum("net").over(Window.partitionBy("storeId"))
    return dense.select(
        "storeId",
        "weekNumber",
        "net",
        F.when(total != 0, F.col("net") / total).otherwise(F.lit(0.0)).alias("share"),
    )


def store_week_profiles(lines: DataFrame) -> DataFrame:
    """Each store's share of its revenue in each of the 52 weeks, as a vector."""
    weeks = F.array_sort(F.collect_list(F.struct("weekNumber", "share")))
    profile = week_shares(lines).groupBy("storeId").agg(weeks.alias("_weeks"))
    return profile.select("storeId", array_to_vector(F.col("_weeks.share")).alias("features"))


def store_profile_clustering(spark: SparkSession, base_path: str, clusters: int = STORE_CLUSTERS) -> DataFrame:
    """Group stores by the shape of their weekly revenue over the year.

    Each store becomes a 52-value vector of revenue shares by week, and Spark
    MLlib's k-means groups the vectors; a store's group says when in the year
    it sells, independent of its size.
    """
    return cluster_stores(store_week_profiles(lines_by_week_of_year(spark, base_path)), clusters)


def cluster_stores(profiles: DataFrame, clusters: int = STORE_CLUSTERS) -> DataFrame:
    """Each store's group and its strongest week, from the 52 shares in ``features``."""
    model = KMeans(k=clusters, seed=7, featuresCol="features", predictionCol="cluster").fit(profiles)
    peak = F.array_position(F.col("_cells"), F.array_max(F.col("_cells")))
    return (
        model.transform(profiles)
        .withColumn("_cells", vector_to_array("features"))
        .select("storeId", F.col("cluster").cast("int").alias("cluster"), peak.cast("int").alias("peakWeek"))
    )


# Check SQL (DuckDB dialect) for the season inference: the same results stated independently, for the tests.
_INFERRED_CTE = """rows_ AS (SELECT DISTINCT dateId, year, weekNumber FROM calendar_week_tags WHERE year IS NOT NULL),
days AS (SELECT year, dateId, bool_or(weekNumber = 1) AS has1 FROM rows_ GROUP BY year, dateId),
starts AS (
  SELECT year, dateId,
         (row_number() OVER w = 1) OR (has1 AND NOT coalesce(lag(has1) OVER w, false)) AS is_start
  FROM days WINDOW w AS (PARTITION BY year ORDER BY dateId)
),
seasons AS (
  SELECT year, dateId, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY year ORDER BY dateId
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS season
  FROM starts
),
inferred AS (
  SELECT r.dateId, r.year, r.weekNumber, CAST(s.season AS INTEGER) AS season,
         CAST((s.season - 1) * 13 + r.weekNumber AS INTEGER) AS weekOfYear
  FROM rows_ r JOIN seasons s USING (year, dateId)
)"""
CALENDAR_SEASON_INFERENCE_SQL = f"""WITH {TYPED_INPUTS_SQL}, {_INFERRED_CTE}
SELECT dateId, year, weekNumber, season, weekOfYear FROM inferred
"""
WEEKLY_SALES_REPORT_WEEK_OF_YEAR_SQL = f"""WITH {TYPED_INPUTS_SQL}, {_INFERRED_CTE},
by_week AS (
  SELECT e.year, e.channel, e.division, e.gender, e.category, e.netSales, e.salesUnits, i.weekOfYear AS weekNumber
  FROM enriched_sales e JOIN inferred i ON e.dateId = i.dateId AND e.year = i.year
  WHERE i.weekOfYear BETWEEN 1 AND 52
)
SELECT {_KEY_SQL} AS uniqueKey, {_SEGMENT_SQL}, 'Net Sales' AS dataRowId, {_WEEK_CELLS_NET_FILLED}
FROM by_week GROUP BY {_SEGMENT_SQL}
UNION ALL
SELECT {_KEY_SQL} AS uniqueKey, {_SEGMENT_SQL}, 'Sales Units' AS dataRowId, {_WEEK_CELLS_UNITS}
FROM by_week GROUP BY {_SEGMENT_SQL}
"""
STORE_WEEK_PROFILE_SQL = f"""WITH {TYPED_INPUTS_SQL},
stores AS (SELECT DISTINCT storeId FROM enriched_sales),
weeks AS (
  SELECT storeId, least(52, (dayofyear(CAST(calendardate AS DATE)) + 6) // 7) AS weekNumber,
         coalesce(sum(netSales), 0.0) AS net
  FROM enriched_sales GROUP BY ALL
),
dense AS (
  SELECT s.storeId, CAST(w.n AS INTEGER) AS weekNumber, coalesce(k.net, 0.0) AS net
  FROM stores s CROSS JOIN range(1, 53) w(n) LEFT JOIN weeks k ON k.storeId = s.storeId AND k.weekNumber = w.n
)
SELECT storeId, weekNumber, net,
       CASE WHEN sum(net) OVER (PARTITION BY storeId) <> 0 THEN net / sum(net) OVER (PARTITION BY storeId) ELSE 0.0 END
         AS share
FROM dense
"""
