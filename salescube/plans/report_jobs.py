"""Report jobs: each takes a session and the inputs' base location.

Jobs that deliver files write them under a fresh folder of the cluster's
shared checkpoint location and return the delivered rows read back, so what is
returned is exactly what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.functions import SALES_UNITS_LABEL, SEGMENT, WEEK_COLUMNS, unique_key
from salescube.operators.aggregates import distinct_segments as distinct_segments_of
from salescube.operators.aggregates import segment_week_totals as segment_week_totals_of
from salescube.operators.weeks import fill_missing_weeks as fill_missing_weeks_of
from salescube.operators.weeks import measure_series_struct, week_columns, week_pivot
from salescube.plans import reports
from salescube.sources import shared_work_dir, write_table
from salescube.sources.typed import TYPED_INPUTS_SQL

# Divisions the divisions variant of the yearly report keeps when none are given.
YEARLY_DEFAULT_DIVISIONS = ("APPAREL", "ACCESSORIES")


def deliver_yearly(spark: SparkSession, report: DataFrame, output_path: str, fmt: str = "parquet") -> DataFrame:
    """Write yearly rows under their delivered names (failing if the path exists) and read them back."""
    write_table(reports.yearly_output(report), output_path, fmt=fmt, mode="errorifexists")
    return reports.yearly_from_output(spark.read.format(fmt).load(output_path))


def yearly_sales_report(spark: SparkSession, base_path: str) -> DataFrame:
    """Yearly segment rows over all divisions, delivered as Parquet."""
    report = reports.yearly_report(reports.load_enriched(spark, base_path))
    return deliver_yearly(spark, report, shared_work_dir(spark, "yearly-report"))


def yearly_sales_report_divisions(
    spark: SparkSession, base_path: str, divisions: Sequence[str] = YEARLY_DEFAULT_DIVISIONS
) -> DataFrame:
    """Yearly segment rows of sales whose product has a row in ``divisions``."""
    report = reports.yearly_report(reports.load_enriched(spark, base_path, divisions))
    return deliver_yearly(spark, report, shared_work_dir(spark, "yearly-report-divisions"))


def weekly_sales_report(spark: SparkSession, base_path: str) -> DataFrame:
    """Weekly segment documents over all divisions, flattened to one row per series."""
    return reports.weekly_rows(reports.load_enriched(spark, base_path))


def weekly_report(spark: SparkSession, base_path: str) -> DataFrame:
    """Weekly segment documents over all divisions, in their nested delivered shape."""
    return reports.weekly_documents(reports.load_enriched(spark, base_path))


def distinct_segments(spark: SparkSession, base_path: str) -> DataFrame:
    """Every reporting segment that has a sale, with its report key."""
    return distinct_segments_of(reports.load_enriched(spark, base_path))


def segment_week_totals(spark: SparkSession, base_path: str) -> DataFrame:
    """Sparse revenue and units per segment and season week with a sale."""
    return segment_week_totals_of(reports.load_enriched(spark, base_path))


def fill_missing_weeks(spark: SparkSession, base_path: str) -> DataFrame:
    """Dense 52 weeks per segment with a sale, 0.0 where nothing sold."""
    dense = fill_missing_weeks_of(reports.load_enriched(spark, base_path), SEGMENT)
    return dense.select(
        unique_key().alias("uniqueKey"),
        *SEGMENT,
        "weekNumber",
        "weekTag",
        "netSales",
        "salesUnits",
    )


def net_sales_week_pivot(spark: SparkSession, base_path: str) -> DataFrame:
    """Net revenue per segment with one column per week, NULL where none."""
    pivoted = week_pivot(reports.load_enriched(spark, base_path), SEGMENT, {"netSales": F.col("netSales")})
    return pivoted.select(
        unique_key().alias("uniqueKey"),
        *SEGMENT,
        *week_columns("netSales_", zero_fill=False, as_double=True),
    )


def units_week_series(spark: SparkSession, base_path: str) -> DataFrame:
    """The labelled 52-week units series of each segment, delivered nested and returned flat."""
    pivoted = week_pivot(reports.load_enriched(spark, base_path), SEGMENT, {"salesUnits": F.col("salesUnits")})
    series = measure_series_struct("salesUnits", SALES_UNITS_LABEL).alias("series")
    path = shared_work_dir(spark, "units-series")
    write_table(pivoted.select(unique_key().alias("uniqueKey"), *SEGMENT, series), path)
    weeks = [F.col(f"series.dataRow.{w}").alias(w) for w in WEEK_COLUMNS]
    return spark.read.parquet(path).select("uniqueKey", *SEGMENT, "series.dataRowId", *weeks)


# Check SQL (DuckDB dialect) for the report jobs: the same results stated independently, for the tests.
_SEGMENT_SQL = "year, channel, division, gender, category"
_KEY_SQL = (
    "concat_ws('_', CAST(year AS VARCHAR), replace(upper(channel), 'ß', 'SS'), replace(upper(division), 'ß', 'SS'), "
    "replace(upper(gender), 'ß', 'SS'), replace(upper(category), 'ß', 'SS'))"
)
YEARLY_SALES_REPORT_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT {_KEY_SQL} AS uniqueKey, {_SEGMENT_SQL}, sum(netSales) AS netSales, CAST(sum(salesUnits) AS BIGINT) AS salesUnits
FROM enriched_sales GROUP BY {_SEGMENT_SQL}
"""
YEARLY_SALES_REPORT_DIVISIONS_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT {_KEY_SQL} AS uniqueKey, {_SEGMENT_SQL}, sum(netSales) AS netSales, CAST(sum(salesUnits) AS BIGINT) AS salesUnits
FROM enriched_sales e
WHERE e.productId IN (SELECT productId FROM typed_product WHERE division IN ('APPAREL', 'ACCESSORIES'))
GROUP BY {_SEGMENT_SQL}
"""
DISTINCT_SEGMENTS_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT {_KEY_SQL} AS uniqueKey, {_SEGMENT_SQL} FROM (SELECT DISTINCT {_SEGMENT_SQL} FROM enriched_sales)
"""
SEGMENT_WEEK_TOTALS_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT {_KEY_SQL} AS uniqueKey, {_SEGMENT_SQL}, weekNumber, sum(netSales) AS netSales,
       CAST(sum(salesUnits) AS BIGINT) AS salesUnits
FROM enriched_sales GROUP BY {_SEGMENT_SQL}, weekNumber
"""
_WEEK_TOTALS_CTE = """segment_weeks AS (
  SELECT year, channel, division, gender, category, weekNumber, sum(netSales) AS net, sum(salesUnits) AS units
  FROM enriched_sales GROUP BY ALL
),
segments AS (SELECT DISTINCT year, channel, division, gender, category FROM enriched_sales),
grid AS (SELECT s.*, w.n AS weekNumber FROM segments s CROSS JOIN range(1, 53) w(n))"""
FILL_MISSING_WEEKS_SQL = f"""WITH {TYPED_INPUTS_SQL}, {_WEEK_TOTALS_CTE},
dense AS (
  SELECT g.year, g.channel, g.division, g.gender, g.category,
         CAST(g.weekNumber AS INTEGER) AS weekNumber, 'W' || CAST(g.weekNumber AS VARCHAR) AS weekTag,
         coalesce(t.net, 0.0) AS netSales, CAST(coalesce(t.units, 0) AS DOUBLE) AS salesUnits
  FROM grid g LEFT JOIN segment_weeks t
    ON g.year IS NOT DISTINCT FROM t.year AND g.channel IS NOT DISTINCT FROM t.channel
   AND g.division IS NOT DISTINCT FROM t.division AND g.gender IS NOT DISTINCT FROM t.gender
   AND g.category IS NOT DISTINCT FROM t.category AND g.weekNumber = t.weekNumber
)
SELECT {_KEY_SQL} AS uniqueKey, {_SEGMENT_SQL}, weekNumber, weekTag, netSales, salesUnits FROM dense
"""
_WEEK_CELLS_NET = ", ".join(f"sum(netSales) FILTER (WHERE weekNumber = {n}) AS W{n}" for n in range(1, 53))
_WEEK_CELLS_UNITS = ", ".join(
    f"CAST(coalesce(sum(salesUnits) FILTER (WHERE weekNumber = {n}), 0) AS DOUBLE) AS W{n}" for n in range(1, 53)
)
_WEEK_CELLS_NET_FILLED = ", ".join(
    f"coalesce(sum(netSales) FILTER (WHERE weekNumber = {n}), 0.0) AS W{n}" for n in range(1, 53)
)
NET_SALES_WEEK_PIVOT_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT {_KEY_SQL} AS uniqueKey, {_SEGMENT_SQL}, {_WEEK_CELLS_NET}
FROM enriched_sales GROUP BY {_SEGMENT_SQL}
"""
UNITS_WEEK_SERIES_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT {_KEY_SQL} AS uniqueKey, {_SEGMENT_SQL}, 'Sales Units' AS dataRowId, {_WEEK_CELLS_UNITS}
FROM enriched_sales GROUP BY {_SEGMENT_SQL}
"""
WEEKLY_SALES_REPORT_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT {_KEY_SQL} AS uniqueKey, {_SEGMENT_SQL}, 'Net Sales' AS dataRowId, {_WEEK_CELLS_NET_FILLED}
FROM enriched_sales GROUP BY {_SEGMENT_SQL}
UNION ALL
SELECT {_KEY_SQL} AS uniqueKey, {_SEGMENT_SQL}, 'Sales Units' AS dataRowId, {_WEEK_CELLS_UNITS}
FROM enriched_sales GROUP BY {_SEGMENT_SQL}
"""
