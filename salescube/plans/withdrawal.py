"""Taking wrongly delivered loads back out of the stored sales and restating the yearly report.

The landed lines are stored by load month, with all versions of each sale, and the yearly
report by year. Withdrawn lines move to a table of their own, from which they can be
loaded again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.functions import SEGMENT, utc_date
from salescube.operators.current import RAW_SALES_COLUMNS
from salescube.plans import reports
from salescube.plans.audits import null_safe_join
from salescube.plans.histories import CURRENT_TYPED_SQL, typed_versions
from salescube.plans.loading import CURRENT_SALES_SCHEMA
from salescube.sources import (
    SALES_TABLE,
    StarInputs,
    read_raw,
    read_raw_inputs,
    replace_partition,
    replace_partitions,
    shared_work_dir,
    typed_calendar,
    typed_product,
    typed_store,
)

# The delivery that the job withdraws by default.
FIRST_WITHDRAWN = datetime(2023, 12, 11, tzinfo=timezone.utc)
FIRST_KEPT = datetime(2023, 12, 18, tzinfo=timezone.utc)
# Spark's folder name for a missing partition value.
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"
REPORT_SCHEMA = (
    "channel STRING, division STRING, gender STRING, category STRING, netSales DOUBLE, salesUnits BIGINT, year INT"
)


def _landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{CURRENT_SALES_SCHEMA}, loadMonth STRING").parquet(path)


def add_landed(lines: DataFrame, store: str) -> None:
    """Add landed lines to the stored ones. Lines of the same load month join those already there."""
    lines.select(*RAW_SALES_COLUMNS, F.date_format(utc_date("loadedAt"), "yyyy-MM").alias("loadMonth")).hint("rebalance", "loadMonth").write.mode(
        "append").partitionBy("loadMonth").parquet(f"{store}/landed")


def _enriched(spark: SparkSession, base_path: str, sales: DataFrame) -> DataFrame:
    raw = read_raw_inputs(spark, base_path)
    return reports.enriched_from_inputs(
        StarInputs(sales.withColumnRenamed("saleText", "saleId"), typed_calendar(raw.calendar), typed_store(raw.store), typed_product(raw.product)))


def _totals(spark: SparkSession, base_path: str, sales: DataFrame) -> DataFrame:
    return reports.yearly_report(_enriched(spark, base_path, sales)).select(*SEGMENT, "netSales", "salesUnits")


def store_yearly_report(spark: SparkSession, base_path: str, store: str) -> None:
    """Write the yearly report over the latest versions of the stored lines."""
    current = typed_versions(_landed(spark, f"{store}/landed"))
    replace_partitions(_totals(spark, base_path, current), f"{store}/report", ["year"])


def read_yearly_report(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{store}/report").select(*SEGMENT, "netSales", "salesUnits")


def withdraw_loads(spark: SparkSession, base_path: str, store: str, start: datetime, end: datetime) -> DataFrame:
    """Withdraw the lines that landed from ``start`` to before ``end``; return the restated segments.

    A sale whose latest version is withdrawn falls back to the version before it, or goes. Only
    segments of such sales are summed again, and only their years are written. The lines leave the
    stored ones last: a withdrawal that failed can be run again, and one that is repeated finds
    no lines to withdraw and changes nothing.
    """
    landed = _landed(spark, f"{store}/landed")
    inside = (F.col("loadedAt") >= F.lit(start)) & (F.col("loadedAt") < F.lit(end))
    work = shared_work_dir(spark, "withdrawal")
    landed.where(inside).write.parquet(f"{work}/withdrawn")
    withdrawn = _landed(spark, f"{work}/withdrawn")
    replace_partitions(withdrawn, f"{store}/withdrawn", ["loadMonth"], one_file_per_partition=False)

    remaining = landed.where(~inside)
    # All versions of the few sales with a withdrawn one; both searches below need no others.
    landed.join(withdrawn.select("saleId").distinct(), "saleId", "left_semi").write.parquet(f"{work}/versions")
    versions = _landed(spark, f"{work}/versions")
    touched = typed_versions(versions).where(inside)
    fallback = typed_versions(versions.where(~inside).join(touched.select(F.col("saleText").alias("saleId")), "saleId", "left_semi"))
    segments = _enriched(spark, base_path, touched.unionByName(fallback)).select(*SEGMENT).distinct()
    segments.write.parquet(f"{work}/segments")
    segments = spark.read.parquet(f"{work}/segments")

    before = read_yearly_report(spark, store)
    totals = _totals(spark, base_path, typed_versions(remaining))
    null_safe_join(totals, segments, SEGMENT, "left_semi").write.parquet(f"{work}/after")
    after = spark.read.parquet(f"{work}/after")
    changes = null_safe_join(segments, before.withColumnsRenamed({"netSales": "netBefore", "salesUnits": "unitsBefore"}), SEGMENT, "left")
    changes = null_safe_join(changes, after.withColumnsRenamed({"netSales": "netAfter", "salesUnits": "unitsAfter"}), SEGMENT, "left")
    changes.write.parquet(f"{work}/changes")

    _restate(before, after, segments, f"{store}/report", f"{work}/report")
    months = [row["loadMonth"] for row in withdrawn.select("loadMonth").distinct().collect()]
    remaining.where(F.col("loadMonth").isin(months)).write.parquet(f"{work}/kept")
    for month in months:
        replace_partition(_landed(spark, f"{work}/kept").where(F.col("loadMonth") == month), f"{store}/landed", "loadMonth", month)
    return spark.read.parquet(f"{work}/changes").select(*SEGMENT, "netBefore", "unitsBefore", "netAfter", "unitsAfter")


def _restate(before: DataFrame, after: DataFrame, segments: DataFrame, path: str, staging: str) -> None:
    """Write the years of the touched segments again, with ``after`` in place of their old rows."""
    years = segments.select("year").distinct()
    kept = null_safe_join(null_safe_join(before, years, ["year"], "left_semi"), segments, SEGMENT, "left_anti")
    kept.unionByName(after).write.parquet(staging)
    report = before.sparkSession.read.parquet(staging)
    replace_partitions(report, path, ["year"])
    for row in null_safe_join(years, report.select("year").distinct(), ["year"], "left_anti").collect():
        replace_partition(report.limit(0), path, "year", NO_YEAR if row["year"] is None else row["year"])


def load_withdrawal(
    spark: SparkSession, base_path: str, start: datetime = FIRST_WITHDRAWN, end: datetime = FIRST_KEPT
) -> DataFrame:
    """Segments of the yearly report before and after a wrongly delivered week of loads is withdrawn."""
    store = shared_work_dir(spark, "withdrawable-sales")
    add_landed(read_raw(spark, base_path, SALES_TABLE), store)
    store_yearly_report(spark, base_path, store)
    return withdraw_loads(spark, base_path, store, start, end)


# Check SQL (DuckDB dialect) for this job: the same result stated independently, for the tests.
_WITHDRAWN = "loadedAt >= TIMESTAMP '2023-12-11' AND loadedAt < TIMESTAMP '2023-12-18'"
_CURRENT_SQL = CURRENT_TYPED_SQL.replace("s.loadedAt,", "s.loadedAt, s.saleText,")
_SALES_BEFORE = f"WITH {_CURRENT_SQL} SELECT * FROM enriched_sales"
_SALES_AFTER = _SALES_BEFORE.replace("FROM pos_sales WHERE", f"FROM pos_sales WHERE NOT ({_WITHDRAWN}) AND")
_SEGMENT_SUMS = "year, channel, division, gender, category, sum(netSales) AS net, CAST(sum(salesUnits) AS BIGINT) AS units"
_SAME_SEGMENT = " AND ".join(f"t.{c} IS NOT DISTINCT FROM {{0}}.{c}" for c in SEGMENT)
LOAD_WITHDRAWAL_SQL = f"""WITH sales_before AS ({_SALES_BEFORE}), sales_after AS ({_SALES_AFTER}),
touched_sales AS (
  SELECT saleId FROM (SELECT saleId, max(loadedAt) AS loadedAt FROM pos_sales GROUP BY saleId) WHERE {_WITHDRAWN}
),
touched AS (
  SELECT year, channel, division, gender, category FROM sales_before WHERE saleText IN (SELECT saleId FROM touched_sales)
  UNION SELECT year, channel, division, gender, category FROM sales_after WHERE saleText IN (SELECT saleId FROM touched_sales)
),
before AS (SELECT {_SEGMENT_SUMS} FROM sales_before GROUP BY ALL),
after AS (SELECT {_SEGMENT_SUMS} FROM sales_after GROUP BY ALL)
SELECT t.year, t.channel, t.division, t.gender, t.category, b.net AS netBefore, b.units AS unitsBefore,
  a.net AS netAfter, a.units AS unitsAfter
FROM touched t LEFT JOIN before b ON {_SAME_SEGMENT.format("b")} LEFT JOIN after a ON {_SAME_SEGMENT.format("a")}
"""
