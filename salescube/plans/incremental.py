"""Keeping the yearly report current as load days arrive.

A refresh run processes the load days (UTC dates of ``loadedAt``) from the last
committed one on, in order. That day is done again because more of its lines may
have landed since:

1. Only lines landed on those days are read (a filter on the load time that
   reaches the file scan) and joined to the dimensions.
2. Their revenue and units are summed per segment and load day, and running
   totals per segment over load days are added to the segment's totals as of
   the day before the last committed one. The rows of one run go to one partition of a
   change table, named after the last committed day; a run repeated after a
   failure starts from the same day and overwrites that partition.
3. The years those days touched are recomputed from the change table (the
   newest row of each of their segments) and only their partitions of the
   report table are replaced.
4. One commit record per processed day is appended. A run that fails before
   this step leaves no record, so the next run redoes the same days from the
   same committed state and nothing is counted twice.

The running totals follow SQL sum rules: a segment whose lines so far carry
only NULL measures has NULL totals.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from salescube.functions import SEGMENT, YEARLY_NET_NAME, YEARLY_UNITS_NAME, unique_key, utc_date
from salescube.operators.star import enriched_sales
from salescube.plans import reports
from salescube.plans.audits import null_safe_join
from salescube.sources import (
    calendar_week_tags,
    read_raw_inputs,
    replace_partitions,
    shared_work_dir,
    typed_calendar,
    typed_product,
    typed_sales,
    typed_store,
)
from salescube.sources.sinks import path_exists

COMMIT_SCHEMA = StructType([StructField("loadDay", DateType())])


def _paths(table_path: str) -> tuple[str, str, str]:
    root = table_path.rstrip("/")
    return f"{root}/changes", f"{root}/report", f"{root}/commits"


def last_committed_day(spark: SparkSession, table_path: str):
    """The newest committed load day of a refreshed report, or None."""
    _, _, commits = _paths(table_path)
    if not path_exists(spark, commits):
        return None
    return spark.read.schema(COMMIT_SCHEMA).parquet(commits).agg(F.max("loadDay")).first()[0]


def _null_safe_add(a: F.Column, b: F.Column) -> F.Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def _latest_per_segment(changes: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("netSales", "salesUnits"), F.struct("loadDay", "run")).alias("_n")
    return changes.groupBy(*SEGMENT).agg(newest).select(*SEGMENT, "_n.netSales", "_n.salesUnits")


def _committed_changes(spark: SparkSession, changes_path: str, through) -> DataFrame:
    """Change rows of load days up to ``through``; rows of an unfinished later run are ignored."""
    return spark.read.parquet(changes_path).where(F.col("loadDay") <= F.lit(through))


def refresh_yearly_report(spark: SparkSession, base_path: str, table_path: str) -> list:
    """Bring the report at ``table_path`` up to the newest landed load day.

    Returns the load days this run committed (empty when nothing was pending).
    """
    changes_path, report_path, commits_path = _paths(table_path)
    last = last_committed_day(spark, table_path)
    raw = read_raw_inputs(spark, base_path)
    sales = typed_sales(raw.sales, keep=("loadedAt",)).withColumn("loadDay", utc_date("loadedAt"))
    if last is not None:
        start = datetime.combine(last, time(), tzinfo=timezone.utc)
        sales = sales.where((F.col("loadedAt") >= F.lit(start)) & (F.col("loadDay") >= F.lit(last)))
    enriched = enriched_sales(
        sales, calendar_week_tags(typed_calendar(raw.calendar)), typed_store(raw.store), typed_product(raw.product)
    )
    daily = enriched.groupBy(*SEGMENT, "loadDay").agg(
        F.sum("netSales").alias("_dayNet"), F.sum("salesUnits").cast("bigint").alias("_dayUnits")
    )
    so_far = Window.partitionBy(*SEGMENT).orderBy("loadDay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        *SEGMENT,
        "loadDay",
        F.sum("_dayNet").over(so_far).alias("_runNet"),
        F.sum("_dayUnits").over(so_far).alias("_runUnits"),
    )
    if last is not None and path_exists(spark, changes_path):
        committed = _committed_changes(spark, changes_path, last - timedelta(days=1))
        prior = _latest_per_segment(committed).select(
            *SEGMENT, F.col("netSales").alias("_priorNet"), F.col("salesUnits").alias("_priorUnits")
        )
        running = null_safe_join(running, prior, SEGMENT, "left")
    else:
        running = running.withColumn("_priorNet", F.lit(None).cast("double")).withColumn(
            "_priorUnits", F.lit(None).cast("bigint")
        )
    run = f"from-{last.isoformat() if last is not None else '0000-00-00'}"  # later runs sort last
    changes = running.select(
        *SEGMENT,
        _null_safe_add(F.col("_priorNet"), F.col("_runNet")).alias("netSales"),
        _null_safe_add(F.col("_priorUnits"), F.col("_runUnits")).alias("salesUnits"),
        "loadDay",
        F.lit(run).alias("run"),
    )
    replace_partitions(changes, changes_path, ["run"], one_file_per_partition=False)

    processed = spark.read.parquet(changes_path).where(F.col("run") == run)
    days = [r.loadDay for r in processed.select("loadDay").distinct().orderBy("loadDay").collect()]
    if not days:
        return []
    touched = processed.select("year").distinct()
    current = _latest_per_segment(_committed_changes(spark, changes_path, max(days)))
    rows = null_safe_join(current, touched, ["year"], "left_semi").select(
        unique_key().alias("uniqueKey"),
        *SEGMENT,
        F.col("netSales").alias(YEARLY_NET_NAME),
        F.col("salesUnits").alias(YEARLY_UNITS_NAME),
    )
    replace_partitions(rows, report_path, ["year"])
    new_days = [d for d in days if last is None or d > last]
    if new_days:
        spark.createDataFrame([(d,) for d in new_days], COMMIT_SCHEMA).write.mode("append").parquet(commits_path)
    return new_days


def read_refreshed_report(spark: SparkSession, table_path: str) -> DataFrame:
    """The refreshed yearly report under the report's column names."""
    _, report_path, _ = _paths(table_path)
    return reports.yearly_from_output(spark.read.parquet(report_path))


def yearly_report_incremental_refresh(spark: SparkSession, base_path: str) -> DataFrame:
    """Refresh a yearly report table over every landed load day."""
    table = shared_work_dir(spark, "yearly-incremental")
    refresh_yearly_report(spark, base_path, table)
    return read_refreshed_report(spark, table)
