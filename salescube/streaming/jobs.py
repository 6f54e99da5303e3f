"""Streaming jobs over landed sales lines.

Each job reads the sales lines as a stream with a declared schema, joins the
static dimensions to every micro-batch, keeps its progress and state in a
checkpoint, and writes to a table it maintains. Started again with the same
checkpoint, a job resumes after the last committed micro-batch: files already
read are not read again and a replayed micro-batch rewrites the same output.

The ``(spark, base_path)`` functions run a job to completion over everything
landed so far (an available-now trigger) and return its result table. A
production deployment calls the ``start_*`` functions with its own landing
folder, table and checkpoint locations and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salescube.functions import SEGMENT, days_from_day_to_load, iso_day_number, unique_key
from salescube.operators.star import enrich, sales_with_calendar
from salescube.plans.inputs import _calendar, _product, _store
from salescube.plans.loading import sales_with_reject_reason
from salescube.sources import (
    CALENDAR_TABLE,
    SALES_TABLE,
    calendar_week_tags,
    read_raw,
    shared_work_dir,
    table_path,
    typed_calendar,
    typed_sales,
)
from salescube.sources.sinks import path_exists
from salescube.sources.typed import TYPED_INPUTS_SQL
from salescube.streaming.sources import (
    RAW_SALES_SCHEMA,
    append_changes,
    read_changes,
    read_sales_stream,
    run_available,
)

# Lines landing this many days (or more) after 00:00 UTC of their sale day are too late.
LATE_CUTOFF_DAYS = 15
# Landed lines without re-deliveries, with their partition columns.
LANDED_ONCE_SCHEMA = StructType([*RAW_SALES_SCHEMA, StructField("loadMonth", StringType()), StructField("batch", LongType())])

SEGMENT_WEEK = [*SEGMENT, "weekNumber"]
SEGMENT_WEEK_SCHEMA = (
    "uniqueKey STRING, year INT, channel STRING, division STRING, gender STRING, category STRING, "
    "weekNumber INT, netSales DOUBLE, salesUnits BIGINT"
)
YEARLY_SCHEMA = (
    "uniqueKey STRING, year INT, channel STRING, division STRING, gender STRING, category STRING, "
    "`Net Sales` DOUBLE, `Sales (Units)` BIGINT"
)
DAILY_SCHEMA = "storeId INT, calendardate STRING, net DOUBLE, lines BIGINT"
ALERT_SCHEMA = "productId STRING, saleId STRING, storeId STRING, loadedAt TIMESTAMP"
MONITOR_SCHEMA = "sourceFile STRING, lines BIGINT, rejected BIGINT, maxDelayDays INT"


def _enriched_stream(spark: SparkSession, base_path: str, stream: DataFrame) -> DataFrame:
    """Typed stream lines joined to the static week-tagged calendar, stores and products."""
    weeks = calendar_week_tags(_calendar(spark, base_path))
    dated = sales_with_calendar(typed_sales(stream), weeks)
    return enrich(dated, _store(spark, base_path), _product(spark, base_path))


def start_segment_week_totals(
    spark: SparkSession, base_path: str, source: str, table: str, checkpoint: str, trigger: dict | None = None
):
    """Keep revenue and units per segment and season week current as lines land."""
    enriched = _enriched_stream(spark, base_path, read_sales_stream(spark, source))
    totals = enriched.groupBy(*SEGMENT, "weekNumber").agg(
        F.sum("netSales").alias("netSales"), F.sum("salesUnits").cast("bigint").alias("salesUnits")
    )
    rows = totals.select(unique_key().alias("uniqueKey"), *SEGMENT, "weekNumber", "netSales", "salesUnits")
    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(append_changes(spark, table))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def streaming_segment_week_totals(spark: SparkSession, base_path: str) -> DataFrame:
    """Segment-week totals maintained by a stream over all landed lines."""
    work = shared_work_dir(spark, "stream-segment-weeks")
    run_available(
        start_segment_week_totals(
            spark, base_path, table_path(base_path, SALES_TABLE), f"{work}/table", f"{work}/checkpoint"
        )
    )
    return read_changes(spark, f"{work}/table", SEGMENT_WEEK, SEGMENT_WEEK_SCHEMA).select(
        "uniqueKey", *SEGMENT_WEEK, "netSales", "salesUnits")


def start_yearly_report(
    spark: SparkSession, base_path: str, source: str, table: str, checkpoint: str, trigger: dict | None = None
):
    """Keep the yearly segment report current as lines land, written under its delivered names."""
    enriched = _enriched_stream(spark, base_path, read_sales_stream(spark, source))
    totals = enriched.groupBy(*SEGMENT).agg(
        F.sum("netSales").alias("Net Sales"), F.sum("salesUnits").cast("bigint").alias("Sales (Units)")
    )
    rows = totals.select(unique_key().alias("uniqueKey"), *SEGMENT, "Net Sales", "Sales (Units)")
    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(append_changes(spark, table))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def streaming_yearly_report(spark: SparkSession, base_path: str) -> DataFrame:
    """The yearly report maintained by a stream, under the report's column names."""
    work = shared_work_dir(spark, "stream-yearly")
    run_available(
        start_yearly_report(spark, base_path, table_path(base_path, SALES_TABLE), f"{work}/table", f"{work}/checkpoint")
    )
    table = read_changes(spark, f"{work}/table", SEGMENT, YEARLY_SCHEMA)
    return table.select(
        "uniqueKey", *SEGMENT, F.col("`Net Sales`").alias("netSales"), F.col("`Sales (Units)`").alias("salesUnits")
    )


def start_sales_dedup(spark: SparkSession, source: str, output: str, checkpoint: str, trigger: dict | None = None):
    """Append each landed line the first time its (saleId, loadedAt) is seen.

    The output is partitioned by load month and micro-batch. A batch is compared with
    what earlier batches wrote for the months it holds, so no state is kept, a line is
    new however late it lands, and a repeated batch replaces its own rows.
    """

    def append_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["saleId", "loadedAt"]).withColumn("loadMonth", F.date_format("loadedAt", "yyyy-MM"))
        if path_exists(spark, output):
            months = [row[0] for row in rows.select("loadMonth").distinct().collect()]
            seen = spark.read.schema(LANDED_ONCE_SCHEMA).parquet(output).where(
                F.col("loadMonth").isin(months) & (F.col("batch") < batch_id))
            rows = rows.join(seen.select("saleId", "loadedAt"), ["saleId", "loadedAt"], "left_anti")
        (
            rows.select(*RAW_SALES_SCHEMA.names, "loadMonth", F.lit(batch_id).cast("long").alias("batch"))
            .hint("rebalance", "loadMonth")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("loadMonth", "batch")
            .parquet(output)
        )

    return (
        read_sales_stream(spark, source)
        .writeStream.foreachBatch(append_new)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def streaming_sales_dedup(spark: SparkSession, base_path: str) -> DataFrame:
    """Landed lines with exact re-deliveries dropped, as appended by the stream."""
    work = shared_work_dir(spark, "stream-dedup")
    run_available(start_sales_dedup(spark, table_path(base_path, SALES_TABLE), f"{work}/table", f"{work}/checkpoint"))
    return spark.read.schema(LANDED_ONCE_SCHEMA).parquet(f"{work}/table").select(*RAW_SALES_SCHEMA.names)


def start_late_cutoff_daily_totals(
    spark: SparkSession, base_path: str, source: str, table: str, checkpoint: str, trigger: dict | None = None
):
    """Daily store revenue from lines landing within the cutoff after their sale day.

    A line is judged by its own load time and sale day alone. Each micro-batch's sums
    are written as its own partition and added up by :func:`read_daily_totals`, so the
    stream keeps no state that could expire before a line lands.
    """
    stream = typed_sales(read_sales_stream(spark, source), keep=("loadedAt",))
    days = typed_calendar(_raw_calendar(spark, base_path), keep=("calendardate",)).select("dateId", "calendardate")
    accepted = stream.join(days, "dateId").where(
        days_from_day_to_load("calendardate", "loadedAt") < F.lit(LATE_CUTOFF_DAYS)
    )
    append = append_changes(spark, table)
    return (
        accepted.select("storeId", "calendardate", "netSales")
        .writeStream.foreachBatch(lambda batch, batch_id: append(_daily_sums(batch), batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _daily_sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("storeId", "calendardate").agg(F.sum("netSales").alias("net"), F.count(F.lit(1)).alias("lines"))


def read_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The sums of all micro-batches, added up per store and day."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], DAILY_SCHEMA)
    batches = spark.read.parquet(table)
    return batches.groupBy("storeId", "calendardate").agg(F.sum("net").alias("net"), F.sum("lines").alias("lines"))


def _raw_calendar(spark: SparkSession, base_path: str) -> DataFrame:
    return read_raw(spark, base_path, CALENDAR_TABLE)


def streaming_late_cutoff_daily_totals(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily store revenue kept by the stream, lines past the cutoff ignored."""
    work = shared_work_dir(spark, "stream-daily")
    run_available(
        start_late_cutoff_daily_totals(
            spark, base_path, table_path(base_path, SALES_TABLE), f"{work}/table", f"{work}/checkpoint"
        )
    )
    return read_daily_totals(spark, f"{work}/table")


def start_new_product_alerts(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: dict | None = None
):
    """Raise one alert per product, for its earliest line in the micro-batch that first sells it.

    Products that an earlier batch alerted are left out, and each batch appends its
    alerts as its own partition, so every alert is written once and a repeated batch
    replaces its own. Lines are to land in load order.
    """
    append = append_changes(spark, table)

    def alert(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("productId").agg(F.min(F.struct("loadedAt", "saleId", "storeId")).alias("_first"))
        if path_exists(spark, table):
            alerted = spark.read.schema(f"{ALERT_SCHEMA}, batch LONG").parquet(table).where(F.col("batch") < batch_id)
            first = first.join(alerted.select("productId"), "productId", "left_anti")
        append(first.select("productId", "_first.saleId", "_first.storeId", "_first.loadedAt"), batch_id)

    return (
        read_sales_stream(spark, source)
        .where(F.col("productId").isNotNull())
        .writeStream.foreachBatch(alert)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def streaming_new_product_alerts(spark: SparkSession, base_path: str) -> DataFrame:
    """First-sale alerts raised by the stream, one per product."""
    work = shared_work_dir(spark, "stream-alerts")
    run_available(
        start_new_product_alerts(spark, table_path(base_path, SALES_TABLE), f"{work}/table", f"{work}/checkpoint")
    )
    return read_changes(spark, f"{work}/table", ["productId"], ALERT_SCHEMA).select(
        "productId", "saleId", "storeId", "loadedAt"
    )


def start_load_monitor(
    spark: SparkSession, base_path: str, source: str, table: str, checkpoint: str, trigger: dict | None = None
):
    """Per landed file: lines, rejected lines and the largest sale-to-load delay in days.

    Each micro-batch's counts are written as its own partition and added up by
    :func:`read_load_monitor`, so the stream keeps no state for files of the past.
    """
    stream = sales_with_reject_reason(read_sales_stream(spark, source))
    first_day = (
        typed_calendar(_raw_calendar(spark, base_path), keep=("calendardate",))
        .where(F.col("dateId").isNotNull())
        .groupBy("dateId")
        .agg(F.min(iso_day_number("calendardate")).alias("_day"))
    )
    load_day = F.floor(F.unix_micros("loadedAt") / F.lit(86_400_000_000)).cast("int")
    append = append_changes(spark, table)

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        counts = batch.join(first_day, "dateId", "left").groupBy("sourceFile").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("rejectReason").alias("rejected"),
            F.max(load_day - F.col("_day")).cast("int").alias("maxDelayDays"),
        )
        append(counts, batch_id)

    return (
        stream.select("dateId", "loadedAt", "rejectReason", F.col("raw_sourceFile").alias("sourceFile"))
        .writeStream.foreachBatch(add_counts)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_load_monitor(spark: SparkSession, table: str) -> DataFrame:
    """The counts of all micro-batches, added up per landed file."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], MONITOR_SCHEMA)
    return spark.read.parquet(table).groupBy("sourceFile").agg(
        F.sum("lines").alias("lines"), F.sum("rejected").alias("rejected"), F.max("maxDelayDays").alias("maxDelayDays")
    )


def streaming_load_monitor(spark: SparkSession, base_path: str) -> DataFrame:
    """Per-file load statistics kept by the stream."""
    work = shared_work_dir(spark, "stream-monitor")
    run_available(
        start_load_monitor(spark, base_path, table_path(base_path, SALES_TABLE), f"{work}/table", f"{work}/checkpoint")
    )
    return read_load_monitor(spark, f"{work}/table")


# Check SQL (DuckDB dialect) for the final tables of the streaming jobs, for the tests.
STREAMING_SALES_DEDUP_SQL = """
SELECT saleId, netSales, salesUnits, storeId, dateId, productId, loadedAt, sourceFile FROM (
  SELECT *, row_number() OVER (PARTITION BY saleId, loadedAt) AS rn FROM pos_sales
) WHERE rn = 1
"""
STREAMING_LATE_CUTOFF_DAILY_TOTALS_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT s.storeId, c.calendardate, sum(s.netSales) AS net, count(*) AS lines
FROM typed_sales s JOIN typed_calendar c ON s.dateId = c.dateId
WHERE CAST(s.loadedAt AS DATE) < CAST(c.calendardate AS DATE) + 15
GROUP BY s.storeId, c.calendardate
"""
STREAMING_NEW_PRODUCT_ALERTS_SQL = """
SELECT productId, saleId, storeId, loadedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY productId ORDER BY loadedAt, saleId) AS rn
  FROM pos_sales WHERE productId IS NOT NULL
) WHERE rn = 1
"""
STREAMING_LOAD_MONITOR_SQL = f"""WITH {TYPED_INPUTS_SQL},
first_day AS (
  SELECT dateId, min(CAST(calendardate AS DATE)) AS day FROM typed_calendar WHERE dateId IS NOT NULL GROUP BY dateId
),
classified AS (
  SELECT p.sourceFile, s.loadedAt, s.dateId,
    CASE WHEN p.productId IS NULL OR s.storeId IS NULL OR s.dateId IS NULL
           OR (p.netSales IS NOT NULL AND trim(p.netSales) <> 'NaN' AND s.netSales IS NULL)
           OR (p.salesUnits IS NOT NULL AND trim(p.salesUnits) <> 'NaN' AND s.salesUnits IS NULL) THEN 1 ELSE 0 END
      AS rejected
  FROM (SELECT *, row_number() OVER () AS rid FROM pos_sales) p
  JOIN (SELECT *, row_number() OVER () AS rid FROM typed_sales) s USING (rid)
)
SELECT c.sourceFile, count(*) AS lines, CAST(sum(c.rejected) AS BIGINT) AS rejected,
       CAST(max(CAST(c.loadedAt AS DATE) - f.day) AS INTEGER) AS maxDelayDays
FROM classified c LEFT JOIN first_day f ON c.dateId = f.dateId
GROUP BY c.sourceFile
"""
