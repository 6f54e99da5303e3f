"""Streaming jobs that watch how sales lines land: corrections, silent stores and bursts.

Time is the load time of the lines, never the clock. Each job keeps its progress in a
checkpoint and writes a micro-batch's rows to a partition of its own, so a batch that is
repeated after a failure replaces its rows, and any split into batches gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescube.functions import lenient_double, lenient_int
from salescube.sources import SALES_TABLE, shared_work_dir, table_path
from salescube.sources.sinks import path_exists
from salescube.sources.typed import TYPED_INPUTS_SQL
from salescube.streaming.sources import append_changes, read_changes, read_sales_stream, read_state, run_available, write_state

# Days within which a correction replaces the version before it.
REPLACED_DAYS = 31
# How far lines may land out of order and still find the version they replace.
DISORDER_HOURS = 24
# Days without a landed line after which a store counts as silent, in microseconds.
SILENT_DAYS = 7
SILENCE = SILENT_DAYS * 86_400_000_000
# Longest pause within a burst of landing files.
PAUSE = "INTERVAL 2 HOURS"

PAIR_SCHEMA = (
    "saleId STRING, loadedAt TIMESTAMP, replacedLoadedAt TIMESTAMP, oldNet DOUBLE, newNet DOUBLE, oldUnits INT, newUnits INT"
)
VERSION_SCHEMA = "saleId STRING, loadedAt TIMESTAMP, netSales STRING, salesUnits STRING"
LANDING_SCHEMA = "storeId INT, landed BIGINT"
SILENCE_SCHEMA = "storeId INT, lastLoadedAt TIMESTAMP, alertAt TIMESTAMP"
BURST_SCHEMA = "firstLoadedAt TIMESTAMP, lastLoadedAt TIMESTAMP, lines BIGINT, fileNames ARRAY<STRING>"


def _start(stream: DataFrame, write, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_correction_pairs(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: dict | None = None, files_a_batch: int | None = None
) -> StreamingQuery:
    """Pair each landed version of a sale with the version it replaces.

    The versions of a micro-batch and the recent ones of earlier batches are put in order of
    their load time, sale by sale, so each stands behind the one it replaces. Versions that no
    later one can replace are forgotten; the others are kept beside the checkpoint's progress.
    """
    append, kept = append_changes(spark, table), f"{checkpoint}/recent-versions"

    def pair(batch: DataFrame, batch_id: int) -> None:
        columns = ["saleId", "loadedAt", "netSales", "salesUnits"]
        known = read_state(spark, kept, batch_id, VERSION_SCHEMA)
        landed = batch.where("saleId IS NOT NULL").select(*columns)
        seen = landed.withColumn("isNew", F.lit(True)).unionByName(known.withColumn("isNew", F.lit(False)))
        # By sale alone, so that copies are dropped and versions ordered after one shuffle.
        versions = seen.repartition("saleId").groupBy("saleId", "loadedAt").agg(
            F.max("isNew").alias("isNew"), F.max(F.struct("netSales", "salesUnits")).alias("new"))
        order = Window.partitionBy("saleId").orderBy("loadedAt")
        before = F.lag(F.struct("loadedAt", "isNew", "new")).over(order)
        pairs = versions.withColumn("old", before).where(
            f"(isNew OR old.isNew) AND old.loadedAt >= loadedAt - INTERVAL {REPLACED_DAYS} DAYS")
        append(pairs.select(
            "saleId", "loadedAt", F.col("old.loadedAt").alias("replacedLoadedAt"), lenient_double("old.new.netSales").alias("oldNet"),
            lenient_double("new.netSales").alias("newNet"), lenient_int("old.new.salesUnits").alias("oldUnits"),
            lenient_int("new.salesUnits").alias("newUnits")), batch_id)
        newest = seen.agg(F.max("loadedAt").alias("newest"))
        recent = F.expr(f"loadedAt >= newest - INTERVAL {REPLACED_DAYS} DAYS - INTERVAL {DISORDER_HOURS} HOURS")
        write_state(seen.crossJoin(F.broadcast(newest)).where(recent).select(*columns).distinct(), kept, batch_id)

    return _start(read_sales_stream(spark, source, max_files_per_trigger=files_a_batch), pair, checkpoint, trigger)


def read_correction_pairs(spark: SparkSession, table: str) -> DataFrame:
    """The pairs of all micro-batches; a version that landed again in a later batch counts once."""
    return read_changes(spark, table, ["saleId", "loadedAt"], PAIR_SCHEMA)


def streaming_correction_pairs(spark: SparkSession, base_path: str) -> DataFrame:
    """Corrected sale lines with the versions they replaced, as paired by the stream."""
    work = shared_work_dir(spark, "stream-corrections")
    run_available(start_correction_pairs(spark, table_path(base_path, SALES_TABLE), f"{work}/table", f"{work}/checkpoint"))
    return read_correction_pairs(spark, f"{work}/table")


def start_store_silence_alerts(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: dict | None = None, files_a_batch: int | None = None
) -> StreamingQuery:
    """Raise one alert for each time a store lands nothing for 7 days, while it is still silent.

    Lines of any store move the time on, also those without a usable store id. A micro-batch is
    summed up first: no silence lies within a span of 7 days, so the first and last landing of
    each store and span suffice. Between batches only each store's last landing is kept.
    """
    append, kept = append_changes(spark, table), f"{checkpoint}/last-landings"

    def alert(batch: DataFrame, batch_id: int) -> None:
        known = read_state(spark, kept, batch_id, LANDING_SCHEMA)
        landed = batch.where("loadedAt IS NOT NULL").select(lenient_int("storeId").alias("storeId"), F.unix_micros("loadedAt").alias("landed"))
        spans = landed.unionByName(known).groupBy("storeId", F.expr(f"landed div {SILENCE}").alias("span")).agg(
            F.min("landed").alias("first"), F.max("landed").alias("last")).persist()
        write_state(spans.groupBy("storeId").agg(F.max("last").alias("landed")), kept, batch_id)
        now = spans.agg(F.max("last").alias("now"))
        earlier = known.agg(F.max("landed").alias("earlier"))
        following = F.lead("first").over(Window.partitionBy("storeId").orderBy("first"))
        # Silences that had lasted 7 days before this batch have their alert already.
        silences = spans.where("storeId IS NOT NULL").withColumn("following", following).crossJoin(F.broadcast(now)).crossJoin(
            F.broadcast(earlier)).where(
            f"coalesce(following, now) > last + {SILENCE} AND (earlier IS NULL OR last + {SILENCE} >= earlier)")
        append(silences.select(
            "storeId", F.timestamp_micros("last").alias("lastLoadedAt"), F.timestamp_micros(F.col("last") + SILENCE).alias("alertAt")), batch_id)
        spans.unpersist()

    return _start(read_sales_stream(spark, source, max_files_per_trigger=files_a_batch), alert, checkpoint, trigger)


def read_store_silence_alerts(spark: SparkSession, table: str) -> DataFrame:
    return read_changes(spark, table, ["storeId", "lastLoadedAt"], SILENCE_SCHEMA)


def streaming_store_silence_alerts(spark: SparkSession, base_path: str) -> DataFrame:
    """Alerts for stores that landed no lines for 7 days, as raised by the stream."""
    work = shared_work_dir(spark, "stream-silences")
    run_available(start_store_silence_alerts(spark, table_path(base_path, SALES_TABLE), f"{work}/table", f"{work}/checkpoint"))
    return read_store_silence_alerts(spark, f"{work}/table")


def merge_bursts(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join bursts that overlap or lie at most a pause apart, within each value of ``by``."""
    order = Window.partitionBy(*by).orderBy("firstLoadedAt", "lastLoadedAt")
    before = F.max("lastLoadedAt").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("firstLoadedAt") <= before + F.expr(PAUSE), 0).otherwise(1)
    numbered = parts.withColumn("begins", begins).withColumn(
        "burst", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*by, "burst").agg(
        F.min("firstLoadedAt").alias("firstLoadedAt"), F.max("lastLoadedAt").alias("lastLoadedAt"), F.sum("lines").alias("lines"),
        F.array_distinct(F.flatten(F.collect_list("fileNames"))).alias("fileNames"),
    ).drop("burst")


def start_landing_bursts(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: dict | None = None, files_a_batch: int | None = None
) -> StreamingQuery:
    """Sum up landing lines as bursts separated by pauses of over two hours.

    A micro-batch writes the bursts of its own lines, first by day and then over all days, so
    that no task gets all load times. Nothing stays in memory between batches; a burst that goes
    on in the next batch is joined when the table is read.
    """
    append = append_changes(spark, table)

    def summarize(batch: DataFrame, batch_id: int) -> None:
        moments = batch.groupBy(F.col("loadedAt").alias("firstLoadedAt")).agg(
            F.max("loadedAt").alias("lastLoadedAt"), F.count("*").alias("lines"), F.collect_set("sourceFile").alias("fileNames"))
        by_day = merge_bursts(moments.withColumn("day", F.to_date("firstLoadedAt")), ["day"]).drop("day")
        append(merge_bursts(by_day), batch_id)

    return _start(read_sales_stream(spark, source, max_files_per_trigger=files_a_batch), summarize, checkpoint, trigger)


def read_landing_bursts(spark: SparkSession, table: str) -> DataFrame:
    """All bursts so far, the latest included though it may go on."""
    if not path_exists(spark, table):
        parts = spark.createDataFrame([], BURST_SCHEMA)
    else:
        parts = spark.read.schema(BURST_SCHEMA).parquet(table)
    return merge_bursts(parts).select("firstLoadedAt", "lastLoadedAt", "lines", F.size("fileNames").cast("bigint").alias("files"))


def streaming_landing_bursts(spark: SparkSession, base_path: str) -> DataFrame:
    """Bursts of landing sales files, as summed up by the stream."""
    work = shared_work_dir(spark, "stream-bursts")
    run_available(start_landing_bursts(spark, table_path(base_path, SALES_TABLE), f"{work}/table", f"{work}/checkpoint"))
    return read_landing_bursts(spark, f"{work}/table")


# Check SQL (DuckDB dialect) for the final tables of these jobs, for the tests.
STREAMING_CORRECTION_PAIRS_SQL = "WITH " + TYPED_INPUTS_SQL.replace(
    "    productId,\n    loadedAt\n", "    productId,\n    loadedAt,\n    pos_sales.saleId AS saleText\n"
) + """,
versions AS (SELECT DISTINCT ON (saleText, loadedAt) saleText, loadedAt, netSales, salesUnits FROM typed_sales WHERE saleText IS NOT NULL),
pairs AS (
  SELECT saleText AS saleId, loadedAt, lag(loadedAt) OVER w AS replacedLoadedAt, lag(netSales) OVER w AS oldNet, netSales AS newNet,
    lag(salesUnits) OVER w AS oldUnits, salesUnits AS newUnits
  FROM versions WINDOW w AS (PARTITION BY saleText ORDER BY loadedAt)
)
SELECT * FROM pairs WHERE replacedLoadedAt >= loadedAt - INTERVAL 31 DAYS
"""
STREAMING_STORE_SILENCE_ALERTS_SQL = f"""WITH {TYPED_INPUTS_SQL},
landed AS (SELECT DISTINCT storeId, loadedAt FROM typed_sales WHERE storeId IS NOT NULL),
followed AS (SELECT *, lead(loadedAt) OVER (PARTITION BY storeId ORDER BY loadedAt) AS next FROM landed)
SELECT storeId, loadedAt AS lastLoadedAt, loadedAt + INTERVAL 7 DAYS AS alertAt FROM followed
WHERE coalesce(next, (SELECT max(loadedAt) FROM pos_sales)) > loadedAt + INTERVAL 7 DAYS
"""
STREAMING_LANDING_BURSTS_SQL = """
SELECT min(loadedAt) AS firstLoadedAt, max(loadedAt) AS lastLoadedAt, count(*) AS lines, count(DISTINCT sourceFile) AS files
FROM (
  SELECT *, sum(begins) OVER (ORDER BY loadedAt ROWS UNBOUNDED PRECEDING) AS burst FROM (
    SELECT *, CASE WHEN loadedAt <= lag(loadedAt) OVER (ORDER BY loadedAt) + INTERVAL 2 HOURS THEN 0 ELSE 1 END AS begins FROM pos_sales
  )
) GROUP BY burst
"""
