"""Streaming input of landed sales lines and small maintained result tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from salescube.sources.sinks import path_exists

# Declared schema of landed sales lines: every value as landed text, plus load metadata.
RAW_SALES_SCHEMA = StructType(
    [
        StructField("saleId", StringType()),
        StructField("netSales", StringType()),
        StructField("salesUnits", StringType()),
        StructField("storeId", StringType()),
        StructField("dateId", StringType()),
        StructField("productId", StringType()),
        StructField("loadedAt", TimestampType()),
        StructField("sourceFile", StringType()),
    ]
)


def _watch_pattern(spark: SparkSession, path: str) -> str:
    """A folder is watched as is; a single landed file through a glob naming only it."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_sales_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed sales lines as a stream, with the declared schema (no inference).

    New files under ``path`` become new micro-batches in the order they land;
    ``max_files_per_trigger`` bounds how much one micro-batch reads.
    """
    reader = spark.readStream.schema(RAW_SALES_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(_watch_pattern(spark, path))


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger, raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_changes(spark: SparkSession, table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each batch's rows as its own partition.

    Rewriting the whole table per micro-batch would cost more with every batch. Each
    batch's new values go to partition ``batch=N`` instead (a replay overwrites the
    same partition), and readers take the newest row per key.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(table_path)
        )

    return apply


def read_state(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What the micro-batch before ``batch_id`` left with ``write_state``; no rows for the first."""
    if batch_id == 0:
        return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
    return spark.read.schema(schema).parquet(f"{folder}/{(batch_id - 1) % 2}")


def write_state(state: DataFrame, folder: str, batch_id: int) -> None:
    """Keep ``state`` for the next micro-batch.

    Two folders take turns, so a batch that is repeated after a failure still finds
    what the one before it left, and the state doesn't grow with the number of batches.
    """
    state.write.mode("overwrite").parquet(f"{folder}/{batch_id % 2}")


def read_changes(
    spark: SparkSession, table_path: str, keys: Sequence[str], empty_schema: StructType | str
) -> DataFrame:
    """The newest row per key of a table written by ``append_changes``."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], empty_schema)
    changes = spark.read.parquet(table_path)
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    newest = F.max_by(F.struct(*values), "batch").alias("_v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
