"""Writing report output.

The default save mode refuses to overwrite an existing path, so a rerun never
silently replaces a delivered report. Formats that cannot hold nested rows
(CSV, text) are refused for nested documents before any job starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# Spark formats that can only hold flat rows.
FLAT_ONLY_FORMATS = {"csv", "text"}
# Name of the column that carries the per-key folder value.
PER_KEY_COLUMN = "key"


class UnsupportedFormatError(ValueError):
    """The requested output format cannot hold the rows being written."""


def _is_nested(df: DataFrame) -> bool:
    return any(isinstance(f.dataType, (StructType, ArrayType, MapType)) for f in df.schema.fields)


def check_format(df: DataFrame, fmt: str) -> None:
    if fmt.lower() in FLAT_ONLY_FORMATS and _is_nested(df):
        raise UnsupportedFormatError(f"format '{fmt}' cannot hold nested rows")


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` in any Spark format; by default fail when ``path`` exists."""
    check_format(df, fmt)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _write_tasks(df: DataFrame) -> int:
    """Tasks for a keyed write: several per core, so folders are written in parallel."""
    spark = df.sparkSession
    return max(64, 4 * spark.sparkContext.defaultParallelism)


def write_per_key(
    df: DataFrame,
    path: str,
    key: str = "uniqueKey",
    fmt: str = "json",
    mode: str = "errorifexists",
) -> None:
    """Write one folder per value of ``key``, each with a single file.

    Spark removes partition columns from the written rows, so the folder value is
    a copy of the key and the key itself stays in every record. Rows are hashed
    by the key into an explicit number of tasks, so each folder is written by
    exactly one task while the folders spread over all cores; a key's rows are
    the few documents of one report key, so no task receives an unbounded group.
    """
    check_format(df, fmt)
    (
        df.withColumn(PER_KEY_COLUMN, F.col(key))
        .repartition(_write_tasks(df), F.col(PER_KEY_COLUMN))
        .write.format(fmt)
        .mode(mode)
        .partitionBy(PER_KEY_COLUMN)
        .save(path)
    )


def write_clustered(
    df: DataFrame,
    path: str,
    key: str = "uniqueKey",
    fmt: str = "json",
    mode: str = "errorifexists",
) -> None:
    """Write rows so that all rows of one ``key`` sit together in one file.

    Rows are hashed by the key and sorted by it within each task: a reader finds
    a key's documents in a single file, without one folder per key. The number
    of files is left to adaptive execution, which sizes the partitions from the
    measured shuffle output.
    """
    check_format(df, fmt)
    df.repartition(F.col(key)).sortWithinPartitions(key).write.format(fmt).mode(mode).save(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", one_file_per_partition: bool = True
) -> None:
    """Overwrite only the partitions present in ``df``; all others stay as they are.

    With ``one_file_per_partition`` (for report-sized partitions, such as one
    year of documents) rows are hashed by the partition values into an explicit
    number of tasks, so each partition is written by one task as one file while
    many partitions are written in parallel. Without it every task writes its
    own share, for partitions too large for one task.
    """
    check_format(df, fmt)
    if one_file_per_partition:
        df = df.repartition(_write_tasks(df), *[F.col(c) for c in partition_by])
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def replace_partition(df: DataFrame, path: str, column: str, value: object, fmt: str = "parquet") -> None:
    """Replace the partition ``column=value`` by ``df``, also by nothing if ``df`` is empty."""
    check_format(df, fmt)
    df.drop(column).write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/{column}={value}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if the path exists on the storage it names, as Spark's own readers see it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def shared_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under a location that every executor can reach.

    That is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory) and, where neither is set, the SQL warehouse. Nothing is created
    until a job writes there.
    """
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base.rstrip('/')}/salescube/{label}-{uuid.uuid4().hex}"
