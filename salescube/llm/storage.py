"""Steps of a job kept as tables in the cluster's shared folder."""

from __future__ import annotations

import gc
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from salescube.sources.sinks import shared_work_dir

# The folders that materialize has written in this run, by the table that reads each.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it as read from there.

    Later steps no longer depend on executors that took part in this one, and the
    table's true size is known to the planner. The driver's collectors run once
    afterwards, because Spark deletes the shuffle files of finished steps only
    when the driver has let go of them.
    """
    path = shared_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    schema, spark = df.schema, df.sparkSession
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    table = spark.read.schema(schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned and that no later step reads."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
