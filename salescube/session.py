"""Session settings the jobs are designed for.

The jobs rely on adaptive execution: it sizes shuffle partitions from measured
output, turns a sort-merge join into a broadcast join when one side turns out
small, and splits skewed partitions (a store or product holding a large share
of the lines) across several tasks. These settings make that explicit; a
cluster's own configuration takes precedence for anything it already sets.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs on a cluster.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, settings: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the settings to a session builder; ``settings`` overrides single values."""
    for key, value in {**CLUSTER_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder


def shuffle_partitions_for(total_input_bytes: int, target_bytes: int = 128 * 1024 * 1024) -> int:
    """A starting shuffle partition count for an input size, before adaptive coalescing."""
    return max(1, -(-total_input_bytes // target_bytes))
