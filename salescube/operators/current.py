"""Current versions of landed sales lines.

A sale id can land again with new amounts and a later load time (a
correction); the latest load is the truth. Rows equal in sale id and load time
are copies of one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_SALES_COLUMNS = ["saleId", "netSales", "salesUnits", "storeId", "dateId", "productId", "loadedAt", "sourceFile"]


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per non-NULL sale id: its row with the greatest load time.

    The newest row is taken with ``max`` over a struct that starts with the load
    time, an aggregate Spark computes partially on every task before the
    shuffle. A sale id with very many rows therefore never reaches one task as a
    whole group, and ties between copies resolve the same way on every run.
    """
    columns = [c for c in RAW_SALES_COLUMNS if c in raw.columns]
    rest = [c for c in columns if c not in ("saleId", "loadedAt")]
    newest = F.max(F.struct("loadedAt", *rest)).alias("_newest")
    return (
        raw.where(F.col("saleId").isNotNull())
        .groupBy("saleId")
        .agg(newest)
        .select("saleId", *[F.col(f"_newest.{c}").alias(c) for c in columns if c != "saleId"])
        .select(*columns)
    )


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current table after landing ``batch``: latest version per sale id.

    Landing the same rows twice, or in any split into batches, gives the same
    table, because the result depends only on the set of rows seen.
    """
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_versions(rows)
