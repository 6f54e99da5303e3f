"""Connected components of a link table, found by all executors together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescube.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component for every node of ``links`` (long columns a, b).

    A component is named by its smallest node. Each round links the neighbours of a
    node to the smallest of them, which shortens every path by half or more, until
    all nodes hang from their smallest one; the number of rounds grows with the
    logarithm of the longest path. Each round is kept as a table in the shared
    folder, and both sides of its join are plain tables, so that Spark can split a
    node with very many links over tasks. Links from a node to itself keep it in
    the result; rows with a null are ignored.
    """
    both = links.where("a IS NOT NULL AND b IS NOT NULL").select(
        F.least("a", "b").cast("long").alias("low"), F.greatest("a", "b").cast("long").alias("high")
    )
    edges, before = materialize(both.distinct(), "links"), None
    while (now := _signature(edges)) != before:
        before = now
        sides = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(
            edges.select("high", "low")
        )
        least = materialize(
            sides.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least")),
            "least-neighbours",
        )
        moved = sides.join(least, "node").select("least", F.explode(F.array("node", "other")).alias("high"))
        edges = materialize(moved.where("least <= high").select(F.col("least").alias("low"), "high").distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).groupBy("node").agg(
        F.min("component").alias("component")
    )


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal link tables."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
