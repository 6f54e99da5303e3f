"""Mixing sources to target weights with thresholds on a hash of each document.

Every document has a fixed random point. A source's budget is met by taking the
documents below a threshold, so a larger budget takes a superset. The threshold is
found from histograms: sizes are summed by source and range of points, and only the
range in which the budget runs out is divided further. Nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescube.llm.storage import materialize

POINT_BITS = 60
STEP_BITS = 12


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, size and point of every row, with the whole row as ``doc``."""
    text = F.col("text").cast("string")
    point = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), text), 64 - POINT_BITS)
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), size_in_words(text).alias("size"),
                       point.alias("point"), F.struct("*").alias("doc"))


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of source and source_size.

    The sources in order of code points, null last, take the weights in turn and
    divide ``share`` times all sizes by them. No target exceeds ``most`` times its
    source's size; what is over goes to the others by weight. That ends at one level
    of words per weight, found here by taking the sources in the order in which they
    fill up. Only this table, with a row for each source, is ordered as a whole.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("most", most * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - full) / F.sum("weight").over(rest)
    levels = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    reached = levels.withColumn("reached", F.max(fits).over(everything))
    target = F.coalesce(F.least(F.col("reached") * F.col("weight"), F.col("most")), F.col("most"))
    return reached.select("source", "source_size", target.alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``passes`` and ``limit`` to the targets.

    Each document is taken ``passes`` times, and once more if its point is below
    ``limit``. The document at which the budget runs out is taken if that brings the
    sum nearer to the target.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("passes", passes).select(
        F.col("source").alias("of"), (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("range"), F.lit(0).cast("long").alias("inside"))
    shift = POINT_BITS
    documents = 2
    while shift and documents > 1:
        wide, shift = shift, shift - STEP_BITS
        within = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("point", wide) == F.col("range"))
        summed = sizes.where("size > 0").join(state, within).groupBy(
            "of", "budget", F.shiftright("point", shift).alias("range")).agg(
            F.sum("size").alias("inside"), F.count("*").alias("documents"))
        before = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("inside").over(before), F.lit(0))
        state = materialize(
            summed.withColumn("left", left).where("left >= 0 AND left < inside").select(
                "of", F.col("left").alias("budget"), "range", "inside", "documents"), "mix-ranges")
        documents = state.agg(F.max("documents")).first()[0] or 0
    taken = F.when(2 * F.col("budget") > F.col("inside"), 1).otherwise(0)
    limits = state.select("of", F.shiftleft(F.col("range") + taken, shift).alias("limit"))
    return materialize(
        targets.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", passes.alias("passes"), F.coalesce("limit", F.lit(0)).alias("limit")),
        "mix-thresholds")


def taken_copies(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Rows of :func:`measured` with source_size, target and copies, the times each is taken."""
    found = rows.join(limits.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
    copies = F.col("passes") + F.when(F.col("point") < F.col("limit"), 1).otherwise(0)
    return found.withColumn("copies", copies.cast("int"))


def mix_sources(
    docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents and the thresholds that mix them; see :func:`taken_copies`.

    Takes columns doc_id, text and source and ignores others. A null text has size 0.
    Documents of a null source form a source of their own, the last one. Rows that
    repeat both id and text share their point and are taken alike. Reruns agree.
    """
    sizes = materialize(measured(docs).drop("doc"), "mix-sizes")
    sources = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    return sizes, thresholds(sizes, materialize(source_targets(sources, list(weights), share, most), "mix-targets"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents as the mix takes them: repeated or left out, all columns kept."""
    _, limits = mix_sources(docs, **settings)
    return taken_copies(measured(docs), limits).select(
        F.explode(F.expr("array_repeat(doc, copies)")).alias("doc")).select("doc.*")
