"""Bottom-k sketches of shingle hashes, as DataFrame expressions.

A sketch holds the ``k`` smallest distinct 64-bit hashes of a text's word shingles
in ascending order. The sketch of a union is the smallest ``k`` of both sketches, so
parts of a text, a source or a corpus can be sketched apart and merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescube.llm.words import window_hashes, words

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(tokens: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a word array; fewer words than a shingle count as one, no words give none."""
    hashes = F.when(F.size(tokens) >= shingle_words, window_hashes(tokens, shingle_words))
    hashes = hashes.when(F.size(tokens) > 0, F.array(F.xxhash64(tokens))).otherwise(F.array().cast("array<bigint>"))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of what two sketches cover together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both; 1 for two empty sketches."""
    union = merged(a, b, k)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = F.element_at(a, -1).cast("double") / 2.0**64 + 0.5
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first."""
    both = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def merge_sketches(sketches: DataFrame, by: list[str], column: str = "sketch", k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each group of rows; each task passes on at most ``k`` hashes of a group.

    Null sketches add nothing; a group without any hash has no row.
    """
    hashes = sketches.select(*by, F.explode(column).alias("_hash"))
    ranked = hashes.withColumn("_rank", F.dense_rank().over(Window.partitionBy(*by).orderBy("_hash")))
    smallest = ranked.where(F.col("_rank") <= k).groupBy(*by, "_hash").count()
    return smallest.groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def with_next(docs: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """Add ``next_<column>``: the values of the document with the next smaller doc_id.

    The last document is followed by the first. Ids are cut into ``parts`` ranges of
    about equal counts that are ordered apart. The largest id of a range also joins
    the range above, where it follows the last document, so no row is looked up in
    another range. Of rows with one id the next row may be any; rows without an id
    are left out.
    """
    known = docs.where("doc_id IS NOT NULL")
    shares = [i / parts for i in range(1, parts)]
    row = known.agg(
        F.percentile_approx("doc_id", shares, 10 * max(1000, parts)).alias("ends"), F.max("doc_id").alias("top")
    ).first()
    if row["top"] is None:
        return known.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    ends = F.array(*[F.lit(e).cast("long") for e in sorted({*row["ends"], row["top"]})])
    own = F.size(F.filter(ends, lambda end: end < F.col("doc_id")))
    above = F.when(F.col("doc_id") == row["top"], 0).when(F.array_contains(ends, F.col("doc_id")), own + 1)
    spots = F.array_compact(F.array(F.struct(own.alias("part"), F.lit(0).alias("guest")),
                                    F.when(above.isNotNull(), F.struct(above.alias("part"), F.lit(1).alias("guest")))))
    order = Window.partitionBy("_spot.part").orderBy("_spot.guest", F.col("doc_id").desc())
    placed = known.withColumn("_spot", F.explode(spots))
    led = placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return led.where("_spot.guest = 0").drop("_spot")


def edited_pairs(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Each text beside a version whose last third comes from the next document.

    Takes columns doc_id and text (null: empty). Returns doc_id, text, edited, their
    sketches a and b, and next_a, the next document's. The last floor(n/3) characters
    are replaced by as many first ones of the next document, or all it has.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sketched = own.withColumn("w", words(F.col("text"))).select("doc_id", "text", sketch(F.col("w"), k).alias("a"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    both = with_next(sketched, ["text", "a"], parts).withColumn("edited", edited).drop("next_text")
    return both.withColumn("w", words(F.col("edited"))).withColumn("b", sketch(F.col("w"), k)).drop("w")
