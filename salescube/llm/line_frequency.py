"""Quality rules for documents: repetition within a text and lines that a host repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescube.llm.storage import materialize
from salescube.llm.words import WHITE, window_hashes, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# A line is boilerplate in more documents of its host than both of these.
LINE_DOCUMENTS = 20
LINE_SHARE = 0.005
# A document is depleted when its host's boilerplate holds more than this share of its words.
MOST_REMOVED = 0.7


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _placed(hashes: Column) -> Column:
    """Hashes with their places, equal ones side by side; null if all are distinct."""
    several = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(several, F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))


def _repeated_starts(placed: Column) -> Column:
    """Where the windows begin whose hash occurs twice or more, ascending."""

    def same(x: Column, k: Column) -> Column:
        return F.coalesce(F.get(placed, k)["h"] == x["h"], F.lit(False))

    repeated = F.filter(placed, lambda x, k: same(x, k - 1) | same(x, k + 1))
    return F.sort_array(F.transform(repeated, lambda x: x["i"]))


def _covered(starts: Column, size: int) -> Column:
    """How many words windows of ``size`` words hold that begin at ``starts``."""
    steps = F.transform(starts, lambda at, k: F.least(F.lit(size), F.coalesce(F.get(starts, k + 1) - at, F.lit(size))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)


def normalized(line: Column) -> Column:
    """Lower case, with every run of anything but letters and digits as one space; a line without either as it is."""
    return F.coalesce(F.nullif(F.btrim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")), F.lit("")), F.btrim(line, F.lit(WHITE)))


def text_measures(docs: DataFrame, host: str) -> DataFrame:
    """Measures of every text and its normalised lines with their words.

    Each array that a later expression looks into again and again is a column first,
    so that it is computed once for a row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id"), F.col(host).cast("string").alias("host"), text.alias("text"))
    filled = F.filter(F.split("text", "\n"), lambda line: _without(line, WHITE) != "")
    split = rows.select("*", words(F.col("text")).alias("w"), filled.alias("lines"))
    hashed = split.select(
        "doc_id", "host", F.xxhash64("text").alias("who"), F.size("w").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), WHITE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda line: F.struct(
            F.xxhash64(normalized(line)).alias("line"), F.size(words(line)).alias("n"))).alias("lines"),
        window_hashes(F.col("w"), WINDOW_WORDS).alias("hashes"),
    )
    placed = hashed.withColumn("placed", _placed(F.col("hashes"))).drop("hashes")
    begun = placed.withColumn("starts", _repeated_starts(F.col("placed"))).drop("placed")
    return begun.withColumn("n_repeat_words", F.coalesce(_covered(F.col("starts"), WINDOW_WORDS), F.lit(0))).drop("starts")


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every document; a row for each input row.

    Takes columns doc_id, text and ``host``; others are ignored. Returns doc_id, the
    measures, base_failed, removed_words and kept. A document fails at once if it has
    under 20 words or over 30 % of its words lie in repeated windows of eight words.
    Of the others, those are depleted that mostly consist of lines which many
    documents of their host share. Exact copies of a whole text count once, so they do
    not make its lines boilerplate; texts that differ anywhere each count. A null text
    has no words; documents without a host share the null host.
    """
    # The number of a row stands for it, as ids may be null or repeat; it is fixed once written.
    facts = materialize(text_measures(docs, host).withColumn("row", F.monotonically_increasing_id()), "line-facts")
    lines = facts.select("host", "who", F.explode(F.array_distinct("lines.line")).alias("line"))
    hosts = facts.groupBy("host", "who").count().groupBy("host").agg(
        F.count("*").alias("documents"))
    counted = lines.groupBy("host", "line", "who").agg(F.count("*").alias("n")).groupBy("host", "line").agg(
        F.count("*").alias("n"))
    often = counted.where(F.col("n") > LINE_DOCUMENTS).withColumnRenamed("host", "of")
    limit = F.greatest(F.lit(LINE_DOCUMENTS), LINE_SHARE * F.col("documents"))
    frequent = materialize(
        often.join(hosts, F.col("of").eqNullSafe(F.col("host"))).where(F.col("n") > limit).select("of", "line"),
        "frequent-lines")
    each = facts.select("row", "host", F.explode("lines").alias("own")).select("row", "host", "own.line", "own.n")
    removed = each.join(frequent, each["host"].eqNullSafe(frequent["of"]) & (each["line"] == frequent["line"])).groupBy(
        "row").agg(F.sum("n").alias("removed_words"))
    judged = facts.join(removed, "row", "left").withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    kept = ~failed & (F.col("removed_words") <= MOST_REMOVED * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), kept.alias("kept"), "removed_words")
