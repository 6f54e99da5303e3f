"""Near duplicates by one-bit MinHash signatures, confirmed on whole shingle sets.

1. Each text becomes its set of word shingles, and the set its minima under 256 hash
   functions. Only the lowest bit of each minimum is kept, packed into 32 bytes.
2. Sets that share a band of minima are candidates. The share of equal bits, corrected
   for bits that agree by chance, estimates how alike two sets are, and candidates far
   from the limit are passed over. What remains connected forms a group.
3. Only members of groups bring their whole sets, and links are confirmed on them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescube.llm.components import connected_components
from salescube.llm.runs import linked, shared_runs, whole_runs
from salescube.llm.storage import materialize

MINIMA = 256
# Bands of so many minima: sets with a similarity of 0.8 share one but for 3 in a million.
BAND_ROWS = 6
BANDS = MINIMA // BAND_ROWS
# An estimate may fall short of the true similarity by so many standard deviations.
DEVIATIONS = 5
# Shingles whose minima are taken at once.
SHINGLES_AT_ONCE = 256
# Sets under one band key that are compared with each other; beyond that all become one group.
SETS_AT_ONCE = 4_000
# Shingles of a group that one task compares; larger groups are split over tasks.
SHINGLES_A_BLOCK = 4_000_000

FACTOR = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64)


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    A-Z is lower-cased, words are what ASCII white space divides. Fewer words than a
    shingle has are one shingle; without words the set is empty.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(shingle_words, len(words))
    n = len(words) - size + 1 if words else 0
    shingles = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        shingles = shingles * FACTOR + hashes[k : k + n]
    return np.unique(shingles)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        values = shingles[at : at + SHINGLES_AT_ONCE, None] * MULTIPLIERS + OFFSETS
        np.minimum(least, values.min(axis=0), out=least)
    return least


def signature(least: np.ndarray) -> bytes:
    """The lowest bit of each 32-bit minimum."""
    return np.packbits((least >> np.uint64(32)).astype(np.uint8) & 1).tobytes()


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of minima."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
        keys = (keys ^ row) * FACTOR
    return keys.view(np.int64)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a set to others by their signatures, as rows of 64-bit words.

    Equal minima have equal bits, and half of the different ones agree by chance, so the
    share of unequal bits is half the share of different minima.
    """
    return 1 - 2 * np.bitwise_count(others ^ one).sum(axis=1) / MINIMA


def least_estimate(similarity: float) -> float:
    """Estimate that two sets with at least this similarity don't fall below."""
    unequal = (1 - similarity) / 2
    return similarity - DEVIATIONS * 2 * math.sqrt(unequal * (1 - unequal) / MINIMA)


def signature_words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(-1, MINIMA // 64)


def set_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: doc_id, n_shingles, a digest of its set (null if empty), signature and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), shingle_words)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                least = minima(shingles)
                rows.append((len(shingles), xxhash.xxh128_digest(shingles.tobytes()), signature(least), band_keys(least)))
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows else [
                pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns], names=["doc_id", "n_shingles", "digest", "signature", "bands"])

    return _texts(docs).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))


def candidate_links(nodes: DataFrame, similarity: float) -> DataFrame:
    """Links a, b that connect all sets (node, signature, bands) which may be alike.

    Sets under one band key are compared by their signatures, each group in one task.
    Where very many share a key, all are linked to one of them without comparison: that
    can only make a group too large, and costs neither a task with all of them nor pairs.
    """
    least = least_estimate(similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            keys, node, bits = table["key"].to_numpy(), table["node"].to_numpy(), signature_words(table["signature"])
            links = [
                (node[at + i], node[at + j])
                for at, end in shared_runs(keys)
                for i, j in linked(end - at, lambda i, others, own=bits[at:end]: (
                    estimated_similarity(own[i], own[others]) >= least))
            ]
            if links:
                pairs = np.array(links, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    keyed = nodes.select("node", "signature", F.explode("bands").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("first"))
    crowded = materialize(sizes.where(F.col("n") > SETS_AT_ONCE).select("key", "first"), "crowded-bands")
    compared = keyed.join(crowded, "key", "left_anti").repartition("key").sortWithinPartitions("key")
    star = keyed.join(crowded, "key").select(F.col("first").alias("a"), F.col("node").alias("b"))
    return compared.mapInArrow(compare, "a long, b long").union(star)


def member_sets(docs: DataFrame, groups: DataFrame, shingle_words: int) -> DataFrame:
    """Whole sets of the group members: group, node, signature, shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["group"], batch["node"], pa.array([signature(minima(s)) for s in sets], pa.binary()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["group", "node", "signature", "shingles"])

    members = _texts(docs).withColumnRenamed("doc_id", "node").join(groups, "node")
    return members.select("group", "node", "text").mapInArrow(
        run, "group long, node long, signature binary, shingles array<long>")


def _first_near(i: int, fixed: np.ndarray, near) -> list[tuple[int, int]]:
    """A link from row ``i`` to the first of the ``fixed`` rows that is near it, if any is."""
    for at in range(0, len(fixed), 64):
        some = fixed[at : at + 64]
        hit = some[near(i, some)]
        if len(hit):
            return [(i, hit[0])]
    return []


def compare_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b among the rows (key, node, signature, shingles, settled) of each key.

    Settled rows are known to be in one component. If a key has any, its other rows are
    compared with those alone; else all its rows are compared.
    """
    least = least_estimate(percent / 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            keys, node, bits = table["key"].to_numpy(), table["node"].to_numpy(), signature_words(table["signature"])
            settled = table["settled"].to_numpy()
            shingles = [np.asarray(row.values) for row in table["shingles"]]

            def near(i: int, others: np.ndarray) -> np.ndarray:
                """Which of the ``others`` are like row ``i``: by their bits first, then by their whole sets."""
                alike = estimated_similarity(bits[i], bits[others]) >= least
                for k in np.flatnonzero(alike).tolist():
                    a, b = shingles[i], shingles[others[k]]
                    shared = int(np.isin(b, a, assume_unique=True).sum())
                    alike[k] = 100 * shared >= percent * (len(a) + len(b) - shared)
                return alike

            links = []
            for at, end in shared_runs(keys):
                loose, fixed = at + np.flatnonzero(~settled[at:end]), at + np.flatnonzero(settled[at:end])
                if len(fixed):
                    links += [link for i in loose.tolist() for link in _first_near(i, fixed, near)]
                else:
                    links += [(at + i, at + j) for i, j in linked(end - at, lambda i, others, at=at: near(at + i, at + others))]
            if links:
                pairs = node[np.array(links, dtype=np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return sets.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def _blocks(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def split_groups(sets: DataFrame, settled: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each member once for every task that compares it, with the task's ``key``.

    ``sizes`` has the numbers of settled and loose blocks of large groups; a group not
    listed is one loose block. Loose blocks meet each other and the settled blocks.
    """
    is_settled = F.coalesce("settled", F.lit(False))
    rows = sets.join(settled.withColumn("settled", F.lit(True)), ["group", "node"], "left").join(sizes, "group", "left").select(
        "group", "node", "signature", "shingles", is_settled.alias("settled"),
        F.coalesce("settled_blocks", F.lit(0)).alias("fixed"), F.coalesce("loose_blocks", F.lit(1)).alias("loose"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("settled"), F.col("fixed")).otherwise(F.col("loose"))).cast("int")
    with_fixed = F.when(F.col("settled"), F.transform(_blocks(F.col("loose")), lambda b: F.xxhash64(
        "group", F.lit("fixed"), "own", b))).otherwise(F.transform(_blocks(F.col("fixed")), lambda b: F.xxhash64(
            "group", F.lit("fixed"), b, "own")))
    among_loose = F.when(~F.col("settled"), F.transform(_blocks(F.col("loose")), lambda b: F.xxhash64(
        "group", F.lit("loose"), F.least("own", b), F.greatest("own", b)))).otherwise(F.array().cast("array<bigint>"))
    return rows.withColumn("own", own).select(
        "node", "signature", "shingles", "settled", F.explode(F.concat(with_fixed, among_loose)).alias("key"))


def confirmed_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b between members whose whole sets share ``percent`` of their union.

    They connect what all such pairs would connect. Members of a group too large for one
    task are first compared with its first member: those alike are settled and need not
    be compared with each other, however many they are.
    """
    size = F.size("shingles")
    totals = sets.groupBy("group").agg(F.sum(size).alias("total"))
    large = materialize(totals.where(F.col("total") > SHINGLES_A_BLOCK).select("group"), "large-groups")
    members = sets.join(large, "group", "left_semi")
    first = members.where(F.col("node") == F.col("group")).dropDuplicates(["node"]).select(
        "group", F.col("shingles").alias("of_first"))
    shared = F.size(F.array_intersect("shingles", "of_first"))
    judged = members.join(first, "group").select(
        "group", "node", size.alias("size"),
        (100 * shared >= percent * (size + F.size("of_first") - shared)).alias("settled"))
    judged = materialize(judged.dropDuplicates(["node"]), "judged-members")
    sizes = judged.groupBy("group").agg(*[
        F.ceil(F.sum(F.when(part, F.col("size")).otherwise(0)) / SHINGLES_A_BLOCK).cast("int").alias(name)
        for part, name in ((F.col("settled"), "settled_blocks"), (~F.col("settled"), "loose_blocks"))])
    settled = judged.where("settled").select("group", "node")
    star = settled.select(F.col("group").alias("a"), F.col("node").alias("b"))
    return compare_sets(split_groups(sets, settled, materialize(sizes, "group-blocks")), percent).union(star)


def minhash_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups: doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Two documents link if their sets of distinct shingles share at least ``percent`` of
    their union. Takes columns doc_id and text, ignores others, and returns a row for
    each input row. Whole texts count, however long. Equal sets are one node however many
    documents have them. Null and wordless texts have an empty set and link with nothing.
    A row without an id takes part in no group and has no component. Ids are taken to be
    unique: different texts under one id may be treated as linked.
    """
    prints = materialize(set_signatures(docs, shingle_words), "minhash")
    present = prints.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    nodes = materialize(
        present.groupBy("digest", "signature", "bands").agg(F.min("doc_id").alias("node")), "minhash-nodes")
    groups = connected_components(candidate_links(nodes, percent / 100)).withColumnRenamed("component", "group")
    sets = materialize(member_sets(docs, materialize(groups, "minhash-groups"), shingle_words), "minhash-sets")
    components = connected_components(confirmed_links(sets, percent))
    named = materialize(
        nodes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component")),
        "minhash-components")
    return prints.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.expr("CASE WHEN doc_id IS NOT NULL THEN coalesce(component, doc_id) END").alias("component_id"))
