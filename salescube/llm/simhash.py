"""Near duplicates by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescube.llm.components import connected_components
from salescube.llm.runs import linked, shared_runs, whole_runs
from salescube.llm.storage import materialize

SEED = 42
# The two halves of a fingerprint, as shifts.
HALVES = (32, 0)
# Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit fingerprint of a UTF-8 text: a bit is 1 if over half of the shingle hashes have it.

    A-Z is lower-cased, words are what ASCII white space divides, shingles count as
    often as they occur. A text of fewer words is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + SHINGLES_AT_ONCE].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Columns doc_id and bits (the fingerprint as a signed long); a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text or b"", shingle_words) for text in batch["text"].to_pylist()]
            bits = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], bits], names=["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def ball_keys(bits: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Keys under which fingerprints meet all others within ``max_distance`` bits (4 at most).

    Of two such fingerprints either the upper halves differ in 2 bits at most or the
    lower halves in 1. Each upper half is listed with all values 1 bit away, so that
    halves 2 bits apart meet between them. Lower halves 1 bit apart have an odd and an
    even number of ones: the even ones are listed with all values 1 bit away, the odd
    ones alone.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("fingerprints are compared up to 4 bits apart")
    upper, lower = ((bits >> np.uint64(shift)) & np.uint64(0xFFFFFFFF) for shift in HALVES)
    none = np.uint64(0)
    even = np.bitwise_count(lower) % 2 == 0
    for flip in (none, *(np.uint64(1 << k) for k in range(32))):
        yield upper ^ flip
        key = (lower ^ flip) | np.uint64(1 << 32)
        yield key if flip == none else np.where(even, key, np.uint64(1 << 33))


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links a, b between the ``node`` of distinct fingerprints (node, bits) that are near.

    The links connect every group that all near pairs would connect; within a group
    they are fewer than its members, not all pairs.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy().view(np.uint64)
            for keys in ball_keys(bits, max_distance):
                listed = pa.array(keys != np.uint64(1 << 33))
                found = [pa.array(keys.view(np.int64)), batch["node"], batch["bits"]]
                yield pa.RecordBatch.from_arrays(found, names=["key", "node", "bits"]).filter(listed)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            keys, node, bits = (table[c].to_numpy() for c in ("key", "node", "bits"))
            links = [
                (node[at + i], node[at + j])
                for at, end in shared_runs(keys)
                for i, j in linked(end - at, lambda i, others, own=bits[at:end]: (
                    np.bitwise_count((own[others] ^ own[i]).view(np.uint64)) <= max_distance))
            ]
            if links:
                pairs = np.array(links, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    keyed = prints.select("node", "bits").mapInArrow(spread, "key long, node long, bits long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Near-duplicate groups: doc_id, bits and component_id, the smallest doc_id that links reach.

    Takes columns doc_id and text, ignores others, and returns a row for each input
    row. Equal fingerprints are one node however many documents have them. Null and
    wordless texts have fingerprint 0 and link like any other. A row without an id
    takes part in no group and has no component.
    """
    prints = materialize(simhash_fingerprints(docs, shingle_words), "simhash")
    nodes = materialize(prints.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    groups = connected_components(near_fingerprints(nodes, max_distance))
    named = materialize(
        nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component")), "simhash-groups"
    )
    return prints.join(named, "bits", "left").select(
        "doc_id", "bits", F.expr("CASE WHEN doc_id IS NOT NULL THEN component END").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents with one of each near-duplicate group: the one with the smallest doc_id.

    Keeps all columns. Rows that repeat the kept doc_id stay one row; rows without an id stay.
    """
    kept = materialize(
        simhash_groups(docs, shingle_words, max_distance).where("doc_id = component_id").select("doc_id").distinct(), "simhash-kept"
    )
    single = docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(docs.where("doc_id IS NULL"))
