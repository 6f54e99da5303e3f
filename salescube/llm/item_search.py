"""Best documents for each item of a query set: the items are indexed, the documents stream past.

The usual search keeps an index of all documents and looks queries up in it. Here the
items are the small side. Their terms form an inverted index that every task gets, each
document's term counts run through it once, and each item keeps a bounded heap of the
best documents of that task. The heaps are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescube.llm.storage import materialize

# ASCII letters and digits and all characters beyond ASCII form terms; A-Z lose their case.
FOLDED = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
# Bytes of a text that are split into terms at once.
BYTES_AT_ONCE = 1 << 20
# An index that tasks get at once holds at most so many items and distinct terms of items.
ITEMS_AT_ONCE = 2_000
POSTINGS_AT_ONCE = 200_000
# Heaps of an item are merged in so many groups first.
MERGE_GROUPS = 64
# Weight of a document's length in percent, and the factor of the saturation constant.
LENGTH_PERCENT, SATURATION = 75, 8


class ItemIndex(NamedTuple):
    """Item ids by number, term numbers, and per term the items that hold it and how often."""

    item_ids: list[int | None]
    terms: dict[bytes, int]
    postings: list[tuple[np.ndarray, np.ndarray]]


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, some at a time."""
    folded, at = (text or b"").translate(FOLDED), 0
    while at < len(folded):
        end = folded.find(b" ", at + BYTES_AT_ONCE)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


def count_terms(text: bytes | None, known: dict[bytes, int] | None = None) -> tuple[int, Counter]:
    """How many terms a text has, and how often it has each (of the ``known`` ones)."""
    n, counts = 0, Counter()
    for terms in terms_of(text):
        n += len(terms)
        counts.update(terms if known is None else filter(known.__contains__, terms))
    return n, counts


def index_items(items: Iterable[tuple[int | None, bytes | None]]) -> Iterator[ItemIndex]:
    """Inverted indexes over the items, each of bounded size."""
    ids: list[int | None] = []
    found: dict[bytes, list[tuple[int, int]]] = {}
    size = 0

    def index() -> ItemIndex:
        postings = [tuple(np.array(column, dtype=np.int64) for column in zip(*held)) for held in found.values()]
        return ItemIndex(ids, {term: k for k, term in enumerate(found)}, postings)

    for item_id, text in items:
        counts = count_terms(text)[1]
        if ids and (len(ids) == ITEMS_AT_ONCE or size + len(counts) > POSTINGS_AT_ONCE):
            yield index()
            ids, found, size = [], {}, 0
        for term, times in counts.items():
            found.setdefault(term, []).append((len(ids), times))
        ids.append(item_id)
        size += len(counts)
    if found:
        yield index()


def _matched_terms(docs: DataFrame, shared) -> DataFrame:
    """Per document with a term: its number of terms, and number and count of those in the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.terms
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                n, counts = count_terms(text.as_py(), known)
                if n:
                    rows.append((doc_id, n, [known[term] for term in counts], list(counts.values())))
            columns = zip(*rows) if rows else ([], [], [], [])
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)], names=["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def _search(docs: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """The ``k`` best documents of each item of one index."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(index)
    matched = materialize(_matched_terms(docs, shared), "item-terms")
    n_docs, n_terms = matched.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(index.terms), dtype=np.int64)
    for term, documents in held:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * documents + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, _, postings = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in item_ids]
        least = np.ones(len(item_ids), dtype=np.int64)
        scores = np.zeros(len(item_ids), dtype=np.int64)
        for batch in batches:
            for doc_id, n, terms, counts in zip(*(batch[c] for c in ("doc_id", "n", "terms", "counts"))):
                terms, counts = (np.asarray(x.values) for x in (terms, counts))
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n.as_py() * n_docs // n_terms
                gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + SATURATION * length))
                scores[:] = 0
                for term, gain in zip(terms.tolist(), gains.tolist()):
                    holders, times = postings[term]
                    scores[holders] += gain * times
                for item in np.flatnonzero(scores >= least).tolist():
                    heap, entry = heaps[item], (int(scores[item]), -doc_id.as_py())
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        least[item] = heap[0][0]
        rows = [(i, item_ids[i], -minus_id, score) for i, heap in enumerate(heaps) for score, minus_id in heap]
        columns = zip(*rows) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in columns], names=["item", "item_id", "doc_id", "score"])

    best = matched.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        run, "item long, item_id long, doc_id long, score long")
    merged = best.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS)))
    for keys in (["item", "part"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        merged = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return merged.select("item_id", "rank", "doc_id", "score")


def search_items(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each item by BM25 in whole numbers: item_id, rank, doc_id, score.

    ``items`` has item_id and text, ``docs`` doc_id and text; other columns are ignored.
    Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A-Z
    are lower-cased. Whole texts count, however long; null texts have no terms. A term
    that an item repeats counts as often. Equal scores rank by doc_id; documents without
    a term that tells documents apart have score 0 and are left out, so an item may have
    fewer than ``k`` rows or none.

    Rows that repeat a doc_id or item_id count as documents or items of their own.
    Documents without an id count in the statistics and are never returned. Many items
    are searched for in several passes, so that no task gets an index without bound.
    """
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    found = [_search(docs, index, k) for index in index_items((r[0], r[1]) for r in rows.toLocalIterator())]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)
