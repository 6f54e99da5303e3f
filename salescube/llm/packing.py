"""Packing token sequences so that a window holds documents that share rare terms.

Documents are sorted by their heaviest shared terms and packed in shards, so those that
share rare terms meet wherever they lie in the input. Each shard has an inverted index
with BM25 weights, whose document frequencies come from the whole corpus. Starting from a seed document,
the index returns the unused documents most like it, and they fill the rest of its
window one after the other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescube.llm.encoding import encoder
from salescube.llm.storage import materialize

K1, B = 1.2, 0.75
# Terms of a document by which it is sorted, the heaviest first.
TOPIC_TERMS = 3
# Terms that one in so many documents of a shard has are looked up in a table of all its documents.
COMMON = 4
# Tokens of a shard; a larger document is a shard of its own.
SHARD_TOKENS = 1_000_000
# Tokens of a task, at most about.
TASK_TOKENS = 16_000_000
PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Columns doc_id and ids (little-endian, each text followed by ``end_id``), and width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        end = np.array([end_id], dtype=f"<u{encode.width}").tobytes()
        for batch in batches:
            ids = pa.array([found + end for found in encode.encode(batch["text"].to_pylist())], pa.binary())
            width = pa.array(np.full(len(ids), encode.width, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, width], names=["doc_id", "ids", "width"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids binary, width int")


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(ids, f"<u{width}") for ids, width in zip(batch["ids"].to_pylist(), batch["width"].to_pylist())]


def term_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of a document in ascending order, and how often each occurs."""
    # The stable sort takes linear time for ids of two bytes.
    ids = np.sort(ids, kind="stable")
    edges = np.ones(len(ids) + 1, dtype=bool)
    np.not_equal(ids[1:], ids[:-1], out=edges[1:-1])
    edges = edges.nonzero()[0]
    return ids[edges[:-1]], edges[1:] - edges[:-1]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the task's documents have each term."""
    counts = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        for ids in _ids(batch):
            if ids.max() >= len(counts):
                counts = np.pad(counts, (0, int(ids.max()) + 1))
            counts[term_counts(ids)[0]] += 1
    terms = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts[terms])], names=["term", "documents"])


class Terms(NamedTuple):
    """Documents and weight of each term, and the length of all documents in tokens."""

    documents: np.ndarray
    idf: np.ndarray
    mean_length: float
    tokens: int


def term_weights(encoded: DataFrame) -> Terms:
    """Inverse document frequency of each term over all documents.

    The terms are the tokenizer's ids, so the table has a row for each of its entries
    at most, however large the corpus.
    """
    total = encoded.agg(F.count("*").alias("n"), F.sum(F.length("ids") / F.col("width")).alias("tokens")).first()
    rows = encoded.mapInArrow(_count_terms, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n")).collect()
    counts = np.zeros(max((row["term"] for row in rows), default=0) + 1, dtype=np.int64)
    for row in rows:
        counts[row["term"]] = row["n"]
    idf = np.log1p((total["n"] - counts + 0.5) / (counts + 0.5)).astype(np.float32)
    tokens = int(total["tokens"] or 0)
    return Terms(counts, idf, tokens / total["n"] if tokens else 1.0, tokens)


def topic(ids: np.ndarray, terms: Terms) -> list[int]:
    """The heaviest terms of a document that another one has too; -1 where there are no more."""
    own, counts = term_counts(ids)
    weight = np.where(terms.documents[own] > 1, terms.idf[own] * counts / (counts + K1), 0)
    found = []
    for _ in range(TOPIC_TERMS):
        best = int(weight.argmax())
        found.append(int(own[best]) if weight[best] > 0 else -1)
        weight[best] = 0
    return found


def by_topic(encoded: DataFrame, terms: Terms) -> DataFrame:
    """The encoded documents in the order of their topics, over tasks of bounded size.

    A topic with very many documents spreads over tasks by their ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = pa.array([topic(ids, terms) for ids in _ids(batch)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, topics], names=[*batch.schema.names, "topic"])

    tasks = max(encoded.sparkSession.sparkContext.defaultParallelism, -(-terms.tokens // TASK_TOKENS))
    keyed = encoded.mapInArrow(run, "doc_id long, ids binary, width int, topic array<int>")
    order = [*(F.col("topic")[k] for k in range(TOPIC_TERMS)), F.xxhash64("doc_id"), F.col("doc_id")]
    return keyed.repartitionByRange(tasks, *order).sortWithinPartitions(*order, F.crc32("ids")).drop("topic")


class ShardIndex:
    """BM25 over the documents of a shard."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        lengths = np.array([len(ids) for ids in docs])
        self.size = len(docs)
        own, counts = zip(*map(term_counts, docs))
        owner, term, counts = np.repeat(np.arange(self.size), [len(terms) for terms in own]), np.concatenate(own), np.concatenate(counts)
        damped = counts + K1 * (1 - B + B * lengths[owner] / mean_length)
        weight = (idf[term] * counts * (K1 + 1) / damped).astype(np.float32)
        # The table has COMMON entries at most for each term of each document.
        common = np.bincount(term, minlength=len(idf)) * COMMON >= self.size
        self.row, in_table = np.where(common, np.cumsum(common) - 1, -1), common[term]
        self.table = np.zeros((np.count_nonzero(common), self.size))
        self.table[self.row[term[in_table]], owner[in_table]] = weight[in_table]
        rare = np.flatnonzero(~in_table)
        by_term = rare[np.argsort(term[rare], kind="stable")]
        self.owner, self.weight = owner[by_term], weight[by_term].astype(np.float64)
        self.begins = np.searchsorted(term[by_term], np.arange(len(idf) + 1))
        self.queries = own

    def scores(self, seed: int) -> np.ndarray:
        """How well each document of the shard matches the seed's terms."""
        terms = self.queries[seed]
        row = self.row[terms]
        asked = np.zeros(len(self.table))
        asked[row[row >= 0]] = 1
        rare = terms[row < 0]
        begins, sizes = self.begins[rare], self.begins[rare + 1] - self.begins[rare]
        at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.owner[at], self.weight[at], self.size) + asked @ self.table


def packing_order(docs: list[np.ndarray], index: ShardIndex, window: int) -> list[int]:
    """The documents in the order in which they fill the windows.

    A seed takes what windows it needs. The best match that still fits into the rest of
    the last one follows, then the next; if none fits, the best match is cut at the
    window's end and is the next seed. Without a match the next unused document follows.
    """
    lengths = np.array([len(ids) for ids in docs])
    unused = np.ones(len(docs), dtype=bool)
    order: list[int] = []
    following, filled = iter(range(len(docs))), 0
    seed = None
    while len(order) < len(docs):
        scores = np.where(unused, index.scores(seed), 0) if seed is not None else np.zeros(len(docs))
        seed = None
        while seed is None and len(order) < len(docs):
            room = -filled % window
            fitting = np.where(lengths <= room, scores, 0)
            pick = int(fitting.argmax())
            if not fitting[pick] > 0:
                pick = int(scores.argmax())
                pick = seed = pick if scores[pick] > 0 else next(k for k in following if unused[k])
            order.append(pick)
            unused[pick], scores[pick] = False, 0
            filled += int(lengths[pick])
            if filled % window == 0:
                seed = pick
    return order


def sequence_starts(total: int, window: int) -> np.ndarray:
    """Where sequences begin: full windows, then the rest in falling powers of two, so none is padded."""
    full, rest = divmod(total, window)
    lengths = [window] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    return np.concatenate(([0], np.cumsum(lengths)))


def packed_pieces(numbers: list[int | None], docs: list[np.ndarray], order: list[int], window: int, sequence: int) -> tuple[pa.RecordBatch, int]:
    """The pieces into which sequences cut the documents, and the next free sequence number."""
    order = np.array(order)
    ids = np.concatenate([docs[k] for k in order]).astype("<u4")
    ends = np.cumsum([len(docs[k]) for k in order])
    begins = np.concatenate(([0], ends[:-1]))
    sequences = sequence_starts(len(ids), window)
    cuts = np.union1d(sequences[:-1], begins)
    length = np.diff(np.append(cuts, len(ids)))
    place = np.searchsorted(begins, cuts, side="right") - 1
    inside = np.searchsorted(sequences, cuts, side="right") - 1
    raw = memoryview(ids.tobytes())
    crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(cuts.tolist(), length.tolist())]
    columns = {
        "doc_id": pa.array([numbers[k] for k in order[place]], pa.int64()), "start": cuts - begins[place], "length": length,
        "ids_crc32": crc, "doc_tokens": (ends - begins)[place], "sequence_id": sequence + inside, "offset": cuts - sequences[inside],
    }
    return pa.RecordBatch.from_pydict({n: pa.array(c, pa.int64()) for n, c in columns.items()}), sequence + len(sequences) - 1


def _pack(batches: Iterator[pa.RecordBatch], idf: np.ndarray, mean_length: float, window: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    sequence = TaskContext.get().partitionId() << 40
    numbers, docs, size = [], [], 0
    for batch in batches:
        for number, ids in zip(batch["doc_id"].to_pylist(), _ids(batch)):
            if docs and size + len(ids) > SHARD_TOKENS:
                order = packing_order(docs, ShardIndex(docs, idf, mean_length), window)
                found, sequence = packed_pieces(numbers, docs, order, window, sequence)
                yield found
                numbers, docs, size = [], [], 0
            numbers.append(number)
            docs.append(ids)
            size += len(ids)
    if docs:
        order = packing_order(docs, ShardIndex(docs, idf, mean_length), window)
        yield packed_pieces(numbers, docs, order, window, sequence)[0]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 1024) -> DataFrame:
    """Pack the ids of all documents into sequences of at most ``window`` tokens.

    Takes columns doc_id and text and ignores others. A null text counts as empty and
    has the end id alone. Returns a row for each piece of a document: doc_id, start and
    length in its ids, their CRC-32 as unsigned 32-bit numbers, doc_tokens (all its ids),
    and sequence_id and offset, where the piece lies. Every id is in one piece. Only the
    end of a shard gives sequences shorter than the window, each of a power of two.
    Rows without an id or that repeat one are packed like any other. A text of any
    length is packed whole; one that fills a shard has it for itself.
    """
    if window & (window - 1):
        raise ValueError("the window is a power of two")
    encoded = materialize(encode_documents(docs, tokenizer_file, end_id), "packing-ids")
    terms = term_weights(encoded)
    pack = partial(_pack, idf=terms.idf, mean_length=terms.mean_length, window=window)
    return by_topic(encoded, terms).mapInArrow(pack, PIECES_SCHEMA)
