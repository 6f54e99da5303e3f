"""Hard negatives for embedding training, found through an inverted multi-index.

A hard negative of an anchor and its positive is a row of another label that scores
nearly as high as the positive. Vectors are split into halves, each half has a codebook
of its own, and the pairs of half codes form cells. A cell's rows can't score above the
sum of its two half bounds: the anchor half times the centre, plus the anchor half's
length times the radius. Cells are visited by falling bound with a heap, and a search
ends once no unvisited cell can change its result, so results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescube.llm.storage import materialize

# Codes in each half's codebook.
CODES = 16
# Rows that codebooks are fitted on at most, and rounds of fitting. All rows are indexed.
SAMPLE_ROWS, FIT_ROUNDS = 20_000, 10
# Rows that a task indexes and searches at once, and anchors that all tasks get at once.
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 50_000, 10_000
# Components are counted in steps of 1/256.
STEPS = 256

WINDOW = ["anchor_id", "lowest", "highest"]
HIT_COLUMNS = [*WINDOW, "vec_id", "score"]
# Scores are whole numbers; rounding errors of their bounds are smaller than this share of the lengths.
ROUNDING = 1e-9


def whole_vectors(rows: DataFrame) -> DataFrame:
    """Columns vec_id, label and vector (whole numbers) of the rows that take part, one per id."""
    each = F.col("embedding").cast("array<double>")
    finite = F.forall(each, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(each) > 0) & finite
    typed = rows.where(usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform(each, lambda x: F.floor(x * STEPS)).alias("vector"))
    return typed.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def fit_codebook(vectors: np.ndarray, codes: int = CODES) -> np.ndarray:
    """Centres of the vectors by k-means, started from evenly spaced rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(codes, len(vectors))).astype(int)].astype(float)
    for _ in range(FIT_ROUNDS):
        nearest = nearest_codes(vectors, centres)
        for code in np.unique(nearest):
            centres[code] = vectors[nearest == code].mean(axis=0)
    return centres


def nearest_codes(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each vector."""
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


class MultiIndex:
    """Vectors in cells of two half codes, with the radius of each half code."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.codebooks, self.middle, self.radii = codebooks, codebooks[0].shape[1], []
        codes = []
        for half, centres in zip(self.halves(vectors), codebooks):
            code = nearest_codes(half, centres)
            radius = np.zeros(len(centres))
            np.maximum.at(radius, code, np.linalg.norm(half - centres[code], axis=1))
            self.radii.append(radius)
            codes.append(code)
        cells = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.longest = np.linalg.norm(vectors, axis=1).max()
        self.ends = np.cumsum(np.bincount(cells, minlength=len(codebooks[0]) * len(codebooks[1])))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., : self.middle], vectors[..., self.middle :]

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """The cells that hold rows, by falling bound of their rows' scores with ``anchor``."""
        bounds = [
            half @ centres.T + np.linalg.norm(half) * radius
            for half, centres, radius in zip(self.halves(anchor), self.codebooks, self.radii)
        ]
        first, second = (np.argsort(-bound) for bound in bounds)
        upper, lower = bounds[0][first], bounds[1][second]
        slack = ROUNDING * np.linalg.norm(anchor) * self.longest
        # Each row of sums falls from left to right, so its next sum enters when one leaves.
        heap = [(-(upper[0] + lower[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(lower):
                heapq.heappush(heap, (-(upper[i] + lower[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(upper):
                heapq.heappush(heap, (-(upper[i + 1] + lower[0]), i + 1, 0))
            cell = int(first[i]) * len(self.codebooks[1]) + int(second[j])
            start = int(self.ends[cell - 1]) if cell else 0
            if start < self.ends[cell]:
                yield slack - bound, slice(start, int(self.ends[cell]))

    def best(self, anchor: np.ndarray, fits: Callable[[slice], np.ndarray], windows: np.ndarray, k: int) -> list[np.ndarray]:
        """For each window (lowest, highest score) the places and scores of its ``k`` best fitting rows.

        Cells come by falling bound; the search ends when the bound is below what every
        window still takes: its lowest score, or the score of its last row once it is full.
        """
        found = [np.empty((0, 2), dtype=np.int64) for _ in windows]
        needed = windows[:, 0].copy()
        for bound, cell in self.cells(anchor):
            if bound < needed.min():
                break
            scores = self.vectors[cell] @ anchor
            fitting = fits(cell)
            for w in np.flatnonzero(needed <= scores.max()).tolist():
                new = np.flatnonzero(fitting & (scores >= needed[w]) & (scores <= windows[w, 1]))
                if len(new):
                    both = np.concatenate([found[w], np.stack([cell.start + new, scores[new]], axis=1)])
                    found[w] = both[np.lexsort((self.ids[both[:, 0]], -both[:, 1]))[:k]]
                    if len(found[w]) == k:
                        needed[w] = found[w][-1, 1]
        return found


def _matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; short ones are filled up with zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    for row, vector in zip(out, column):
        row[: len(vector)] = vector
    return out


def _indexes(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray], width: int) -> Iterator[MultiIndex]:
    """Indexes over the rows of a task, some at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            yield _index(held, codebooks, width)
            held = []
    if sum(map(len, held)):
        yield _index(held, codebooks, width)


def _index(batches: list[pa.RecordBatch], codebooks: list[np.ndarray], width: int) -> MultiIndex:
    rows = pa.Table.from_batches(batches)
    vectors = _matrix(rows["vector"].to_pandas(), width)
    return MultiIndex(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors, codebooks)


class Anchors(NamedTuple):
    """A block of anchors with the score windows that each asks for, as pairs of lowest and highest."""

    ids: list[int]
    labels: list[int]
    windows: list[list[list[int]]]
    vectors: np.ndarray


def _search(rows: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], width: int, k: int, same_label: bool) -> DataFrame:
    """For each anchor (anchor_id, label, vector, windows) hits of every window from each task's rows.

    Anchors come to all tasks in blocks of bounded size, one pass over the rows for each.
    """

    def hits(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in _indexes(batches, codebooks, width):
            found = []
            for anchor_id, label, windows, vector in zip(*shared.value):

                def fits(cell: slice) -> np.ndarray:
                    same = index.labels[cell] == label
                    return same & (index.ids[cell] != anchor_id) if same_label else ~same

                for window, best in zip(windows, index.best(vector, fits, np.array(windows, dtype=np.int64), k)):
                    found += [(anchor_id, *window, index.ids[at], score) for at, score in best]
            columns = np.array(found, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=HIT_COLUMNS)

    spark, parts = rows.sparkSession, []
    blocks = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == number).toPandas()
        shared = spark.sparkContext.broadcast(Anchors(
            block["anchor_id"].tolist(), block["label"].tolist(), block["windows"].tolist(), _matrix(block["vector"], width)))
        found = rows.mapInArrow(lambda batches, shared=shared: hits(shared, batches), ", ".join(f"{c} long" for c in HIT_COLUMNS))
        parts.append(materialize(found, "anchor-hits"))
        shared.destroy()
    return reduce(DataFrame.union, parts)


def _first(hits: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``rows`` has vec_id, label and embedding; other columns are ignored. Components are
    rounded down to steps of 1/256, and a score is the inner product of these whole
    numbers. An anchor's positives are the best other rows of its label; the negatives of
    a positive are the best rows of other labels whose score lies between the two
    percentages of the positive's. Equal scores rank by vec_id. A positive without any
    such row, which includes all with a score below 0, has no rows in the result.

    Rows without an id, label or component, and with a null or non-finite component, take no part.
    Of rows that share an id the smallest by label and vector counts. Vectors of unequal
    length are compared as if the shorter ones ended in zeros.
    """
    vectors = materialize(whole_vectors(rows), "whole-vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    sample = _matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()["vector"], width)
    codebooks = [fit_codebook(half) for half in (sample[:, : width // 2], sample[:, width // 2 :])]

    anchors = vectors.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    any_score = F.array(F.array(F.lit(-(1 << 62)), F.lit(1 << 62)))
    near = _search(vectors, anchors.withColumn("windows", any_score), codebooks, width, positives, same_label=True)
    best = materialize(_first(near, ["anchor_id"], positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    ranges = best.where("positive_score >= 0").withColumns({
        "lowest": F.expr(f"({least_percent} * positive_score + 99) div 100"),
        "highest": F.expr(f"{most_percent} * positive_score div 100")})
    windows = ranges.groupBy("anchor_id").agg(F.collect_set(F.array("lowest", "highest")).alias("windows"))
    asked = materialize(anchors.join(windows, "anchor_id"), "negative-windows")
    hits = _first(_search(vectors, asked, codebooks, width, negatives, same_label=False), WINDOW, negatives)
    return ranges.join(hits, WINDOW).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
