"""Passages that repeat across documents, found by MinHash over content-chosen paragraphs.

A repeated passage often sits in the middle of other text, so paragraphs are not taken
from the layout. They are runs of 20 words that begin where a hash of the words is the
smallest of its surroundings. The same words choose the same beginnings wherever they
stand: any passage of 50 words or more that two documents share has at least one
paragraph that both list. From there a passage is followed word by word in both
directions, as far as an earlier document has the same words.

Changed copies are found by the layout: each long line, each block of shorter lines and
each short text as a whole is compared with those of other documents by its shingles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescube.llm.components import connected_components
from salescube.llm.minhash import split_groups
from salescube.llm.runs import linked, shared_runs, whole_runs
from salescube.llm.storage import discard, materialize
from salescube.llm.words import WHITE

PARAGRAPH_WORDS = 20
SHINGLE_WORDS = 5
# Of so many neighbouring places one begins a paragraph.
SURROUNDINGS = 31
SIMILARITY = 0.8
RECALL = 0.95
SHINGLES = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
# Texts are worked on together up to so many bytes; a longer one alone.
BYTES_AT_ONCE = 1_000_000
# One task compares up to two blocks of so many paragraphs that share a key.
WORDINGS_A_BLOCK = 500
GAP = SHINGLE_WORDS - 1
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# An odd number has an inverse among 64-bit numbers.
BASE = 0x9E3779B97F4A7C15
# Turns the keys of blocks, so that they meet none of chosen paragraphs.
BLOCK_KEYS = np.uint64(0x5851F42D4C957F2C)


def tuned_bands(similarity: float, recall: float, rows: int = 2) -> int:
    """Fewest bands of ``rows`` MinHash values that let so many similar pairs collide."""
    bands = 1
    while 1 - (1 - similarity**rows) ** bands < recall:
        bands += 1
    return bands


BANDS = tuned_bands(SIMILARITY, RECALL)
_seeds = np.random.default_rng(1)
BYTE_CODES = np.random.default_rng(2).integers(1, 2**63, 256, dtype=np.uint64)
IS_WHITE = np.isin(np.arange(256), list(WHITE.encode()))
MIXERS = _seeds.integers(1, 2**63, 2 * BANDS + SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the high bits of products over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _over(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    n = len(words) - SHINGLE_WORDS + 1
    return _mix(sum(words[j : j + n] * MIXERS[j] for j in range(SHINGLE_WORDS)))


def beginnings(shingles: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Places that hold the smallest hash of some SURROUNDINGS neighbouring places of a text.

    ``room`` is the number of words from each place to the end of its text.
    """
    if len(shingles) < SURROUNDINGS:
        return np.empty(0, dtype=np.int64)
    least = _over(np.minimum, shingles, SURROUNDINGS)
    least[room[: len(least)] < SURROUNDINGS + GAP] = 0
    edge = np.zeros(SURROUNDINGS - 1, dtype=np.uint64)
    chosen = _over(np.maximum, np.concatenate([edge, least, edge]), SURROUNDINGS) == shingles
    return np.flatnonzero(chosen & (room >= PARAGRAPH_WORDS))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = (np.cumprod(np.full(n, base, dtype=np.uint64)) for base in (BASE, pow(BASE, -1, 2**64)))
    return power, inverse


def stretch_hashes(items: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the items from each ``begin`` to its ``end``, wherever they stand."""
    power, inverse = _powers(max(2 * BYTES_AT_ONCE, 1 << len(items).bit_length()))
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(items * power[1 : len(items) + 1])))
    return _mix((total[end] - total[begin]) * inverse[begin])


def word_hashes(joined: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each word, for about BYTES_AT_ONCE at a time."""
    cuts = np.flatnonzero(np.diff(begin // BYTES_AT_ONCE, prepend=-1, append=-1)).tolist()
    parts = [stretch_hashes(BYTE_CODES[joined[begin[at] : end[to - 1]]], begin[at:to] - begin[at], end[at:to] - begin[at])
             for at, to in zip(cuts, cuts[1:])]
    return np.concatenate([np.zeros(0, dtype=np.uint64), *parts])


class JoinedTexts:
    """The words of several texts in one array, with a gap of zeros behind each text.

    A place is a word's number in that array; a shingle begins at every place. One that
    begins in a text of fewer words than it has ends in the gap.
    """

    def __init__(self, texts: list[bytes | None]) -> None:
        texts = [text or b"" for text in texts]
        self._joined = np.frombuffer(b"".join([part for text in texts for part in (text, b"\n")]), dtype=np.uint8)
        edges = np.flatnonzero(np.diff(IS_WHITE[self._joined], prepend=True))
        self._begin, end = edges[::2], edges[1::2]
        self._stops = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        sizes = np.diff(np.searchsorted(self._begin, self._stops), prepend=0)
        self.start = np.cumsum(sizes + GAP) - sizes - GAP
        self.end = self.start + sizes
        self.owner = np.repeat(np.arange(len(texts)), sizes + GAP)
        self.room = self.end[self.owner] - np.arange(len(self.owner))
        self.words = np.zeros(len(self.owner) + GAP, dtype=np.uint64)
        self.words[: len(self.owner)][self.room > 0] = word_hashes(self._joined, self._begin, end)
        self.shingles = shingle_hashes(self.words)

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """First place of each block and the place behind its last word.

        A line of PARAGRAPH_WORDS words or more is a block, as are neighbouring shorter lines
        up to a blank one if they have as many together. A text with no room for a chosen
        paragraph is one block, however short.
        """
        breaks = np.flatnonzero(self._joined == ord("\n"))
        sizes = np.diff(np.searchsorted(self._begin, breaks), prepend=0)
        owner = np.searchsorted(self._stops, breaks, side="right")
        alone = (sizes == 0) | (sizes >= PARAGRAPH_WORDS)
        first = np.flatnonzero(alone | np.concatenate(([True], alone[:-1] | (np.diff(owner) != 0))))
        begin = (np.cumsum(sizes) - sizes)[first] + GAP * owner[first]
        size = np.add.reduceat(sizes, first)
        short = self.end - self.start < SURROUNDINGS + GAP
        found = (size >= PARAGRAPH_WORDS) & ~short[owner[first]]
        whole = short & (self.end > self.start)
        begin, end = np.append(begin[found], self.start[whole]), np.append((begin + size)[found], self.end[whole])
        order = np.argsort(begin)
        return begin[order], end[order]


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BYTES_AT_ONCE of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        yield from (batch.slice(at, end - at) for at, end in zip(cuts, cuts[1:]) if end > at)


def wording(shingles: np.ndarray) -> np.ndarray:
    """A hash of all words of each paragraph, from the shingles that cover them."""
    parts = shingles[:, ::SHINGLE_WORDS]
    return _mix(sum(parts[:, j] * MIXERS[j] for j in range(parts.shape[1])))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of paragraphs with equally many shingles, which are their rows."""
    return joined_keys([(shingles * mixer).min(axis=1) for mixer in MIXERS[: 2 * BANDS]])


def joined_keys(least: list[np.ndarray]) -> np.ndarray:
    """A column of keys for each band, from the MinHash values; the last two bits name the band."""
    keys = [_mix(a * MIXERS[0] + b * MIXERS[1]) for a, b in zip(least[::2], least[1::2])]
    return np.stack([key & ~np.uint64(3) | np.uint64(band) for band, key in enumerate(keys)], axis=1)


def paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, JoinedTexts, np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: their joined words, places of chosen paragraphs, and begins and ends of blocks."""
    for batch in small_parts(batches):
        texts = JoinedTexts(batch["text"].to_pylist())
        yield batch, texts, beginnings(texts.shingles, texts.room), *texts.blocks()


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for name, v in columns.items()})


def _list_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of paragraphs (``size`` is 0) and blocks (``size`` is their number of words).

    Each wording is listed once for some texts at a time, with its first place and its count.
    """
    for batch, texts, chosen, begin, end in paragraphs(batches):
        ids = batch["doc_id"].to_numpy()

        def firsts(at: np.ndarray, same: np.ndarray, ids: np.ndarray = ids, texts: JoinedTexts = texts) -> tuple[np.ndarray, dict]:
            owner = texts.owner[at]
            place = at - texts.start[owner]
            order = np.lexsort((place, ids[owner], same))
            wordings, first, count = np.unique(same[order], return_index=True, return_counts=True)
            first = order[first]
            return first, {"wording": wordings, "doc_id": ids[owner[first]], "begin": place[first], "n": count}

        spots = texts.shingles[chosen[:, None] + np.arange(SHINGLES)]
        first, columns = firsts(chosen, wording(spots))
        for key in band_keys(spots[first]).T:
            yield _batch(key=key, **columns, size=np.zeros(len(first), dtype=np.int64))
        if len(begin):
            # Every other range lies between two blocks.
            bounds = np.stack((begin, np.maximum(begin + 1, end - GAP)), axis=1).ravel()
            least = [np.minimum.reduceat(texts.shingles * mixer, bounds)[::2] for mixer in MIXERS[: 2 * BANDS]]
            first, columns = firsts(begin, stretch_hashes(texts.words, begin, end))
            for key in (joined_keys(least)[first] ^ BLOCK_KEYS).T:
                yield _batch(key=key, **columns, size=(end - begin)[first])


def stretches(begin: np.ndarray, first: np.ndarray | int, end: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretch starts that ends with each paragraph, and where the one ends that starts with it.

    They reach to the neighbouring paragraph and include it; the outer ones reach to the
    text's edges, ``first`` and ``end``.
    """
    low = np.maximum(np.concatenate(([0], begin))[:-1], first)
    return low, np.minimum(np.append(begin + PARAGRAPH_WORDS, np.iinfo(np.int64).max)[1:], end)


def _list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every paragraph, with hashes of the stretches on its left and right, and every block, without them."""
    for batch, texts, chosen, begin, end in paragraphs(batches):
        ids = batch["doc_id"].to_numpy()
        digests = np.array([xxhash.xxh64_intdigest(text or b"") for text in batch["text"].to_pylist()], dtype=np.uint64)

        def placed(at: np.ndarray, to: np.ndarray, ids: np.ndarray = ids, digests: np.ndarray = digests, texts: JoinedTexts = texts) -> dict:
            owner = texts.owner[at]
            return {"doc_id": ids[owner], "digest": digests[owner], "begin": at - texts.start[owner], "end": to - texts.start[owner]}

        owner, close = texts.owner[chosen], chosen + PARAGRAPH_WORDS
        low, high = stretches(chosen, texts.start[owner], texts.end[owner])
        yield _batch(wording=wording(texts.shingles[chosen[:, None] + np.arange(SHINGLES)]), **placed(chosen, close),
                     left=stretch_hashes(texts.words, low, close), right=stretch_hashes(texts.words, chosen, high),
                     block=np.zeros(len(chosen), dtype=bool))
        none = np.zeros(len(begin), dtype=np.int64)
        yield _batch(wording=stretch_hashes(texts.words, begin, end), **placed(begin, end), left=none, right=none, block=none == 0)


def _collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wordings that occur more than once (by the first band) or share a key with another document's.

    Paragraphs of one document may overlap and then collide; that alone says nothing.
    """
    for table in whole_runs(batches):
        key, same, doc_id, begin, n, size = (table[c].to_numpy() for c in ("key", "wording", "doc_id", "begin", "n", "size"))
        new_key = np.concatenate(([True], np.diff(key) != 0))
        new = new_key | np.concatenate(([True], np.diff(same) != 0))
        first = np.flatnonzero(new)
        count = np.add.reduceat(n, first)
        run = np.cumsum(new_key[first]) - 1
        runs = np.flatnonzero(new_key[first])
        near = (np.minimum.reduceat(doc_id[first], runs) != np.maximum.reduceat(doc_id[first], runs))[run]
        keep = near | ((count > 1) & (key[first] & 3 == 0))
        at = first[keep]
        yield _batch(key=key[at], wording=same[at], doc_id=doc_id[at], begin=begin[at], n=count[keep], size=size[at], near=near[keep])


def _fetch_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of paragraphs (``size`` is 0) and blocks, each checked against its wording."""
    for batch in small_parts(batches):
        texts = JoinedTexts(batch["text"].to_pylist())
        spots = batch["spots"].flatten()
        owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["spots"]).to_numpy())
        key, same, begin, size = (spots.field(c).to_numpy() for c in ("key", "wording", "begin", "size"))
        at = begin + texts.start[owner]
        end = at + np.where(size > 0, size, PARAGRAPH_WORDS)
        # Another text may have the same id.
        own = np.flatnonzero(end <= texts.end[owner])
        found = np.where(size[own] > 0, stretch_hashes(texts.words, at[own], end[own]),
                         wording(texts.shingles[np.minimum(at[own][:, None] + np.arange(SHINGLES), len(texts.shingles) - 1)]))
        own = own[found.view(np.int64) == same[own]]
        n = np.maximum(1, end[own] - at[own] - GAP)
        bounds = np.concatenate(([0], np.cumsum(n)))
        inside = np.arange(bounds[-1]) + np.repeat(at[own] - bounds[:-1], n)
        shingles = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(texts.shingles[inside].view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(key[own]), pa.array(same[own]), shingles], names=["key", "wording", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between colliding paragraphs whose exact Jaccard similarity suffices."""
    for table in whole_runs(batches):
        same, lists = table["wording"].to_numpy(), table["shingles"].combine_chunks()
        row = np.repeat(np.arange(len(same)), pc.list_value_length(lists).to_numpy())
        names, number = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        # The distinct shingles of each row, one row after another.
        row, number = np.divmod(np.unique(row * len(names) + number), len(names))
        size = np.bincount(row, minlength=len(same))
        start = np.concatenate(([0], np.cumsum(size)))
        # Most groups are settled by comparing all their rows with the first one at once.
        runs = np.array(shared_runs(table["key"].to_numpy()), dtype=np.int64).reshape(-1, 2)
        new = np.concatenate(([True], np.diff(table["key"].to_numpy()) != 0))
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        code, leads = first[row] * len(names) + number, first[row] == row
        both = np.bincount(row[np.isin(code, code[leads])], minlength=len(same))
        alike = both >= SIMILARITY * (size + size[first] - both)
        links = list(zip(same[first[~new & alike]], same[~new & alike]))
        far = np.concatenate(([0], np.cumsum(~alike)))
        open_runs = runs[(far[runs[:, 1]] > far[runs[:, 0]]) & (runs[:, 1] - runs[:, 0] > 2)]
        marked = np.zeros(len(names), dtype=np.int64)
        for at, end in open_runs.tolist():

            def near(i: int, others: np.ndarray, at: int = at, end: int = end, marked: np.ndarray = marked,
                     number: np.ndarray = number, start: np.ndarray = start, size: np.ndarray = size) -> np.ndarray:
                own = number[start[at + i] : start[at + i + 1]]
                marked[own] = 1
                shared = np.add.reduceat(marked[number[start[at] : start[end]]], start[at:end] - start[at])[others]
                marked[own] = 0
                return shared >= SIMILARITY * (len(own) + size[at + others] - shared)

            links += [(same[at + i], same[at + j]) for i, j in linked(end - at, near)]
        if links:
            a, b = np.array(links, dtype=np.int64).T
            yield _batch(a=a, b=b)


def similar_wordings(sets: DataFrame) -> DataFrame:
    """Links a, b that connect all wordings under a key which are alike.

    ``sets`` has columns key, wording and shingles (array). The wordings under a crowded key are first
    compared with one of them; those alike need not be compared with each other. The
    others meet all wordings of the key, each pair of blocks in a task of its own.
    """
    counts = sets.groupBy("key").agg(F.count("*").alias("n"), F.min("wording").alias("first"))
    crowded = materialize(counts.where(F.col("n") > WORDINGS_A_BLOCK).select("key", "first"), "crowded-keys")
    members = sets.join(crowded, "key")
    first = members.where("wording = first").dropDuplicates(["key"]).select("key", F.col("shingles").alias("of_first"))
    shared, all_of_both = (F.size(f("shingles", "of_first")) for f in (F.array_intersect, F.array_union))
    judged = materialize(members.join(first, "key").select(
        F.col("key").alias("group"), F.col("wording").alias("node"), "first", (shared >= SIMILARITY * all_of_both).alias("settled")),
        "judged-wordings")
    blocks = judged.groupBy("group").agg(*[
        F.ceil(F.count_if(part) / WORDINGS_A_BLOCK).cast("int").alias(name)
        for part, name in ((F.col("settled"), "settled_blocks"), (~F.col("settled"), "loose_blocks"))])
    settled = judged.where("settled")
    named = members.select(F.col("key").alias("group"), F.col("wording").alias("node"), F.lit(None).alias("signature"), "shingles")
    split = split_groups(named, settled.select("group", "node"), materialize(blocks, "crowded-blocks")).select(
        "key", F.col("node").alias("wording"), "shingles")
    compared = sets.join(crowded, "key", "left_anti").select("key", "wording", "shingles").union(split)
    links = compared.repartition("key").sortWithinPartitions("key", "wording").mapInArrow(_similar, "a long, b long")
    return links.union(settled.select(F.col("first").alias("a"), F.col("node").alias("b")))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of words known to repeat, and the windows to be looked up around them.

    A side of a paragraph is open if the documents that have the paragraph go on
    differently there. Its windows of PARAGRAPH_WORDS words are listed as far as the next
    shared paragraph can be; a run has a null window.
    """
    for batch in small_parts(batches):
        found, texts = [], JoinedTexts(batch["text"].to_pylist())
        if len(texts.shingles) < SHINGLES:
            continue
        all_windows = wording(np.lib.stride_tricks.sliding_window_view(texts.shingles, SHINGLES))
        all_places = beginnings(texts.shingles, texts.room)
        spots = [batch["spots"].flatten().field(c).to_numpy(zero_copy_only=False) for c in ("begin", "wording", "kept", "left", "right")]
        bounds = np.cumsum(pc.list_value_length(batch["spots"]).to_numpy())
        for doc_id, text, low, high, at, end in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist(), np.append(0, bounds), bounds, texts.start, texts.end):
            if end - at < SURROUNDINGS + GAP:
                continue
            windows = all_windows[at : end - PARAGRAPH_WORDS + 1]
            places = all_places[slice(*np.searchsorted(all_places, (at, end)))] - at
            begin, spot, kept, left, right = (column[low:high] for column in spots)
            # Another text may have the same id.
            own = np.isin(begin, places)
            own[own] = windows[begin[own]].view(np.int64) == spot[own]
            begin, kept, left, right = begin[own], kept[own], left[own], right[own]
            low, high = stretches(places, 0, end - at)
            own = np.searchsorted(places, begin)
            starts, ends = np.where(left, begin, low[own]), np.where(right, begin + PARAGRAPH_WORDS, high[own])
            again = kept < doc_id
            steps = np.arange(1, SURROUNDINGS + 1)
            near = np.unique(np.concatenate(((begin[left][:, None] - steps).ravel(), (begin[right][:, None] + steps).ravel())))
            near = near[(near >= 0) & (near < len(windows))]
            n = again.sum() + len(near)
            digest = np.array([xxhash.xxh64_intdigest(text)], dtype=np.uint64).view(np.int64)
            found.append((np.full(n, doc_id), np.repeat(digest, n), np.concatenate((starts[again], near)),
                          np.concatenate((ends[again], near + PARAGRAPH_WORDS)), np.concatenate((kept[again], np.zeros(len(near), dtype=np.int64))),
                          np.concatenate((np.zeros(again.sum(), dtype=np.int64), windows[near].view(np.int64))), np.arange(n) >= again.sum()))
        if found:
            *columns, window, is_window = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(window, mask=~is_window)],
                                             names=["doc_id", "digest", "begin", "end", "kept_doc_id", "window"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching runs of a document that the same one keeps, as one."""
    for table in whole_runs(batches, "doc_id"):
        doc_id, digest, kept, begin, end = (table[c].to_numpy() for c in ("doc_id", "digest", "kept_doc_id", "begin", "end"))
        other = np.concatenate(([True], (np.diff(doc_id) != 0) | (np.diff(digest) != 0) | (np.diff(kept) != 0)))
        shift = np.cumsum(other) * (int(end.max()) + 1)
        reach = np.maximum.accumulate(end + shift)
        first = np.flatnonzero(other | np.concatenate(([True], (begin + shift)[1:] > reach[:-1])))
        last = np.append(first[1:], len(begin)) - 1
        yield _batch(doc_id=doc_id[first], digest=digest[first], begin=begin[first], end=(reach - shift)[last], kept_doc_id=kept[first])


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Every run of words that repeats one kept in another document.

    Takes columns doc_id and text, ignores others. Returns doc_id, digest (a hash of its
    text), begin and end (the numbers of words before the run and up to its end) and
    kept_doc_id. Runs are found by paragraphs of 20 words, which are alike if 0.8 or more
    of their 5-word shingles agree, and then reach as far as all their words stand in a
    document of smaller doc_id. Blocks of the layout that are alike by the same measure
    are runs as a whole, as are texts of under 35 words. A document may repeat itself.
    Null texts have no words. Rows without an id are not compared. A very common
    paragraph is counted before it is shuffled.
    """
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    band = "key long, wording long, doc_id long, begin long, n long, size long"
    sorted_keys = rows.mapInArrow(_list_bands, band).repartition("key").sortWithinPartitions("key", "wording", "doc_id", "begin")
    found = materialize(
        sorted_keys.mapInArrow(_collisions, f"{band}, near boolean"), "paragraphs")
    del sorted_keys

    spots = found.where("near").groupBy("doc_id").agg(F.collect_list(F.struct("key", "wording", "begin", "size")).alias("spots"))
    spots = materialize(spots, "paragraph-spots")
    sets = materialize(
        rows.join(spots, "doc_id").select("text", "spots").mapInArrow(
            _fetch_shingles, "key long, wording long, shingles array<long>"), "paragraph-shingles")
    discard(spots)
    groups = connected_components(similar_wordings(sets))

    counts = found.groupBy("wording").agg(F.max("n").alias("n"))
    known = materialize(
        counts.join(groups.withColumnRenamed("node", "wording"), "wording", "left").where("n > 1 OR component IS NOT NULL").select(
            "wording", F.coalesce("component", "wording").alias("component")), "paragraph-wordings")
    discard(found, sets)
    listed = rows.mapInArrow(
        _list_places, "wording long, doc_id long, digest long, begin long, end long, left long, right long, block boolean")
    places_and_blocks = materialize(listed.join(known, "wording"), "paragraph-places")
    discard(known)
    places, alike = places_and_blocks.where("NOT block"), places_and_blocks.where("block")
    sides = materialize(
        places.groupBy("component").agg(
            F.min("doc_id").alias("kept"), F.max("doc_id").alias("last"), (F.min("left") != F.max("left")).alias("open_left"),
            (F.min("right") != F.max("right")).alias("open_right")).where("kept != last").drop("last"), "paragraph-sides")
    around = places.join(sides, "component").where("kept != doc_id OR open_left OR open_right")
    spots = materialize(
        around.groupBy("doc_id").agg(F.collect_list(F.struct(
            "begin", "wording", "kept", F.col("open_left").alias("left"), F.col("open_right").alias("right"))).alias("spots")), "passage-spots")
    discard(sides)
    runs = materialize(
        rows.join(spots, "doc_id").mapInArrow(
            _follow, "doc_id long, digest long, begin long, end long, kept_doc_id long, window long"), "passage-runs")
    discard(spots)
    windows = runs.where("window IS NOT NULL").drop("kept_doc_id")
    firsts = materialize(
        windows.groupBy("window").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last")).where(
            "kept_doc_id != last").drop("last"), "passage-windows")
    columns = ["doc_id", "digest", "kept_doc_id", "begin", "end"]
    kept = materialize(
        alike.groupBy("component").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last")).where(
            "kept_doc_id != last").drop("last"), "blocks-kept")
    repeated = runs.where("window IS NULL").select(columns).union(
        windows.join(firsts, "window").where("doc_id != kept_doc_id").select(columns)).union(
        alike.join(kept, "component").where("doc_id != kept_doc_id").select(columns))
    merged = materialize(
        repeated.repartition("doc_id").sortWithinPartitions(columns).mapInArrow(
            _merge, "doc_id long, digest long, begin long, end long, kept_doc_id long"), "repeated-passages")
    discard(places_and_blocks, runs, firsts, kept)
    return merged


def _without(text: bytes, runs: list[dict]) -> bytes:
    """The text without the words of ``runs``, as far as these were found in it."""
    digest = int(np.array([xxhash.xxh64_intdigest(text)], dtype=np.uint64).view(np.int64)[0])
    spans = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for begin, end in sorted((r["begin"], r["end"]) for r in runs if r["digest"] == digest):
        parts.append(text[at : max(at, spans[begin][0])])
        at = max(at, spans[end][0] if end < len(spans) else len(text))
    return b"".join([*parts, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The documents without their runs, which are in the last column; it then says whether there were any."""
    for batch in batches:
        *columns, runs = batch.columns
        texts, repeats = columns[column].cast(pa.string()), runs.is_valid()
        cut = [_without(text, own) if text else text
               for text, own in zip(texts.filter(repeats).cast(pa.binary()).to_pylist(), runs.filter(repeats).to_pylist())]
        columns[column] = pc.replace_with_mask(texts, repeats, pa.array(cut, pa.binary()).cast(pa.string()))
        yield pa.RecordBatch.from_arrays([*columns, repeats], names=batch.schema.names)


def remove_repeats(docs: DataFrame, found: DataFrame | None = None, keep_emptied: bool = False) -> DataFrame:
    """The documents without the runs of words that repeat one kept elsewhere.

    All columns stay; only ``text`` changes. Documents of which nothing is left go, unless
    ``keep_emptied``; those that had no text before stay. ``found`` holds the runs if
    ``repeated_paragraphs`` has listed them already.
    """
    # Longer than any column of the documents, so that the names clash with none.
    of = "repeats_of_" + max(docs.columns, key=len)
    runs_of = f"{of}_runs"
    repeats = (repeated_paragraphs(docs) if found is None else found).groupBy(F.col("doc_id").alias(of)).agg(
        F.collect_list(F.struct("digest", "begin", "end")).alias(runs_of))
    runs = materialize(repeats, "repeats")
    joined = docs.join(runs, docs["doc_id"].cast("long") == runs[of], "left").drop(of)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    # All documents go one way, so that their texts are shuffled once.
    cut = joined.mapInArrow(partial(_cut, column=docs.columns.index("text")), f"{schema}, `{runs_of}` boolean")
    left = cut if keep_emptied else cut.where(~F.col(runs_of) | (F.btrim("text", F.lit(WHITE)) != ""))
    return left.drop(runs_of)
