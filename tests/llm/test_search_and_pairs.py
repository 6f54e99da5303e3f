"""Item search, MinHash groups and hard negatives against plain versions on small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescube.llm import hard_negatives, item_search, minhash

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(items, docs, k):
    """All documents scored for all items, one by one."""
    texts = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    texts = [(doc_id, terms) for doc_id, terms in texts if terms]
    n, total = len(texts), sum(sum(terms.values()) for _, terms in texts)
    df = Counter(term for _, terms in texts for term in terms)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, terms in texts:
            length, score = 25 + 75 * sum(terms.values()) * n // total, 0
            for term in TERM.findall((text or "").translate(LOWER)):
                if tf := terms[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * length))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=repr)


def search_rows():
    words = ["Straße", "corpus", "DATA", "x1", "the", "the", "İl", "naïve", "spark", "row"]
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "--- \x7f ..."), (63, docs[3][1]), (64, docs[3][1]), (None, "corpus data"),
             (65, "the " * 50_000 + "corpus")]
    items = [(1, "the data, the CORPUS; the"), (2, "straße x1_x1"), (3, None), (4, "unknown"), (None, "spark")]
    return items, docs


def test_item_search_equals_scoring_every_document(spark):
    items, docs = search_rows()
    found = item_search.search_items(
        spark.createDataFrame(items, "item_id long, text string"),
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int"), k=5)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(items, docs, 5)


def test_item_search_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(item_search, "ITEMS_AT_ONCE", 2)
    items, docs = search_rows()
    found = item_search.search_items(
        spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(items, docs, 3)


@pytest.mark.parametrize("items,docs", [([], [(1, "a b")]), ([(1, "a")], []), ([(1, "a")], [(1, None)])])
def test_item_search_without_rows(spark, items, docs):
    found = item_search.search_items(
        spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0


def test_terms_do_not_depend_on_where_long_texts_are_cut(monkeypatch):
    text = "one two-three FOUR  five".encode()
    monkeypatch.setattr(item_search, "BYTES_AT_ONCE", 4)
    assert [t for some in item_search.terms_of(text) for t in some] == [b"one", b"two", b"three", b"four", b"five"]


def plain_groups(docs, size, percent):
    """Components by comparing all pairs of whole shingle sets."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").translate(LOWER).encode().split()
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    names = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if names[b] < names[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    names[a], changed = names[b], True
    return sorted((doc_id, len(sets[doc_id]), names[doc_id]) for doc_id in sets)


def near_copies():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    docs = []
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randint(30, 120))
        for _ in range(10):  # each text changes a little more than the one before
            docs.append((len(docs), " ".join(words)))
            words = list(words)
            for at in rng.sample(range(len(words)), k=max(1, len(words) // 25)):
                words[at] = rng.choice(vocabulary)
    docs += [(500, None), (501, " \t"), (502, "Alone"), (503, "aLONE"), (504, docs[0][1].upper()), (505, "\x1calone")]
    return docs


@pytest.mark.parametrize("size", [2, 5])
def test_minhash_groups_equal_all_pairs(spark, size):
    docs = near_copies()
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, component_id string")
    found = sorted(map(tuple, minhash.minhash_groups(rows, shingle_words=size, percent=80).collect()))
    assert found == plain_groups(docs, size, 80)


def test_large_minhash_groups_are_split_and_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(minhash, "SHINGLES_A_BLOCK", 300)
    monkeypatch.setattr(minhash, "SETS_AT_ONCE", 3)
    docs = near_copies()
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, minhash.minhash_groups(rows, 2, 80).collect())) == plain_groups(docs, 2, 80)


def test_minhash_rows_without_id_or_repeated(spark):
    rows = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "a b c")], "doc_id long, text string")
    found = minhash.minhash_groups(rows, 2, 80).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(None, 2, None), (7, 2, 7), (7, 2, 7), (9, 2, 7)], key=repr)
    assert minhash.minhash_groups(rows.limit(0)).count() == 0


def test_one_bit_estimate_corrects_for_chance():
    rng = np.random.default_rng(5)
    errors = []
    for same in (200, 500, 800, 950):
        values = rng.integers(0, 1 << 63, 2000 - same, dtype=np.uint64)
        a, b = values[:1000], values[1000 - same :]
        words = [np.frombuffer(minhash.signature(minhash.minima(x)), dtype=np.uint64) for x in (a, b)]
        errors.append(minhash.estimated_similarity(words[0], words[1][None])[0] - same / (2000 - same))
    assert max(map(abs, errors)) < 5 * 2 * math.sqrt(0.25 / minhash.MINIMA)


def plain_negatives(rows, anchors, positives, negatives):
    """All rows scored for all anchors."""
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, own, vector in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, vector)), i, label) for i, label, v in usable)
        for score, positive, _ in [r for r in scored if r[2] == own and r[1] != anchor][:positives]:
            fit = [r for r in scored if r[2] != own and 30 * -score <= 100 * -r[0] <= 90 * -score][:negatives]
            found += [(anchor, positive, rank, r[1], -score, -r[0]) for rank, r in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("width", [1, 2, 7])
def test_hard_negatives_equal_scoring_every_row(spark, monkeypatch, width):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), [rng.gauss(0, 1) for _ in range(width)]) for i in range(400)]
    rows += [(400, 1, rows[0][2]), (401, 2, rows[0][2]), (410, 1, None), (420, None, rows[1][2]), (430, 1, []),
             (440, 1, [None] * width), (450, 1, [math.nan] * width), (460, 1, [math.inf] * width), (None, 1, rows[2][2]),
             (470, 9, rows[5][2]), (480, 0, [0.0] * width)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, score int")
    found = hard_negatives.mine_hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0, positives=4, negatives=6)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, set(range(0, 500, 10)), 4, 6)


def test_hard_negatives_without_rows(spark):
    table = spark.createDataFrame([(1, 1, None)], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
