"""Corpus operators against plain Python on small tables made up for these tests."""

from __future__ import annotations

import itertools
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salescube.llm import (
    fingerprints,
    jobs,
    language,
    license_texts,
    licenses,
    line_frequency,
    mixing,
    packing,
    passages,
    records,
    simhash,
    warc,
)
from salescube.llm.components import connected_components
from salescube.llm.encoding import BYTE_NAMES, Encoder, never_joined, text_pieces, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, size string"
rng = random.Random(5)
WORDS = ["".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(3000)]


def prose(n: int, seed: int) -> str:
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) + own.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))


ODD_TEXTS = [None, "", " \n\t ", "one", "Ünïcödé  \x1c x  y  z", "it's 'sand -- a-b c.d <|endoftext|>", "###\n###", "a " * 3000]


@pytest.fixture(scope="module")
def texts():
    made = [prose(rng.choice([5, 30, 200, 1500]), seed) for seed in range(60)]
    return ODD_TEXTS + made + [made[7], made[7], made[9] + " more"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, t, "x", None if i % 9 == 0 else f"s{i % 4}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_ids_equal_whole_text_ids(texts, name):
    encoder = Encoder(tokenizer_path(name), most_bytes=100_000)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, f"<u{encoder.width}").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_letter_before_every_sign_is_encoded_as_in_whole_texts(name):
    encoder = Encoder(tokenizer_path(name))
    letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
    signs = [c for c in map(chr, range(33, 127)) if not c.isalnum()]
    texts = [" ".join(f"a{letter}{sign} {letter}{sign}b" for sign in signs) for letter in letters]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, f"<u{encoder.width}").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_end_at_white_space_and_before_signs():
    texts = ["So, it  goes.\n", "", " d\u00e9j\u00e0-vu\u3000 x", "\u00d7, 3."]
    pieces, edges = text_pieces([text.encode() for text in texts])
    pieces = pieces.to_pylist()
    found = [[piece.decode() for piece in pieces[begin + 1 : end]] for begin, end in zip(edges, edges[1:])]
    assert found == [["So", ",", " it", "  goes", ".", "\n"], [], [" d\u00e9j\u00e0", "-vu\u3000 x"], ["\u00d7,", " 3."]]


class CountingTokenizer:
    """A tokenizer that counts the characters it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.characters = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.characters += sum(map(len, texts))
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_pieces_met_once_are_not_encoded_again():
    encoder = Encoder(tokenizer_path("word_bpe_49k.json"))
    encoder.tokenizer = counting = CountingTokenizer(encoder.tokenizer)
    first = list(encoder.encode([prose(2000, 1)]))
    before = counting.characters
    assert list(encoder.encode([prose(2000, 1)])) == first
    assert counting.characters == before > 0


def test_many_pieces_stay_at_hand_in_little_memory():
    encoder = Encoder(tokenizer_path("word_bpe_49k.json"), most_bytes=10_000_000)
    encoder.tokenizer = counting = CountingTokenizer(encoder.tokenizer)
    words = ["".join(letters) for letters in itertools.islice(itertools.product("abcdefgh", repeat=6), 100_000)]
    texts = [" ".join(words[k : k + 1000]) for k in range(0, len(words), 1000)]
    first = list(encoder.encode(texts))
    before = counting.characters
    assert list(encoder.encode(texts)) == first
    assert counting.characters == before > 0


def test_words_are_set_apart_by_a_character_that_joins_no_other():
    encoder = Encoder(tokenizer_path("byte_bpe_50k.json"))
    assert encoder.words.pre_tokenizer is None
    assert not [token for token in encoder.words.get_vocab() if len(token) > 1 and BYTE_NAMES[ord(encoder.word_mark)] in token]
    assert never_joined(["a", "b", "ab", "!"]) == "!"
    assert never_joined(["a", "b", "ab"]) is None


def test_token_records_round_trip(docs, texts, empty):
    path = tokenizer_path("word_bpe_49k.json")
    files = records.write_token_records(docs, path, end_id=2)
    rows = records.read_token_records(files).orderBy("doc_id").collect()
    tokenizer, start = Encoder(path).tokenizer, 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_ids"]) == (3 * i, start, len(want))
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        start += len(want)
    shuffled = records.read_token_records(files, shuffle_seed=1).collect()
    assert sorted(shuffled) == sorted(rows)
    assert records.read_token_records(records.write_token_records(empty, path, end_id=2)).count() == 0


def test_damaged_record_is_refused(tmp_path):
    data = bytearray(records.framed(b"payload"))
    data[14] ^= 1
    (tmp_path / "x").write_bytes(data)
    with open(tmp_path / "x", "rb") as stream, pytest.raises(ValueError, match="payload"):
        records.unframed(stream)


def test_packing_places_every_id_once(docs, texts, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, end_id=0, window=256).collect()
    tokenizer, by_doc, by_sequence = Encoder(path).tokenizer, {}, {}
    for row in rows:
        by_doc.setdefault(row["doc_id"], []).append(row)
        by_sequence.setdefault(row["sequence_id"], []).append(row)
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for row in sorted(by_doc[3 * i], key=lambda r: r["start"]):
            assert row["start"] == at and row["doc_tokens"] == len(ids)
            at += row["length"]
            assert zlib.crc32(ids[row["start"] : at].tobytes()) == row["ids_crc32"]
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for row in sorted(pieces, key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= 256 and at & (at - 1) == 0
    assert packing.pack_documents(empty, path, end_id=0).count() == 0


def test_neighbours_share_a_window():
    made = [np.array([k % 3 + 10] * 20 + [1, 2, 3], dtype=np.uint16) for k in range(9)]
    index = packing.ShardIndex(made, np.ones(20, dtype=np.float32), 23.0)
    order = packing.packing_order(made, index, window=69)
    assert [{k % 3 for k in order[i : i + 3]} for i in (0, 3, 6)] == [{0}, {1}, {2}]


def test_shard_scores_are_bm25():
    own = np.random.default_rng(3)
    made = [own.integers(0, 40, n).astype(np.uint16) for n in (5, 30, 80, 200, 12)]
    idf, mean = own.random(40).astype(np.float32), float(np.mean([len(d) for d in made]))
    index = packing.ShardIndex(made, idf, mean)
    for k, seed in enumerate(made):
        for doc, score in zip(made, index.scores(k), strict=True):
            counts = {int(t): int((doc == t).sum()) for t in set(seed.tolist())}
            damping = 1.2 * (0.25 + 0.75 * len(doc) / mean)
            assert score == pytest.approx(sum(idf[t] * n * 2.2 / (n + damping) for t, n in counts.items()), rel=1e-4)


def test_scores_do_not_depend_on_how_common_terms_are(monkeypatch):
    own = np.random.default_rng(4)
    made = [(own.random(n) ** 4 * 300).astype(np.uint16) for n in own.integers(1, 60, 80)]
    idf = own.random(300).astype(np.float32)
    both = []
    for common in (packing.COMMON, 0):
        monkeypatch.setattr(packing, "COMMON", common)
        both.append(packing.ShardIndex(made, idf, 30.0))
    assert 0 < len(both[0].table) < 300 and not len(both[1].table)
    for k in range(len(made)):
        assert both[0].scores(k) == pytest.approx(both[1].scores(k))


def test_documents_of_a_topic_meet_from_anywhere(spark):
    rows = [(k, [k % 50 + 100] * 4 + [1, 2, 3, 1000 + k]) for k in range(1000)]
    encoded = spark.createDataFrame([(k, np.array(ids, "<u2").tobytes(), 2) for k, ids in rows], "doc_id long, ids binary, width int")
    placed = packing.by_topic(encoded.repartition(7), packing.term_weights(encoded)).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(1000))
    assert sum(a["doc_id"] % 50 != b["doc_id"] % 50 for a, b in zip(placed, placed[1:])) == 49


def naive_sketch(text: str) -> set:
    words = text.encode().split()
    return {b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_of_edited_texts(docs, texts, empty):
    pairs = fingerprints.edited_pairs(docs, k=100_000).select(
        "doc_id", "edited", fingerprints.resemblance(F.col("a"), F.col("b"), 100_000).alias("near"),
        fingerprints.resemblance(F.col("a"), F.col("next_a"), 100_000).alias("next"),
        fingerprints.containment(F.col("a"), F.col("b"), 100_000).alias("inside")).collect()
    assert len(pairs) == len(texts)
    plain = [t or "" for t in texts]
    for row in pairs:
        i = row["doc_id"] // 3
        text, following = plain[i], plain[i - 1]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert row["edited"] == edited
        for value, other in ((row["near"], edited), (row["next"], following)):
            a, b = naive_sketch(text), naive_sketch(other)
            assert value == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        a, b = naive_sketch(text), naive_sketch(edited)
        assert row["inside"] == pytest.approx(len(a & b) / len(a) if a else 1)
    assert fingerprints.edited_pairs(empty).count() == 0


def test_merged_sketches_equal_the_sketch_of_all(spark):
    rows = [(k % 2, sorted(random.Random(k).sample(range(1000), 30))) for k in range(12)]
    df = spark.createDataFrame(rows, "part int, sketch array<long>")
    for row in fingerprints.merge_sketches(df, ["part"], k=16).collect():
        assert row["sketch"] == sorted({h for part, s in rows if part == row["part"] for h in s})[:16]


def naive_simhash(text: str) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).translate(
        dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(n: int, links) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_simhash_groups_match_all_pairs(docs, texts, empty):
    bits = [naive_simhash(t or "") for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(bits)), 2) if (bits[i] ^ bits[j]).bit_count() <= 4]
    root = components(len(bits), links)
    got = {r["doc_id"]: (r["bits"] % 2**64, r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    assert got == {3 * i: (bits[i], 3 * root[i]) for i in range(len(bits))}
    assert {r["doc_id"] for r in simhash.drop_near_copies(docs).collect()} == {3 * r for r in root}
    assert simhash.simhash_groups(empty).count() == 0


def test_near_fingerprints_lose_no_link(spark):
    own = random.Random(3)
    centres = [own.getrandbits(64) for _ in range(12)]
    bits = sorted({c ^ sum(1 << b for b in own.sample(range(64), own.randint(0, 5))) for c in centres for _ in range(25)})
    nodes = spark.createDataFrame([(i, b - 2**64 if b >= 2**63 else b) for i, b in enumerate(bits)], "node long, bits long")
    want = components(len(bits), [(i, j) for i, j in itertools.combinations(range(len(bits)), 2) if (bits[i] ^ bits[j]).bit_count() <= 4])
    found = {r["node"]: r["component"] for r in connected_components(simhash.near_fingerprints(nodes, 4)).collect()}
    assert [found.get(i, i) for i in range(len(bits))] == want


def test_passages_inside_other_text_are_found(spark, empty):
    shared = " ".join(prose(52, 900).split())
    rows = [(k, prose(80, 1000 + k)) for k in range(20)] + [(30 + k, f"{prose(37 + k, 50 + k)} {shared} {prose(61, 70 + k)}") for k in range(6)]
    rows += [(None, shared * 2), (90, None), (91, "short"), (92, rows[3][1])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_runs", F.lit("x")).withColumn("_of", F.lit(1))
    found = {(r["doc_id"], r["kept_doc_id"]) for r in passages.repeated_paragraphs(table).collect()}
    assert {(30 + k, 30) for k in range(1, 6)} | {(92, 3)} <= found
    assert all(30 <= kept < k <= 35 for k, kept in found - {(92, 3)})
    left = {r["doc_id"]: r["text"] for r in passages.remove_repeats(table).collect()}
    assert all(left[k] == text for k, text in rows if k is not None and (k < 31 or k in (90, 91)))
    assert not any(shared in left[k] for k in range(31, 36))
    assert all(left[k].startswith(dict(rows)[k][:150]) for k in range(31, 36))
    assert passages.remove_repeats(empty).count() == 0


def test_whole_passages_are_cut(spark):
    long, other = " ".join(prose(400, 700).split()), " ".join(prose(90, 701).split())
    rows = [(1, f"{prose(70, 702)} {long} {prose(70, 703)}"), (2, f"{prose(70, 704)} {other}"), (3, f"before it\n{long}\nafter it"),
            (4, f"\n{other} {long}"), (6, prose(70, 705)), (7, f"{prose(70, 705)} {long}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r["doc_id"]: r["text"].split() for r in passages.remove_repeats(table).collect()}
    assert left[3] == ["before", "it", "after", "it"] and 4 not in left and 7 not in left
    assert all(left[k] == dict(rows)[k].split() for k in (1, 2, 6))
    runs = {(r["begin"], r["end"], r["kept_doc_id"]) for r in passages.repeated_paragraphs(table).where("doc_id = 3").collect()}
    assert runs == {(2, 402, 1)}


def test_similar_paragraphs_link_by_exact_jaccard(spark):
    base = prose(60, 4).split()
    changed = [*base[:40], "CHANGED", *base[41:]]
    line, short = " ".join(changed[10:]), " ".join(prose(25, 8).split())
    rows = [(1, " ".join(base)), (2, " ".join(changed)), (3, f"{prose(50, 5)}\n{line}\nits end"), (4, f"{prose(50, 6)}\n{line}\nan end"),
            (5, short), (6, short), (7, "two words"), (8, " two words\n")]
    found = passages.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(2, 0, 60, 1), (6, 0, 25, 5), (8, 0, 2, 7)} <= {(r["doc_id"], r["begin"], r["end"], r["kept_doc_id"]) for r in found}


def test_wordings_of_a_crowded_key_link_as_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(passages, "WORDINGS_A_BLOCK", 7)
    own, rows = random.Random(3), []
    for key, n in ((1, 60), (2, 5), (3, 7), (4, 30)):
        stems = [own.sample(range(500), 16) for _ in range(4)]
        for _ in range(n):
            shingles = list(own.choice(stems))
            for _ in range(own.choice([0, 1, 1, 2, 9])):
                shingles[own.randrange(16)] = own.randrange(500)
            rows.append((key, len(rows), shingles))
    want = components(len(rows), [
        (i, j) for (k, i, a), (q, j, b) in itertools.combinations(rows, 2)
        if k == q and len({*a} & {*b}) >= passages.SIMILARITY * len({*a} | {*b})])
    links = passages.similar_wordings(spark.createDataFrame(rows, "key long, wording long, shingles array<long>"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(rows))] == want


def test_blocks_are_long_lines_and_neighbouring_short_ones():
    line, short = b"w " * 20, b"x y z"
    texts = [b"\n".join([short] * 8 + [line, short, b"", *[short] * 7]), None, b"", b" one\n", line * 3]
    joined = passages.JoinedTexts(texts)
    found = [(joined.owner[a], a - joined.start[joined.owner[a]], b - a) for a, b in zip(*joined.blocks())]
    assert found == [(0, 0, 24), (0, 24, 20), (0, 47, 21), (3, 0, 1), (4, 0, 60)]


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 3_000_000), (6, "u", "once\r\n\r\n")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    index = warc.write_archives(table)
    rows = {r["page_id"]: r for r in warc.read_archives(index).collect()}
    assert {k: r["refers_to"] for k, r in rows.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 6: None}
    assert all(r["record_type"] == ("revisit" if r["refers_to"] else "response") for r in rows.values())
    for page_id, _, html in pages:
        assert rows[page_id]["payload_bytes"] == len((html or "").encode())
        if not rows[page_id]["refers_to"]:
            assert bytes(rows[page_id]["payload"]) == (html or "").encode()
    for entry in index.collect():
        assert warc.read_record(entry)["page_id"] == entry["page_id"]
    assert warc.read_archives(warc.write_archives(table.limit(0))).count() == 0
    assert {r["record_type"] for r in warc.read_archives(warc.write_archives(table, least_revisit_bytes=100)).collect()} == {"response"}


def test_licence_notices(docs, spark, empty):
    rows = [(1, "Some text.\nReleased under the MIT Licence.\nMore text here."), (2, "Licensed under CC BY-NC 4.0."),
            (3, "Licensed under the Apache License,\nVersion 2.0."), (4, "A licence to fish is not needed in these waters."), (5, None)]
    found = {r["doc_id"]: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r["license"] for k, r in found.items()} == {1: "MIT", 2: "CC-BY-NC-4.0", 3: "Apache-2.0"}
    assert found[1]["added"] == ["licence"] and found[1]["missing"] == ["license"] and not found[1]["exact"]
    assert rows[0][1][found[1]["start_char"] : found[1]["end_char"]] == "Released under the MIT Licence."
    assert found[3]["exact"]
    assert licenses.find_licenses(docs).count() == licenses.find_licenses(empty).count() == 0


def test_notices_are_named_wherever_they_stand():
    texts = dict(license_texts.bodies())
    for name, body in license_texts.bodies():
        found = list(licenses.notices(f"Copyright (c) 2024 Someone\n{' '.join(body.split())} And so on."))
        assert [(n["license"], n["exact"]) for n in found] == [(name, True)]
    cases = {  # invented notices
        "Copyright (c) 2024 Acme Inc. All rights reserved.": ["all-rights-reserved"],
        "# SPDX-License-Identifier: MIT OR Apache-2.0\nrun()": ["MIT OR Apache-2.0"],
        "We like it. Licensed under CC BY-SA 4.0. It is ours.": ["CC-BY-SA-4.0"],
        "All rights reserved. Released under the MIT License. Licensed under the Foo License, Version 2.0.": ["all-rights-reserved", "MIT"],
        "Distributed under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "You need permission, a licence and the copyright of the free software.": [],
        "Released under the MIT License. " * 2000: ["MIT"] * 2000,
    }
    for text, names in cases.items():
        assert [n["license"] for n in licenses.notices(text)] == names
    changed = texts["MIT"].replace("without restriction", "with no limits").replace("publish, ", "")
    (notice,) = licenses.notices(changed)
    assert (notice["added"], notice["missing"]) == (["with", "no", "limits"], ["without", "restriction", "publish"])


def test_mix_meets_its_targets(docs, texts, empty):
    sizes, limits = mixing.mix_sources(docs)
    rows = mixing.taken_copies(sizes, limits).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {3 * i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    own: dict = {}
    for r in rows:
        own.setdefault(r["source"], []).append(r)
    names = sorted((s for s in own if s is not None), key=lambda s: s.encode()) + [None] * (None in own)
    size = {s: sum(r["size"] for r in own[s]) for s in names}
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    want, free, total = {}, set(names), 1.5 * sum(size.values())
    while free:
        level = (total - sum(want.values())) / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * size[s]}
        want |= {s: 2 * size[s] for s in full} or {s: level * weight[s] for s in free}
        free = free - full if full else set()
    for s in names:
        assert all(r["target"] == pytest.approx(want[s]) and 0 <= r["copies"] <= 2 for r in own[s])
        taken = sum(r["copies"] * r["size"] for r in own[s])
        assert abs(taken - want[s]) <= max(r["size"] for r in own[s]) / 2
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mixed_documents(empty).count() == 0


def test_languages_of_many_texts_take_little_memory():
    model = language.fit_model([("a", prose(500, 1)), ("b", prose(500, 2).upper()[::-1])])
    texts = [prose(20_000, seed) for seed in range(45)]
    model.text_shares(texts[:1])
    tracemalloc.start()
    shares = model.text_shares(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shares.shape == (45, 2)
    assert peak < 60 << 20, peak


def test_language_of_held_out_and_switched_text(spark, empty):
    def text(letters: str, n: int, seed: int) -> str:
        own = random.Random(seed)
        return " ".join("".join(own.choice(letters) for _ in range(own.randint(2, 8))) for _ in range(n))

    rows = [(k, text("abcdeio" if k % 2 else "uvwxyzo", 60, k), "aa" if k % 2 else "bb") for k in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(table, labelled=F.col("doc_id") < 40)
    got = language.predict_languages(table.withColumn("score", F.lit("x")), model).collect()
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.9 for r in got)
    mixed = text("abcdei", 20, 1) + " " + text("uvwxyz", 60, 2)
    odd = spark.createDataFrame([(1, mixed), (2, None), (3, "12 -- 34"), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict_languages(odd, model).collect()}
    assert found == {1: ("bb", pytest.approx(0.75, abs=0.03)), 2: ("und", 0), 3: ("und", 0), 4: ("und", 0)}
    assert language.learn_languages(empty, labelled=F.lit(True)) is None
    assert {r["lang_pred"] for r in language.predict_languages(odd, None).collect()} == {"und"}


def test_line_rules_match_plain_python(spark, empty):
    boiler = "Click here to read all about our cookies"
    texts = [*ODD_TEXTS, "w1 w2 w3 w4 w5 w6 w7 w8 w9 " * 5, "a b\na b\n\n \nc $#\na b"]
    texts += [f"{boiler}\n{prose(30, k)}" for k in range(30)] + [f"{boiler}\n" * 1 + f"{boiler}, number {k}\n{boiler}!\nxx{WORDS[k]} yy" for k in range(3)]
    rows = [(i, t, "h") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 500 else set(range(len(words)))
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))
        row = got[i]
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
    clean = range(len(texts) - 33, len(texts) - 3)
    assert all(got[i]["kept"] and got[i]["removed_words"] == 8 for i in clean)
    assert line_frequency.judge_documents(empty).count() == 0


def test_pages_of_mostly_shared_lines_are_rejected(spark):
    shared = "\n".join(" ".join(prose(9, 2000 + k).split()) for k in range(20))
    rows = [(k, f"{shared}\n{' '.join(prose(9, 3000 + k).split())}", "h") for k in range(100)]
    rows += [(100 + k, prose(60, 4000), "h") for k in range(30)]
    judged = line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == set(range(100, 130))
    assert all(r["removed_words"] == 180 and not r["base_failed"] for r in judged if r["doc_id"] < 100)


def test_rows_of_numbers_are_no_shared_line(spark):
    rows = [(k, "\n".join(" ".join(str(1000 * k + 10 * i + j) for j in range(9)) for i in range(6)) + "\n---\nthe end", "h") for k in range(40)]
    judged = line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r["kept"] and r["removed_words"] == 3 for r in judged)


def test_pipeline_over_odd_rows(spark, docs, tmp_path):
    import corpus_pipeline

    os.makedirs(tmp_path, exist_ok=True)
    table = docs.drop("size").withColumn("n_chars", F.length("text").cast("long"))
    for folder, rows in (("some", table), ("none", table.limit(0))):
        rows.write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{folder}")
        assert (packed.count() > 0) == (folder == "some")


def test_rows_of_numbers_with_units_are_no_shared_line(spark):
    rows = [(k, "\n".join(f"{100 * k + i} kg {k} kcal {i} {k * i}" for i in range(6)), "h") for k in range(60)]
    judged = line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r["kept"] and r["removed_words"] == 0 for r in judged)


def test_repeated_passages_are_cut_and_listed(spark, tmp_path):
    # Texts made up for this test.
    shared, own = (" ".join(f"{w}{i}" for i in range(80)) for w in ("shared", "own"))
    rows = [(1, f"first {shared}"), (2, f"{own} {shared}"), (3, shared), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in jobs.repeated_passages(spark, str(tmp_path)).collect()}
    assert {k: r["text"] and r["text"].strip() for k, r in found.items()} == {1: rows[0][1], 2: own, 3: "", 4: None}
    assert [tuple(r) for r in found[2]["repeats"]] == [(80, 160, 1)] and found[1]["repeats"] is None
