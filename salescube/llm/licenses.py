"""Licence notices in documents, found by how well a template helps to compress them."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescube.llm.license_texts import bodies, statements

# A notice has one of these words.
CUE = re.compile(
    r"licen[sc]e|copyright|permission|redistribut|rights reserved|free software|copyleft|public domain", re.IGNORECASE)
WORD = re.compile(r"\w+(?:[.-]\w+)*")
CLOSING = re.compile(r"[.,;:!?)\]\"']*")
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[\w.+-]+\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[\w.+-]+\)?)*)")
# Words on each side of a cue that are compressed with sentences and with longer wordings.
NEAR_STATEMENT, NEAR_BODY = 12, 40
# Templates of each kind whose wording is compared word by word, the best by compression first.
COMPARED = 8
# Share of the compressed size that a longer wording has to save before it is compared.
LEAST_SAVED = 0.15
# Words that match for each one that may differ, so at most a fifth of a notice differs.
MATCHES_PER_CHANGE = 4
# Words of a longer wording that make a quotation of it a notice; a shorter one has to match whole.
LEAST_QUOTED = 16
# Words as alike as this are spellings of one word.
SAME_WORD = 0.8
SCHEMA = (
    "doc_id long, start_char long, end_char long, license string, template int, size_reduction double, "
    "added array<string>, missing array<string>, exact boolean"
)


def _words(text: str) -> list[str]:
    return [word.lower() for word in WORD.findall(text)]


def _pairs(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


class Template:
    """A wording with a compressor that has it as raw dictionary, and an index of its word pairs."""

    def __init__(self, number: int, name: str, wording: str, statement: bool):
        self.number, self.name, self.words, self.statement = number, name, _words(wording), statement
        text = " ".join(self.words).encode()
        self.compressor = _compressor(zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        self.matcher = SequenceMatcher(None, autojunk=False)
        self.matcher.set_seq2(_pairs(self.words))
        # A sentence may begin with its "under", or with the word before that.
        under = self.words.index("under") if "under" in self.words else 0
        self.begins = {0, under - 1, under} if under else {0}


def _compressor(dictionary: zstandard.ZstdCompressionDict | None = None) -> zstandard.ZstdCompressor:
    bare = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
    settings = zstandard.ZstdCompressionParameters.from_level(3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, **bare)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


@lru_cache(maxsize=1)
def _templates() -> tuple[list[Template], list[Template], zstandard.ZstdCompressor]:
    """Sentences, longer wordings, and a compressor without dictionary."""
    short = [Template(k, name, wording, True) for k, (name, wording) in enumerate(statements())]
    long = [Template(len(short) + k, name, wording, False) for k, (name, wording) in enumerate(bodies())]
    return short, long, _compressor()


class Match(NamedTuple):
    """Where words of a text follow a template, and how they differ from it."""

    score: int
    begin: int
    end: int
    added: list[str]
    missing: list[str]


@lru_cache(maxsize=10_000)
def rank_templates(words: tuple[str, ...], cue: int, statement: bool) -> list[tuple[float, Template]]:
    """The templates that save most when they help to compress the words around a cue.

    Each is tried on as many words before and behind the cue as it has itself. Returns
    the share that it saves with the template.
    """
    short, long, plain = _templates()
    found: list[tuple[float, Template]] = []
    sizes: dict[int, tuple[bytes, int]] = {}
    for template in short if statement else long:
        reach = min(len(template.words), len(words))
        if reach not in sizes:
            data = " ".join(words[max(0, cue - reach) : cue + reach]).encode()
            sizes[reach] = data, len(plain.compress(data))
        data, size = sizes[reach]
        saved = 1 - len(template.compressor.compress(data)) / size
        if saved > (0 if statement else LEAST_SAVED):
            found.append((saved, template))
    return sorted(found, key=lambda s: (-s[0], s[1].number))[:COMPARED]


def compare_wording(template: Template, words: list[str]) -> Match | None:
    """The stretch of ``words`` that follows the template best, or None if it is no notice.

    Stretches grow over differing words as long as four words match for each of them. A
    word between two differing ones counts as differing too.
    """
    template.matcher.set_seq1(_pairs(words))
    runs, at, of = [], 0, 0
    for a, b, n in template.matcher.get_matching_blocks()[:-1]:
        shift = max(0, at - a, of - b)
        if n + 1 > shift:
            runs.append((a + shift, b + shift, n + 1 - shift))
            at, of = a + n + 1, b + n + 1
    best, score, first = (0, 0, 0), 0, 0
    for k, (a, b, n) in enumerate(runs):
        if k:
            before = runs[k - 1]
            score -= MATCHES_PER_CHANGE * max(a - before[0] - before[2], b - before[1] - before[2])
        if score <= 0:
            score, first = 0, k
        score += n
        best = max(best, (score, -first, k))
    score, first, last = best[0], -best[1], best[2]
    if not score:
        return None
    chosen, wording = runs[first : last + 1], template.words
    added, missing = [], []
    for (a, b, n), (c, d, _) in zip(chosen, chosen[1:]):
        added += words[a + n : c]
        missing += wording[b + n : d]
    end, reached = chosen[-1][0] + chosen[-1][2], chosen[-1][1] + chosen[-1][2]
    if reached == len(wording) - 1 and end < len(words) and _same_word(wording[-1], words[end]):
        added.append(words[end])
        missing.append(wording[-1])
        end, reached, score = end + 1, reached + 1, score - 1
    if template.statement:
        whole = chosen[0][1] in template.begins and reached == len(wording)
        accepted = whole and all(any(_same_word(m, a) for a in added) for m in missing)
    else:
        accepted = sum(n for _, _, n in chosen) >= min(LEAST_QUOTED, len(wording))
    return Match(score, chosen[0][0], end, added, missing) if accepted else None


def _same_word(a: str, b: str) -> bool:
    return SequenceMatcher(None, a, b).ratio() >= SAME_WORD


def notices(text: str) -> Iterator[dict]:
    """The licence notices of a text in order; none overlaps another.

    Around each cue the templates are ranked by how much smaller they make the
    compressed words. The best are compared word by word, and the one that most words
    follow wins. Tags with an SPDX identifier name their licence themselves.
    """
    if not CUE.search(text):
        return
    for tag in TAG.finditer(text):
        yield {"start_char": tag.start(), "end_char": tag.end(), "license": tag[1], "exact": True}
    spans = [word.span() for word in WORD.finditer(text)]
    starts, words = [start for start, _ in spans], [text[a:b].lower() for a, b in spans]
    done = 0
    for cue in CUE.finditer(text):
        place = bisect_right(starts, cue.start()) - 1
        while done <= place:
            found = []
            for statement, near in ((True, NEAR_STATEMENT), (False, NEAR_BODY)):
                begin = max(done, place - near)
                window = tuple(words[begin : place + near])
                for saved, template in rank_templates(window, place - begin, statement):
                    begin = max(done, place - near)
                    match = compare_wording(template, words[begin : place + near])
                    if match and not statement:
                        reach = near + len(template.words) * 5 // 4
                        begin = max(done, place - reach)
                        match = compare_wording(template, words[begin : place + reach])
                    # A notice that begins behind this cue is left to its own.
                    if match and begin + match.begin <= place:
                        found.append((match.score, saved, -template.number, begin, template, match))
            if not found:
                break
            _, saved, _, begin, template, match = max(found, key=lambda f: f[:3])
            done = begin + match.end
            yield {
                "start_char": starts[begin + match.begin], "end_char": CLOSING.match(text, spans[done - 1][1]).end(),
                "license": template.name, "template": template.number, "size_reduction": saved,
                "added": match.added, "missing": match.missing, "exact": not match.added and not match.missing}


def find_licenses(docs: DataFrame) -> DataFrame:
    """Every licence notice of every text, with its place and its exact differences in wording.

    Takes columns doc_id and text and ignores others. A row for each notice: a sentence
    that names a licence, a file header, a licence text or at least 16 words of one, or
    an SPDX tag, which has no template. Documents without one, and null texts, have
    none. Texts of any length are searched whole; the work grows with their cues. Rows
    of equal doc_id are searched apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"doc_id": doc_id} | found
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                for found in notices(text or "")
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", pa.int64()), ("start_char", pa.int64()), ("end_char", pa.int64()), ("license", pa.string()),
                ("template", pa.int32()), ("size_reduction", pa.float64()), ("added", pa.list_(pa.string())),
                ("missing", pa.list_(pa.string())), ("exact", pa.bool_())]))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
