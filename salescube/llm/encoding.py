"""Whole texts to token ids, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from codecs import charmap_decode, utf_8_decode
from collections.abc import Iterable, Iterator
from itertools import batched, islice, pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# White space as tokenizers define it; Python's \s also takes the separators \x1c-\x1f.
SPACE = "\t-\r \x85\xa0  -     　"
# Latin letters, and the signs that end a word. İ is left out: in lower case it is i and a
# dot above, and tokenizers join that dot to the sign behind it.
LETTERS, SIGNS = "A-Za-zÀ-ÖØ-öø-įı-ɏ", r"!-/:-@\[-`{-~"
# Texts are split together up to so many bytes; a longer one alone.
BYTES_AT_ONCE = 500_000
# The pieces of so many such groups are looked up together.
GROUPS_AT_ONCE = 16
# Set before and behind every text; no byte of UTF-8.
EDGE = b"\xff"
# What a byte belongs to. Letters of two bytes have their first one here, and other bytes of a character count as letters.
LETTER, WHITE, SIGN, OTHER = range(4)
KINDS = np.array([
    WHITE if byte == EDGE[0] or byte < 128 and re.match(f"[{SPACE}]", chr(byte)) else SIGN if byte < 128 and re.match(f"[{SIGNS}]", chr(byte))
    else LETTER if 0x80 <= byte < 0xC0 or 0xC3 <= byte <= 0xC9 or byte < 128 and re.match("[A-Za-z]", chr(byte)) else OTHER
    for byte in range(256)], dtype=np.uint8)
# Characters with the first byte of a letter that are none, and white space of several bytes.
NO_LETTERS = [int.from_bytes(c.encode()) for c in map(chr, range(0xC0, 0x280)) if not re.match(f"[{LETTERS}]", c)]
WIDE_SPACE = [int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x3001)) if re.match(f"[{SPACE}]", c)]
# A sign to set pieces apart with, and how many pieces are encoded as one text.
MARK = "|"
PIECES_AT_ONCE = 64
# Pieces that a mark can follow without changing their ids.
MARKABLE = rf"\A[{SPACE}][^{MARK}]*[{LETTERS}]\z"
# Pieces that byte-level tokenizers never split before they join bytes to tokens.
PLAIN = rf"\A [{LETTERS}]+\z"
# The character by which byte-level tokenizers name each byte: its own, or one from 256 on if that can't be seen.
_unseen = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)]
BYTE_NAMES = "".join(chr(256 + _unseen.index(byte) if byte in _unseen else byte) for byte in range(256))


def text_pieces(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All pieces of the texts in a row, with an EDGE before and behind each text, and where the edges are.

    A piece is a word with the white space before it and without the signs behind it; or
    those signs and all up to the next white space; or white space at the end of a text.
    """
    raw = np.frombuffer(EDGE.join([b"", *texts, b""]), dtype=np.uint8)
    kind = KINDS[raw]
    wide = np.flatnonzero((raw >= 0xC3) & (raw <= 0xC9))
    kind[wide[np.isin(raw[wide] * np.int64(256) + raw[wide + 1], NO_LETTERS)]] = OTHER
    others = np.flatnonzero(kind)
    kinds = kind[others]
    signs = others[1:][(kinds[1:] == SIGN) & (kinds[:-1] == WHITE) & (np.diff(others) > 1)]
    white = others[kinds == WHITE]
    white = white[kind[white - 1] != WHITE]
    # White space goes on behind white space of several bytes.
    wide = np.flatnonzero(raw[white - 1] >= 0x80)
    last = raw[white[wide] - 2] * np.int64(256) + raw[white[wide] - 1]
    goes_on = np.isin(last, WIDE_SPACE) | np.isin(raw[white[wide] - 3] * np.int64(65536) + last, WIDE_SPACE)
    edges = np.flatnonzero(raw == EDGE[0])
    begins = np.zeros(len(raw) + 1, dtype=bool)
    for places in (signs, np.delete(white, wide[goes_on]), edges, edges + 1):
        begins[places] = True
    begins = np.flatnonzero(begins)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(raw)])
    return pieces, np.searchsorted(begins, edges)


def _grouped(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts in UTF-8, about BYTES_AT_ONCE at a time."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def never_joined(vocabulary: Iterable[str]) -> str | None:
    """An ASCII character that a byte-level tokenizer never joins to another one, if there is any."""
    tokens = set(vocabulary)
    # Whatever is joined is a token itself.
    joined = set().union(*(token for token in tokens if len(token) > 1))
    return next((chr(byte) for byte, name in enumerate(BYTE_NAMES[:128]) if name in tokens - joined), None)


def _binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The ids as bytes, cut at the ends."""
    offsets = np.append(0, ends).astype(np.int64) * ids.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


_encoders: dict[str, Encoder] = {}


class Encoder:
    """Token ids of whole texts as little-endian bytes, ``width`` bytes an id.

    The byte-pair tokenizers used here split a text before every run of white space and
    between letters and signs, and encode the parts apart, so the ids of a text are
    those of its pieces in a row. Pieces repeat often, so their ids are stored, in about
    ``most_bytes`` of memory at most. When those met lately fill half of that, the others
    are dropped.
    """

    def __init__(self, tokenizer_file: str, most_bytes: int = 64 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # The same model for text that is split and named by bytes already, and a mark for it.
        self.words = self.word_mark = None
        if isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None:
            self.words = Tokenizer(self.tokenizer.model)
            self.word_mark = never_joined(self.words.get_vocab())
        self.mark = MARK if len(self.tokenizer.encode(MARK, add_special_tokens=False).ids) == 1 else None
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.most_bytes = most_bytes
        # The stored pieces, their ids, and which of them were met lately. An edge has no ids.
        self.pieces = pa.array([EDGE], pa.large_binary())
        self.ids = pa.array([b""], pa.large_binary())
        self.met = np.ones(1, dtype=bool)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; a null text has none."""
        groups = _grouped(texts)
        while split := [text_pieces(group) for group in islice(groups, GROUPS_AT_ONCE)]:
            # All chunks have the same dictionary.
            chunks = pa.chunked_array([pieces for pieces, _ in split]).dictionary_encode().chunks
            split = [edges for _, edges in split]
            distinct = self._look_up(chunks[0].dictionary)
            for chunk, edges in zip(chunks, split, strict=True):
                ids = distinct.take(chunk.indices)
                ends, raw = np.frombuffer(ids.buffers()[1], dtype=np.int64)[edges].tolist(), ids.buffers()[2]
                yield from (raw[begin:end].to_pybytes() if end > begin else b"" for begin, end in pairwise(ends))

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        """The ids of each of these pieces. New ones are encoded and stored."""
        found = pc.index_in(self.pieces, value_set=distinct)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        place = np.full(len(distinct), -1)
        place[found.drop_null().to_numpy()] = np.flatnonzero(known)
        new = np.flatnonzero(place < 0)
        place[new] = len(self.pieces) + np.arange(len(new))
        pieces = distinct.take(pa.array(new))
        self.ids = pa.concat_arrays([self.ids, self._encoded(pieces.cast(pa.large_string()))])
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.met = np.append(self.met | known, np.ones(len(new), dtype=bool))
        ids = self.ids.take(pa.array(place))
        if self.met.mean() * (self.pieces.nbytes + self.ids.nbytes) > self.most_bytes / 2:
            lately = pa.array(self.met)
            self.pieces, self.ids = self.pieces.filter(lately), self.ids.filter(lately)
            self.met = np.zeros(len(self.pieces), dtype=bool)
        return ids

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece. Most are encoded many at once, with marks between them."""
        left, places, found = np.arange(len(pieces)), [], []
        for pattern, tokenizer, mark in ((PLAIN, self.words, self.word_mark), (MARKABLE, self.tokenizer, self.mark)):
            some = pieces.take(pa.array(left))
            fits = np.flatnonzero(pc.match_substring_regex(some, pattern)) if mark else []
            if not len(fits):
                continue
            apart, ids = self._together(some.take(pa.array(fits)), tokenizer, mark)
            places.append(left[fits[apart]])
            found.append(ids)
            left = np.delete(left, fits[apart])
        single = list(self._ids(pieces.take(pa.array(left)).to_pylist(), self.tokenizer))
        ids = np.concatenate([np.empty(0, f"<u{self.width}"), *single])
        found.append(_binary(ids, np.cumsum([len(each) for each in single])))
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate([*places, left]))))

    def _together(self, pieces: pa.Array, tokenizer: Tokenizer, mark: str) -> tuple[np.ndarray, pa.Array]:
        """Which pieces can be told apart when a mark follows each in longer texts, and the ids of these."""
        joined = pc.binary_join_element_wise(pieces, *pa.array(["", mark], pieces.type))
        ends, raw = np.frombuffer(joined.buffers()[1], dtype=np.int64)[: len(pieces) + 1], joined.buffers()[2]
        cuts = [*ends[:-1:PIECES_AT_ONCE].tolist(), int(ends[-1])]
        texts = [*(raw[begin:end] for begin, end in pairwise(cuts)), mark.encode()]
        as_names = tokenizer is self.words
        texts = (charmap_decode(text, "strict", BYTE_NAMES)[0] if as_names else utf_8_decode(text)[0] for text in texts)
        *found, last = self._ids(texts, tokenizer)
        sizes = np.diff([*range(0, len(pieces), PIECES_AT_ONCE), len(pieces)])
        whole = np.array([np.count_nonzero(ids == last[0]) == size for ids, size in zip(found, sizes, strict=True)])
        ids = np.concatenate([last[:0], *(ids for ids, good in zip(found, whole) if good)])
        marks = np.flatnonzero(ids == last[0])
        return np.repeat(whole, sizes), _binary(ids[ids != last[0]], marks - np.arange(len(marks)))

    def _ids(self, texts: Iterable[str], tokenizer: Tokenizer) -> Iterator[np.ndarray]:
        for some in batched(texts, 16):
            for found in tokenizer.encode_batch_fast(some, add_special_tokens=False):
                yield np.array(found.ids, dtype=f"<u{self.width}")


def encoder(tokenizer_file: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if tokenizer_file not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
