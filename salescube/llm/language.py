"""Language of code-switched text by a linear-chain conditional random field.

Every word has a language of its own. How well a word suits a language is the mean
weight of its letter n-grams, with its beginning and end marked, plus a weight of its
own if it is in the lexicon of frequent words. Learned transitions say how likely the
language changes from one word to the next. Forward-backward passes give each word's
probabilities, and the language with most of the text's words is the text's.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Labelled documents of each language that are learned from, of at most so many characters.
SAMPLE_DOCUMENTS = 150
SAMPLE_CHARACTERS = 100_000
LEXICON_WORDS = 2_000
# A feature has to occur in this many distinct words of the sample.
LEAST_WORDS = 3
SEQUENCE_WORDS = 32
ROUNDS = 40
STEP = 0.5
# Words that are labelled at once, and distinct words kept from batch to batch.
WORDS_AT_ONCE = 200_000
KNOWN_WORDS = 500_000


def letters(word: str) -> str:
    """The letters of a word in lower case."""
    return (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()


def grams(core: str) -> list[str]:
    """N-grams of two and three letters with the ends marked, and affixes of three letters."""
    s = f"<{core}>"
    return [s[i : i + n] for n in (2, 3) for i in range(len(s) - n + 1)] + [s[:4], s[-4:]]


@dataclass
class LanguageModel:
    """Weights by feature and language, and transition weights between languages."""

    labels: list[str]
    features: dict[str, int]
    lexicon: dict[str, int]
    weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    suits: np.ndarray | None = None

    def numbers(self, words: list[str]) -> np.ndarray:
        """Row of ``suits`` for each word; -1 for words without letters."""
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known, self.suits, new = {}, None, list(set(words))
            cores = [letters(word) for word in new]
            lettered = [core for core in cores if core]
            scores = _scores(*_indexed(lettered, self.features, self.lexicon), self.weights, self.lexicon_weights)
            rows = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
            at = 0 if self.suits is None else len(self.suits)
            self.suits = rows if self.suits is None else np.concatenate([self.suits, rows])
            for word, core in zip(new, cores):
                self.known[word] = at if core else -1
                at += bool(core)
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """Mean probability of each language over the words of each text; zeros without letters."""
        flat = self.numbers([word for words in texts for word in words])
        owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])[flat >= 0]
        flat, lengths = flat[flat >= 0], np.bincount(owner, minlength=len(texts))
        result = np.zeros((len(texts), len(self.labels)))
        if not len(flat):
            return result
        # First words of all texts come first, then second words, longest texts ahead.
        longest = np.argsort(-lengths, kind="stable")
        rank = np.empty_like(longest)
        rank[longest] = np.arange(len(texts))
        place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        order = np.lexsort((rank[owner], place))
        fit, active = self.suits[flat[order]], np.bincount(place)
        sums, _ = _forward_backward(fit, active, np.exp(self.transitions).astype(np.float32))
        result[longest[: active[0]]] = sums / lengths[longest[: active[0]], None]
        return result

    def text_shares(self, texts: list[str | None]) -> np.ndarray:
        """``shares`` of whole texts, of which only some are held as words at once."""
        found, held, size = [], [], 0
        for text in texts:
            held.append((text or "").split())
            size += len(held[-1])
            if size >= WORDS_AT_ONCE:
                found.append(self.shares(held))
                held, size = [], 0
        found.append(self.shares(held))
        return np.concatenate(found)


def _indexed(cores: list[str], features: dict[str, int], lexicon: dict[str, int]) -> tuple:
    """Feature numbers of all words in a row, where each word's begin, and its lexicon entry or -1."""
    found = [[k for k in map(features.get, grams(core)) if k is not None] or [0] for core in cores]
    begins = np.cumsum([0, *map(len, found)])[:-1]
    entries = np.array([lexicon.get(core, -1) for core in cores], dtype=np.int64)
    return np.array([k for row in found for k in row], dtype=np.int64), begins, entries


def _scores(flat: np.ndarray, begins: np.ndarray, entries: np.ndarray, weights: np.ndarray, own: np.ndarray) -> np.ndarray:
    if not len(begins):
        return np.zeros((0, weights.shape[1])) + np.zeros((0, 1))
    counts = np.diff(np.append(begins, len(flat)))
    return np.add.reduceat(weights[flat], begins, axis=0) / counts[:, None] + np.where(entries[:, None] >= 0, own[entries], 0)


def _forward_backward(fit: np.ndarray, active: np.ndarray, moves: np.ndarray, each: bool = False) -> tuple:
    """Sums of the word probabilities of each sequence, and those of each word if wanted.

    ``fit`` has the words by place and then by sequence, longest sequences first;
    ``active`` counts the sequences that reach each place.
    """
    starts = np.cumsum(active) - active
    forward = np.empty_like(fit)
    state = fit[: active[0]] / fit[: active[0]].sum(axis=1, keepdims=True)
    forward[: active[0]] = state
    for at, n in zip(starts[1:].tolist(), active[1:].tolist()):
        state = (state[:n] @ moves) * fit[at : at + n]
        state /= state.sum(axis=1, keepdims=True)
        forward[at : at + n] = state
    sums = np.zeros((active[0], fit.shape[1]))
    back = np.ones((active[0], fit.shape[1]), dtype=fit.dtype)
    backward = np.empty_like(fit) if each else None
    for at, n in zip(starts[::-1].tolist(), active[::-1].tolist()):
        word = forward[at : at + n] * back[:n]
        sums[:n] += word / word.sum(axis=1, keepdims=True)
        if each:
            backward[at : at + n] = back[:n]
        before = (fit[at : at + n] * back[:n]) @ moves.T
        back[:n] = before / before.sum(axis=1, keepdims=True)
    return sums, (forward, backward)


def fit_model(samples: list[tuple[str, str]]) -> LanguageModel | None:
    """Learn from texts with their language; None without a lettered text.

    Texts are cut into sequences of equal length, and the second part of half of them
    is exchanged for another sequence's, so that changes of language are seen.
    """
    labels = sorted({lang for lang, _ in samples})
    texts = [([core for core in map(letters, text.split()) if core], labels.index(lang)) for lang, text in samples]
    counts = Counter(core for cores, _ in texts for core in cores)
    if not counts:
        return None
    words = {core: i for i, core in enumerate(counts)}
    often = Counter(gram for core in words for gram in set(grams(core)))
    features = {"": 0} | {g: i for i, g in enumerate((g for g, n in often.items() if n >= LEAST_WORDS), 1)}
    lexicon = {core: i for i, (core, _) in enumerate(counts.most_common(LEXICON_WORDS))}
    flat, begins, entries = _indexed(list(words), features, lexicon)

    rng, size = np.random.default_rng(0), SEQUENCE_WORDS
    rows, truth = [], []
    for cores, label in texts:
        numbers = np.array([words[core] for core in cores], dtype=np.int64)
        if len(numbers):
            rows.append(np.resize(numbers, (-(-len(numbers) // size), size)))
            truth += [label] * len(rows[-1])
    sequences = np.concatenate(rows)
    wanted = np.repeat(np.array(truth)[:, None], size, axis=1)
    other = rng.permutation(len(sequences))
    late = np.arange(size) >= rng.integers(1, 2 * size, len(sequences))[:, None]
    sequences, wanted = np.where(late, sequences[other], sequences), np.where(late, wanted[other], wanted)

    n, k = sequences.shape[0], len(labels)
    by_place, aim = sequences.T.ravel(), np.eye(k)[wanted.T.ravel()]
    seen = np.einsum("ia,ib->ab", aim[:-n], aim[n:])
    active, sizes = np.full(size, n), np.diff(np.append(begins, len(flat)))
    owner = np.repeat(np.arange(len(words)), sizes)
    params = [np.zeros((len(features), k)), np.zeros((len(lexicon), k)), np.zeros((k, k))]
    past = [np.full_like(p, 1e-8) for p in params]
    for _ in range(ROUNDS):
        scores = _scores(flat, begins, entries, params[0], params[1])
        fit = np.exp(scores - scores.max(axis=1, keepdims=True))[by_place]
        moves = np.exp(params[2])
        _, (forward, backward) = _forward_backward(fit, active, moves, each=True)
        chance = forward * backward
        chance /= chance.sum(axis=1, keepdims=True)
        steps = forward[:-n, :, None] * moves * (fit * backward)[n:, None, :]
        steps /= steps.sum(axis=(1, 2), keepdims=True)
        error = np.stack([np.bincount(by_place, (aim - chance)[:, c], len(words)) for c in range(k)], axis=1)
        gradients = [
            np.stack([np.bincount(flat, (error / sizes[:, None])[owner, c], len(features)) for c in range(k)], axis=1),
            np.stack([np.bincount(entries[entries >= 0], error[entries >= 0, c], len(lexicon)) for c in range(k)], axis=1),
            seen - steps.sum(axis=0),
        ]
        for param, total, gradient in zip(params, past, gradients):
            total += gradient**2
            param += STEP * gradient / np.sqrt(total)
    return LanguageModel(labels, features, lexicon, *params)


def learn_languages(docs: DataFrame, labelled: Column) -> LanguageModel | None:
    """Fit a model on a bounded sample of the rows that ``labelled`` admits and that have a lang.

    Of each language the SAMPLE_DOCUMENTS documents with the smallest hash of their id
    are read, if they have at most SAMPLE_CHARACTERS characters.
    """
    able = docs.where(labelled & F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_CHARACTERS))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = able.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCUMENTS)
    ids = [row["doc_id"] for row in chosen.select("doc_id").distinct().collect()]
    # Rows may repeat an id, so each id and lang gives one text.
    rows = able.where(F.col("doc_id").isin(ids)).groupBy("doc_id", "lang").agg(F.min("text").alias("text")).collect() if ids else []
    return fit_model(sorted((str(row["lang"]), row["text"]) for row in rows))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's share of the text (0 to 1), to every row.

    Only the text is looked at, as a whole. A null text or one without a letter is
    ``und`` with score 0, as is every text if there was nothing to learn from. Other
    columns stay as they are; columns of these two names are replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score")])
    names = [*model.labels, UNDETERMINED] if model else [UNDETERMINED]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = model.text_shares(batch["text"].to_pylist())
            best = shares.argmax(axis=1)
            score = np.minimum(shares[np.arange(len(best)), best], 1.0)
            best[score == 0] = len(names) - 1
            lang = pa.array(names).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([*batch.columns, lang, pa.array(score)], names=[*batch.schema.names, "lang_pred", "score"])

    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(run, f"{schema}, lang_pred string, score double")
