"""Language of each word in code-switched text, by a linear-chain conditional random field.

Every word gets a score per language from hashed features: its affixes and
inner character n-grams (character n-grams with the word's edges marked) and
the whole word as a lexicon entry. Learned transition scores link neighbouring
words, and forward-backward turns both into one probability per word and
language. A text's language is the one with the largest expected share of its
words.

Training sequences join short stretches of texts in different languages, so
the transitions learn how often a writer switches. Stretches hold at most
``STRETCH`` words; a long text is labelled stretch by stretch, which bounds
memory and never drops a word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.text_arrays import code_points, lower_case, ngram_buckets

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
STRETCH = 256
BITS = 18
_ORDERS = (2, 3, 4)
_LETTERS: list[np.ndarray] = []
#: Stretches of ten words that a training step looks at.
_TAUGHT_TOGETHER = 8_000
#: No character from here on is a letter.
_CODES = 0x33500


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights per language, transition scores and the language codes."""

    languages: list[str]
    emissions: np.ndarray
    transitions: np.ndarray


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(_CODES)), bool, _CODES))
    return _LETTERS[0][np.minimum(codes, _CODES - 1)]


def find_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters: padded lower-cased characters, word starts, word ends, and the text of each word.

    Everything that is not a letter becomes a space, so n-grams that touch a
    word's edge differ from those inside it.
    """
    codes, offsets = code_points(texts)
    letter = _is_letter(codes)
    flat = np.concatenate(([32], np.where(letter, lower_case(codes), 32), [32])).astype(np.uint32)
    letter = np.concatenate(([False], letter, [False]))
    first = letter & ~np.concatenate(([False], letter[:-1]))
    edges = offsets[1:-1] + 1
    first[edges[letter[edges]]] = True
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(letter & (~np.concatenate((letter[1:], [False])) | np.concatenate((first[1:], [False])))) + 1
    return flat, starts, ends, np.searchsorted(offsets, starts - 1, "right") - 1


def word_features(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) pairs of all features of the words."""
    size = len(flat)
    owner = np.full(size + 1, -1, np.int32)
    lengths = ends - starts
    inside = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
    owner[inside] = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    rows, buckets = [], []
    for n, bucket in ngram_buckets(flat, _ORDERS, BITS):
        # The n-gram may start at the space before a word and end at the space after it.
        head, tail = owner[1:len(bucket) + 1], owner[n - 2:n - 2 + len(bucket)]
        at = np.flatnonzero((head >= 0) & (head == tail))
        rows.append(head[at])
        buckets.append(bucket[at])
    place = (inside - np.repeat(starts, lengths)).astype(np.uint32)
    mixed = (flat[inside] + np.uint32(77)) * (place * np.uint32(0x9E3779B1) + np.uint32(0x85EBCA6B))
    mixed ^= mixed >> np.uint32(13)
    word = np.add.reduceat(mixed * np.uint32(0xC2B2AE35), lengths.cumsum() - lengths, dtype=np.uint32) if len(starts) else np.zeros(0, np.uint32)
    rows.append(np.arange(len(starts), dtype=np.int32))
    buckets.append((word * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS))
    return np.concatenate(rows), np.concatenate(buckets)


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded chains.

    ``scores`` is (position, chain, language) with chains sorted by length,
    longest first. Returns the probability of each language at each position,
    and the expected number of each transition over all chains.
    """
    steps, chains, size = scores.shape
    running = np.searchsorted(-lengths, -np.arange(steps), "left")
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead = np.ones_like(emit)
    forward = emit.copy()
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        k = running[t]
        forward[t, :k] *= forward[t - 1, :k] @ move
        forward[t, :k] /= forward[t, :k].sum(axis=1, keepdims=True)
    links = np.zeros((size, size))
    for t in range(steps - 2, -1, -1):
        k = running[t + 1]
        after = emit[t + 1, :k] * ahead[t + 1, :k]
        ahead[t, :k] = after @ move.T
        ahead[t, :k] /= ahead[t, :k].sum(axis=1, keepdims=True)
        pairs = (forward[t, :k] / (forward[t, :k] * ahead[t, :k]).sum(axis=1, keepdims=True) / (after @ move.T).sum(axis=1, keepdims=True))
        links += move * (pairs.T @ after)
    both = forward * ahead
    return both / both.sum(axis=2, keepdims=True), links


def _arrange(chain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of words in padded chains: (position, column) per word, then chain lengths and the order of columns."""
    _, first, lengths = np.unique(chain, return_index=True, return_counts=True)
    order = np.argsort(-lengths, kind="stable")
    column = np.empty(len(order), np.int64)
    column[order] = np.arange(len(order))
    position = np.arange(len(chain)) - np.repeat(first, lengths)
    return position, np.repeat(column, lengths), lengths[order], order


def label_words(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Text number and language probabilities of every word."""
    flat, starts, ends, text = find_words(texts)
    size = len(model.languages)
    if not len(starts) or not size:
        return text, np.zeros((len(text), size))
    rows, buckets = word_features(flat, starts, ends)
    scores = np.stack([np.bincount(rows, model.emissions[:, k][buckets], len(starts)) for k in range(size)], axis=1)
    place = np.arange(len(text)) - np.searchsorted(text, text)
    chain = np.cumsum((place % STRETCH) == 0)
    position, column, lengths, _ = _arrange(chain)
    padded = np.zeros((lengths[0], len(lengths), size))
    padded[position, column] = scores
    return text, marginals(padded, lengths, model.transitions)[0][position, column]


@dataclass
class ChainFit:
    """Feature weights and transition scores while they are learned, with the running means of their gradients."""

    weights: list[np.ndarray]
    moment: list[np.ndarray]
    speed: list[np.ndarray]
    steps: int = 0

    @classmethod
    def start(cls, size: int) -> ChainFit:
        return cls(*[[np.zeros((1 << BITS, size)), np.zeros((size, size))] for _ in range(3)])

    def learn(self, rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray, chain: np.ndarray, steps: int, penalty: float = 1e-3) -> None:
        """Raise the likelihood of some label chains: observed minus expected feature and transition counts."""
        size = len(self.weights[1])
        used, cols = np.unique(buckets, return_inverse=True)
        position, column, lengths, _ = _arrange(chain)
        truth = np.zeros((len(labels), size))
        truth[np.arange(len(labels)), labels] = 1
        same = chain[1:] == chain[:-1]
        seen_links = np.zeros((size, size))
        np.add.at(seen_links, (labels[:-1][same], labels[1:][same]), 1)
        padded = np.zeros((lengths[0], len(lengths), size))
        for _ in range(steps):
            self.steps += 1
            for k in range(size):
                padded[position, column, k] = np.bincount(rows, self.weights[0][:, k][buckets], len(labels))
            found, links = marginals(padded, lengths, self.weights[1])
            error = found[position, column] - truth
            slope = [np.stack([np.bincount(cols, error[:, k][rows], len(used)) for k in range(size)], axis=1), links - seen_links]
            for i, at in enumerate((used, slice(None))):
                held = self.weights[i][at]
                gradient = slope[i] / len(labels) + penalty / len(used) * held
                self.moment[i][at] = moment = 0.9 * self.moment[i][at] + 0.1 * gradient
                self.speed[i][at] = speed = 0.99 * self.speed[i][at] + 0.01 * gradient * gradient
                self.weights[i][at] = held - 0.1 * (moment / (1 - 0.9 ** self.steps)) / (np.sqrt(speed / (1 - 0.99 ** self.steps)) + 1e-10)


def train_languages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    max_texts: int = 1_000, max_languages: int = 64) -> LanguageModel:
    """Learn the languages named in ``lang_col`` from at most about ``max_texts`` whole texts, chosen by a hash of their id.

    Rows without text, language or id are ignored. Only the ``max_languages``
    most frequent values count as languages, so stray values in the column
    cannot swell the model. Without any usable row the model has no languages
    and every prediction is undetermined. Repeated rows count again.
    """
    known = documents.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).cast("string").alias("_lang"))
    counts = known.groupBy("_lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "_lang").limit(max_languages).collect()
    languages = sorted(row["_lang"] for row in counts)
    empty = LanguageModel(languages, np.zeros((1 << BITS, len(languages))), np.zeros((len(languages),) * 2))
    if not languages:
        return empty
    quota = max_texts / len(languages)
    shares = documents.sparkSession.createDataFrame([(row["_lang"], int(min(1.0, quota / row["n"]) * 1_000_000)) for row in counts], "_lang string, _share long")
    draw = F.pmod(F.xxhash64("_id", F.lit("sample")), F.lit(1_000_000))
    sample = known.join(F.broadcast(shares), "_lang").where(draw < F.col("_share")).select("_text", "_lang").toArrow()

    # Stretches of ten words, in mixed order, put different languages next to each other.
    stretches = []
    for text, lang in zip(sample["_text"].to_pylist(), sample["_lang"].to_pylist(), strict=True):
        words = text.split()
        stretches += [(" ".join(words[i:i + 10]), lang) for i in range(0, len(words), 10)]
    order = np.random.default_rng(7).permutation(len(stretches))
    fit = ChainFit.start(len(languages))
    for start in range(0, len(order), _TAUGHT_TOGETHER):
        part = [stretches[i] for i in order[start:start + _TAUGHT_TOGETHER]]
        flat, starts, ends, text = find_words(pa.array([words for words, _ in part]))
        if len(starts):
            labels = np.searchsorted(languages, [lang for _, lang in part])[text]
            fit.learn(*word_features(flat, starts, ends), labels, text // 8, steps=15)
    return LanguageModel(languages, *fit.weights)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct column (lang, score): the language of most words and its share of them.

    Null texts and texts without a letter are ``und`` with score 0. Languages
    with equal shares give the first in alphabetical order. Each row is labelled
    on its own, repeated or not.
    """

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            share = np.zeros((len(texts), max(len(model.languages), 1)))
            for start in range(0, len(texts), 250):
                part = texts.slice(start, 250)
                text, found = label_words(part, model)
                for k in range(found.shape[1]):
                    share[start:start + len(part), k] = np.bincount(text, found[:, k], len(part))
            total = share.sum(axis=1)
            best = np.where(total > 0, share.argmax(axis=1), len(names) - 1)
            score = np.where(total > 0, share.max(axis=1) / np.maximum(total, 1e-300), 0.0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))], ["lang", "score"])

    return predict(text)
