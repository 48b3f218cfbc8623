"""Draw the documents that look most like a target collection, by importance weights of hashed n-grams.

Words and pairs of neighbouring words are hashed into buckets. How much more
often a bucket occurs in the target than in the documents is its gain, and a
document's weight is the mean gain of its n-grams. Gumbel noise fixed by the
document's id turns the highest scores into a random draw by weight without
replacement.

Each task interns the n-grams of some texts at a time in an open-addressed table
of numpy arrays, keyed by xxHash64 and verified byte by byte. A slot holds the
n-gram's bucket and count, so buckets are computed once per different n-gram and
gains are gathered through the slots of its occurrences.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickmart.operators.keys import dense_keys
from clickmart.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: N-grams interned at a time, unless one text has more.
TABLE_NGRAMS = 400_000
#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
_WORD_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x >= 128 else 32 for x in range(256))


@dataclass
class NgramTable:
    """N-grams of some texts: ``slots`` of all occurrences, ``ends`` of each text in them, and per slot a bucket and a count."""

    slots: np.ndarray
    ends: np.ndarray
    bucket: np.ndarray
    count: np.ndarray


def text_ngrams(text: str | None) -> list[bytes]:
    """Words of a text, then its pairs of neighbouring words joined by a space."""
    words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
    return words + [a + b" " + b for a, b in zip(words, words[1:], strict=False)]


def intern_ngrams(ngrams: list[bytes], ends: list[int], buckets: int, digest=xxh64_intdigest) -> NgramTable:
    """Find a slot for every n-gram by linear probing; equal n-grams share one, n-grams with equal digests do not."""
    items = np.empty(len(ngrams), object)
    items[:] = ngrams
    keys = np.fromiter(map(digest, ngrams), np.uint64, len(ngrams))
    size = 1 << max(4, (2 * len(ngrams)).bit_length())
    owner = np.full(size, -1, np.int64)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(ngrams))
    while len(left):
        at = slots[left]
        free = owner[at] < 0
        owner[at[free]] = left[free]
        held = owner[at]
        left = left[(keys[held] != keys[left]) | (items[held] != items[left])]
        slots[left] = (slots[left] + 1) & (size - 1)
    used = np.flatnonzero(owner >= 0)
    bucket = np.zeros(size, np.int64)
    bucket[used] = [crc32(x) % buckets for x in items[owner[used]]]
    return NgramTable(slots, np.array(ends, np.int64), bucket, np.bincount(slots, minlength=size))


def ngram_tables(texts: Iterator[str | None], buckets: int) -> Iterator[NgramTable]:
    """Tables over consecutive texts, each of bounded size unless a single text is larger."""
    ngrams, ends = [], []
    for text in texts:
        ngrams += text_ngrams(text)
        ends.append(len(ngrams))
        if len(ngrams) >= TABLE_NGRAMS:
            yield intern_ngrams(ngrams, ends, buckets)
            ngrams, ends = [], []
    if ends:
        yield intern_ngrams(ngrams, ends, buckets)


def bucket_counts(texts: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """N-grams of all texts per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for table in ngram_tables(batch.column(0).to_pylist(), buckets):
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    per_bucket = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in per_bucket.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target and in the source, rounded down."""
    n, all_target, all_source = len(target), int(target.sum()), int(source.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
                     for t, s in zip(target.tolist(), source.tolist(), strict=True)], np.int64)


def resample_documents(documents: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
                       percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Words are runs of digits, letters and characters beyond ASCII; only A-Z are
    lower-cased. ``weight`` is the floored mean gain of the document's words and
    word pairs, 0 without any. ``rank`` numbers the drawn documents by falling
    score, then smaller id: ``percent`` of those with at least ``min_words``
    words, rounded down; it is null for all others. A null text has no words, a
    null id gets the noise of an empty one and wins ties. Repeated rows are
    drawn on their own. Without target texts every document is weighed against
    an even spread over the buckets.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    gains = bucket_gains(bucket_counts(target, target_col, buckets), bucket_counts(documents, text_col, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for table in ngram_tables(batch.column(1).to_pylist(), buckets):
                ends = np.concatenate(([0], table.ends))
                summed = np.concatenate(([0], np.cumsum(gains[table.bucket][table.slots])))[ends]
                features.append(np.diff(ends))
                weights.append(np.diff(summed) // np.maximum(features[-1], 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(features)), pa.array(np.concatenate(weights))], ["id", "n_features", "weight"])

    weighed = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        weigh, "id long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    # n words make 2 n - 1 features.
    scored = weighed.withColumns({"score": F.col("weight") + noise, "short": F.col("n_features") < 2 * min_words - 1}).checkpoint()
    quota = scored.where(~F.col("short")).count() * percent // 100
    ranked = dense_keys(scored, ["short", F.col("score").desc(), "id", "n_features"], "place")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(~F.col("short") & (F.col("place") <= quota), F.col("place")).alias("rank"))
