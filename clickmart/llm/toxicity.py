"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its lower-cased character n-grams, hashed to buckets. Each
n-gram is scaled by its naive Bayes log-count ratio between toxic and other
labelled texts, and a logistic regression over the scaled features gives the
score. Scaling lets rare but telling n-grams weigh in while n-grams that say
nothing about the label stay near zero.

Training reads at most ``max_texts`` labelled rows, chosen by a hash of their
id; only n-grams that separate the classes beyond chance become features. The
model is two arrays of at most ``max_features`` entries, so it can be sent to
every task. Scoring is one vectorised pass over each batch of texts.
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
from clickmart.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDERS = (3, 4, 5, 6)
BITS = 22


@dataclass(frozen=True)
class ToxicityModel:
    """Hash buckets of the features, their weights, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def feature_hits(texts: pa.Array, chosen: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, bucket) pairs; with ``chosen``, only buckets it marks."""
    codes, offsets = code_points(texts)
    found = []
    for n, bucket in ngram_buckets(lower_case(codes), ORDERS, BITS):
        at = np.arange(len(bucket)) if chosen is None else np.flatnonzero(chosen[bucket])
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + n <= offsets[row + 1]
        found.append((row[inside].astype(np.int64) << BITS) | bucket[at[inside]])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _marks(buckets: np.ndarray) -> np.ndarray:
    marks = np.zeros(1 << BITS, bool)
    marks[buckets] = True
    return marks


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), np.int32)
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for start in range(0, len(batch), 200):
            row, bucket = feature_hits(batch.column(0).slice(start, 200), None)
            for label in (0, 1):
                counts[label] += np.bincount(bucket[labels[start:][row] == label], minlength=1 << BITS).astype(np.int32)
    used = np.flatnonzero(counts.sum(axis=0))
    for start in range(0, len(used), 100_000):
        part = used[start:start + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array(counts[0][part], pa.int64()), pa.array(counts[1][part], pa.int64())],
            ["bucket", "other", "toxic"])


def fit_logistic(rows: np.ndarray, cols: np.ndarray, scale: np.ndarray, labels: np.ndarray,
                 penalty: float = 3e-4, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on scaled 0/1 features given as (row, column) pairs; Adam on the full gradient."""
    weights, moment, speed = (np.zeros(len(scale) + 1) for _ in range(3))
    rate = labels.mean()
    weights[-1] = np.log(rate / (1 - rate))
    for step in range(1, steps + 1):
        logits = np.bincount(rows, (weights[:-1] * scale)[cols], len(labels)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)
        slope = np.append(scale * np.bincount(cols, error[rows], len(scale)) + penalty * weights[:-1], error.sum())
        moment = 0.9 * moment + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope * slope
        weights -= 0.03 * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-9)
    return weights[:-1] * scale, float(weights[-1])


def train_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_texts: int = 20_000, max_features: int = 2_000) -> ToxicityModel:
    """Fit the classifier on ``documents`` whose id has a 0/1 label in ``labels``.

    At most about ``max_texts`` labelled rows take part, so the joined ids have
    a known size. Null labels and ids are ignored. With labels of one class
    only, or none, every text scores the share of toxic labels (0 without any).
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    total = known.count()
    share = min(1.0, max_texts / max(total, 1))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = (
        documents.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .join(F.broadcast(chosen), "_id").select("_text", "_label").checkpoint())
    sizes = {r["_label"]: r["n"] for r in sample.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        rate = 1 - 1e-6 if sizes.get(1) else 1e-6
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(rate / (1 - rate))))
    other, toxic = sizes[0], sizes[1]

    counts = sample.mapInArrow(_class_counts, "bucket long, other long, toxic long").groupBy("bucket").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    # How far the toxic count lies from its expectation, in standard deviations.
    seen, rate = F.col("other") + F.col("toxic"), toxic / (toxic + other)
    surprise = F.abs(F.col("toxic") - seen * rate) / F.sqrt(seen * rate * (1 - rate) + 1)
    best = counts.where(seen >= 3).orderBy(surprise.desc(), "bucket").limit(max_features).toPandas().sort_values("bucket")
    buckets = best["bucket"].to_numpy()
    scale = np.log((best["toxic"].to_numpy() + 1) / (toxic + 2)) - np.log((best["other"].to_numpy() + 1) / (other + 2))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _marks(buckets)
        for batch in batches:
            row, bucket = feature_hits(batch.column(0), marks)
            ends = np.searchsorted(row, np.arange(len(batch) + 1))
            cols = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.searchsorted(buckets, bucket), pa.int32()))
            yield pa.RecordBatch.from_arrays([cols, batch.column(1)], ["cols", "label"])

    rows = sample.mapInArrow(encode, "cols array<int>, label int").toArrow()
    cols = rows["cols"].combine_chunks()
    lengths = np.diff(cols.offsets.to_numpy())
    weights, intercept = fit_logistic(np.repeat(np.arange(len(lengths)), lengths), cols.flatten().to_numpy(), scale,
                                      rows["label"].to_numpy().astype(float))
    return ToxicityModel(buckets, weights, intercept)


def score_texts(texts: pa.Array, model: ToxicityModel, marks: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic."""
    total = np.full(len(texts), model.intercept)
    if len(model.buckets):
        row, bucket = feature_hits(texts, marks)
        total += np.bincount(row, model.weights[np.searchsorted(model.buckets, bucket)], len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score column for whole texts: 0 to 1, higher means toxic is likelier.

    Null and empty texts have no n-grams and score the intercept alone.
    """

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        marks = _marks(model.buckets)
        for texts in batches:
            yield pa.array(score_texts(texts, model, marks))

    return scores(text)
