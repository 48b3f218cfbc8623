"""Self-join of texts on the Jaccard similarity of their word n-grams, by chosen paths.

A text is the set of its five-word n-grams, summarised by ``SKETCH`` MinHash
values. Each run splits the sets again and again on sampled shared values: a
value is chosen when a hash of it and the path so far falls below a threshold,
so similar sets choose the same values. Texts that end on the same path are
candidates. Runs repeat with new hashes until a pair at the threshold is
found with the target probability.

Candidates that hang together are then compared by brute force on their exact
n-gram sets. Large groups are cut into blocks, and every pair of blocks is a
task of its own; only link counts and a few linking pairs leave it, never all
pairs. Texts with the same words are compared once and counted as often as
they occur.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.components import connected_components
from clickmart.llm.group_pairs import compare_groups
from clickmart.llm.text_arrays import mix, word_hashes
from clickmart.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKETCH = 64
DEPTH = 4
#: Values that a set is expected to choose at each step.
CHOSEN = 1.6


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, repeats included, and the offsets of each text in them.

    A text with fewer words than one n-gram has a single one, made of all its
    words; a text without words has none.
    """
    hashes, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    ends = np.concatenate(([0], np.cumsum(sizes)))
    at = np.repeat(offsets[:-1] - ends[:-1], sizes) + np.arange(ends[-1])
    last = np.repeat(offsets[1:], sizes)
    padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
    found = np.zeros(len(at), np.uint64)
    for step in range(words):
        found = mix(found * np.uint64(3) + np.where(at + step < last, padded[at + step], np.uint64(step)))
    return found, ends


def sketches(grams: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """MinHash values per text, as 32-bit integers; texts must have at least one n-gram."""
    low, high = grams.astype(np.uint32), (grams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    out = np.empty((len(ends) - 1, SKETCH), np.uint32)
    for i in range(SKETCH):
        value = (low + high * np.uint32(i * 2 + 1)) * np.uint32(0x9E3779B1)
        out[:, i] = np.minimum.reduceat(value ^ (value >> np.uint32(15)), ends[:-1])
    return out


def survival(similarity: float) -> float:
    """Chance that two sets of this similarity end on a common path in one run."""
    alive = 1.0
    for _ in range(DEPTH):
        alive = 1 - math.exp(-CHOSEN * similarity * alive)
    return alive


def chosen_paths(sketch: np.ndarray, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, path) of all paths that the sets end on in all runs."""
    threshold = np.uint64(int(CHOSEN / SKETCH * 2**64))
    values = sketch.astype(np.uint64) | (np.arange(SKETCH, dtype=np.uint64) << np.uint64(32))
    rows, paths = [], []
    for run in range(runs):
        row, path = np.arange(len(sketch)), np.full(len(sketch), mix(np.array([run + 1], np.uint64))[0])
        for _ in range(DEPTH):
            keys = mix(values[row] + path[:, None])
            at, column = np.nonzero(keys < threshold)
            row, path = row[at], mix(keys[at, column] + np.uint64(run))
        rows.append(row)
        paths.append(path)
    return np.concatenate(rows), np.concatenate(paths)


def compare_block(ids: np.ndarray, copies: np.ndarray, side: np.ndarray, texts: pa.Array, words: int,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Exact links between side 0 and side 1 (or within side 0 if it is alone).

    Returns each text's number of linked texts, copies included, and the
    smallest id it reaches over these links (its own without a link).
    """
    grams, ends = shingles(texts, words)
    owner = np.repeat(np.arange(len(ids)), np.diff(ends))
    values, number = np.unique(grams, return_inverse=True)
    flat = np.unique(owner * len(values) + number)
    owner, number = flat // max(len(values), 1), flat % max(len(values), 1)
    sizes = np.bincount(owner, minlength=len(ids))
    shared = np.bincount(number, minlength=len(values)) > 1
    keep = shared[number]
    owner, number = owner[keep], (np.cumsum(shared) - 1)[number[keep]]
    common = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    for start in range(0, int(shared.sum()), 20_000):
        a, b = np.searchsorted(number, (start, start + 20_000))
        part = np.zeros((len(ids), 20_000 if b < len(number) else number[-1] - start + 1), np.float32)
        part[owner[a:b], number[a:b] - start] = 1
        common += part @ part.T
    total = sizes[:, None] + sizes[None, :] - common
    linked = (common >= threshold * total - 1e-6) & (common > 0)
    linked &= ids[:, None] != ids[None, :]
    if side.any():
        linked &= side[:, None] != side[None, :]
    least = ids
    while True:
        lower = np.minimum(least, np.where(linked, least[None, :], ids.max()).min(axis=1))
        if (lower == least).all():
            return linked @ copies, least
        least = lower


def similar_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                  threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    Two documents are linked when the Jaccard similarity of their n-gram sets
    is at least ``threshold``. ``class_id`` is the smallest id reachable over
    links, ``n_links`` the number of other documents linked directly. Texts
    without a word link with nothing. Rows with a null id are left out; ids
    must be integers. Rows that repeat an id are documents of their own, so
    classes that share their smallest id share their name.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    runs = math.ceil(math.log(1 - recall) / math.log(1 - survival(threshold)))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                grams, ends = shingles(part.column(1), words)
                full = np.flatnonzero(np.diff(ends))
                hashes, offsets = word_hashes(part.column(1))
                place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
                names, sketch = [None] * len(part), [None] * len(part)
                if len(full):
                    sums = [np.add.reduceat(mix(hashes + mix(place + np.uint64(seed))), offsets[:-1][full], dtype=np.uint64) for seed in (1, 2 << 40)]
                    rows = sketches(grams, np.append(ends[:-1][full], ends[-1]))
                    for k, i in enumerate(full):
                        names[i], sketch[i] = sums[0][k].tobytes() + sums[1][k].tobytes(), rows[k].tobytes()
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(names, pa.binary()), pa.array(sketch, pa.binary())],
                                                 ["id", "print", "same", "sketch"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(batch), 500):
                sketch = np.frombuffer(b"".join(batch.column(1).slice(start, 500).to_pylist()), np.uint32).reshape(-1, SKETCH)
                row, path = chosen_paths(sketch, runs)
                yield pa.RecordBatch.from_arrays([pa.array(ids[start:][row]), pa.array(path.view(np.int64))], ["node", "path"])

    rows = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("print", F.xxhash64("text"))
    marked = rows.select("id", "text", "print").mapInArrow(summarise, "id long, print long, same binary, sketch binary").checkpoint()
    # Texts with the same words stand in for each other. Each distinct text is a node with a number of its own, since
    # an id may come with several texts; the row with the smallest id lends its text.
    speakers = marked.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.min_by("print", F.struct("id", "print")).alias("print"), F.count(F.lit(1)).alias("copies"),
        F.min("sketch").alias("sketch")).withColumn("node", F.monotonically_increasing_id()).checkpoint()

    ends = speakers.select("node", "sketch").mapInArrow(spread, "node long, path long")
    ends = ends.distinct().checkpoint()
    hubs = ends.groupBy("path").agg(F.min("node").alias("hub"), F.max("node").alias("_last")).where("hub < _last").drop("_last")
    groups = connected_components(ends.join(hubs, "path").where("node <> hub").select("node", "hub").distinct(), "node", "hub")

    members = groups.join(speakers.select("node", "id", "print", "copies"), "node")

    def compare(task: pa.Table, side: np.ndarray) -> pa.RecordBatch:
        nodes, copies = task["id"].to_numpy(), task["copies"].to_numpy()
        count, least = compare_block(nodes, copies, side, task["text"].combine_chunks(), words, threshold)
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(count.astype(np.int64)), pa.array(least)], ["node", "n_links", "least"])

    # Rows that repeat both id and text would bring a node's text more than once. Most tables have none, and their texts need no such pass.
    repeated = not marked.groupBy("id", "print").count().where("count > 1").isEmpty()
    texts = (rows.dropDuplicates(["id", "print"]) if repeated else rows).join(members, ["id", "print"]).select(F.col("node").alias("id"), "text", "copies", "component")
    found = compare_groups(texts, compare, "node long, n_links long, least long").where("n_links > 0").checkpoint()
    classes = connected_components(found, "node", "least").join(speakers.select("node", "id"), "node")
    classes = classes.join(classes.groupBy("component").agg(F.min("id").alias("class_id")), "component").select("node", "class_id")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("linked"))
    spoken = (speakers.select("node", "id", "same", "copies").join(counts, "node", "left").join(classes, "node", "left")
              .select("same", F.coalesce("class_id", "id").alias("class_id"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return marked.select("id", "same").join(spoken, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))
