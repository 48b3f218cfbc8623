"""Arrow string columns as flat numpy arrays of code points, for vectorised text features."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Executors receive this module's functions with the job, so they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows per Arrow batch for text columns: long texts make large batches.
TEXT_ROWS_PER_BATCH = 1000
_LOWER: list[np.ndarray] = []


def use_text_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches small enough for very long documents."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS_PER_BATCH))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of ``texts`` in one uint32 array, and the offsets of each text in it.

    A null text counts as empty; bytes that are not UTF-8 become U+FFFD.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    codes = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    seen = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    if seen[-1] == len(codes):
        return codes, seen[ends]
    parts = [x.decode("utf-8", "replace") for x in texts.to_pylist()]
    lengths = np.cumsum([0, *map(len, parts)])
    return np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32), lengths


def lower_case(codes: np.ndarray) -> np.ndarray:
    """Lower-case code points one by one, where the lower form is a single character."""
    if not _LOWER:
        table = np.arange(1 << 16, dtype=np.uint32)
        for i in range(1 << 16):
            low = chr(i).lower()
            if len(low) == 1:
                table[i] = ord(low)
        _LOWER.append(table)
    return np.where(codes < 1 << 16, _LOWER[0][np.minimum(codes, 0xFFFF)], codes)


def ngram_buckets(codes: np.ndarray, orders: tuple[int, ...], bits: int):
    """Yield (n, bucket of the n characters that start at each position) for each order."""
    mixed = codes.astype(np.uint32) * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    mixed ^= mixed >> np.uint32(15)
    state = np.zeros(len(codes), np.uint32)
    for n in range(1, max(orders) + 1):
        if n > len(codes):
            return
        state = state[:len(codes) - n + 1] * np.uint32(0x01000193) + mixed[n - 1:]
        if n in orders:
            final = (state ^ (state >> np.uint32(16))) * np.uint32(0x85EBCA6B) + np.uint32(n * 0x27D4EB2F & 0xFFFFFFFF)
            yield n, (final ^ (final >> np.uint32(13))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - bits)


def find_words(texts: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, start and length of every word, and the offsets of each text in the words.

    Words are runs of characters other than ASCII white space. A null text has
    no words. ``fold`` turns A-Z into a-z.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    if fold:
        raw = raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32)
    # A break before every text keeps the last word of one apart from the first of the next.
    space = np.concatenate(((raw == 32) | ((raw >= 9) & (raw <= 13)), [True]))
    first = ~space[:-1] & np.concatenate(([True], space[:-2]))
    edges = ends[:-1][ends[:-1] < len(raw)]
    first[edges] = ~space[edges]
    starts = np.flatnonzero(first)
    stops = np.flatnonzero(space)
    lengths = stops[np.searchsorted(stops, starts)] - starts
    counts = np.searchsorted(starts, ends)
    last = counts[1:][counts[1:] > counts[:-1]] - 1
    lengths[last] = np.minimum(lengths[last], ends[1:][counts[1:] > counts[:-1]] - starts[last])
    return raw, starts, lengths, counts


def hash_words(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of words, eight bytes at a time."""
    padded = np.concatenate((raw, np.zeros(16, np.uint8)))
    blocks = np.lib.stride_tricks.as_strided(padded[:1], (len(padded) - 7, 8), (1, 1))
    found = lengths.astype(np.uint64)
    active = np.arange(len(starts))
    step = 0
    while len(active):
        block = np.ascontiguousarray(blocks[starts[active] + step]).view("<u8").ravel()
        left = np.minimum(lengths[active] - step, 8).astype(np.uint64)
        block &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left)
        found[active] = mix(found[active] * np.uint64(0x9E3779B97F4A7C15) + block)
        step += 8
        active = active[lengths[active] > step]
    return found


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the offsets of each text in them."""
    raw, starts, lengths, counts = find_words(texts)
    return hash_words(raw, starts, lengths), counts


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
