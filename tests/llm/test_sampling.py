import hashlib
import math
import re
import zlib

import numpy as np

from clickmart.llm.centroid_clusters import cluster_vectors, dot_products, from_planes, to_planes
from clickmart.llm.importance_resampling import intern_ngrams, resample_documents


def test_bit_planes_give_exact_dot_products():
    rng = np.random.default_rng(3)
    for size in (1, 7, 300, 1 << 26):
        a, b = rng.integers(-size, size, (20, 64)), rng.integers(-5, size, (9, 64))
        assert (from_planes(to_planes(a)) == a).all() and (dot_products(to_planes(a), to_planes(b)) == a @ b.T).all()


def _clusters(rows, k, rounds):
    """Plain k-means over Python integers."""
    ints = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(ints, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        squares = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in ints]
        return [(row.index(min(row)), min(row)) for row in squares]

    for _ in range(rounds):
        found = assign()
        for number in range(len(centroids)):
            members = [v for (_, v), (own, _) in zip(ints, found, strict=True) if own == number]
            if members:
                centroids[number] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = assign()
    inertia = {n: sum(d for own, d in found if own == n) for n, _ in found}
    return {i: (n, d, inertia[n], sum(inertia.values()), centroids[n]) for (i, _), (n, d) in zip(ints, found, strict=True)}


def test_clusters_equal_plain_integer_means(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v) for i, v in enumerate(rng.normal(0, 0.3, (120, 64)).tolist())]
    rows += [(200 + i, rows[0][1]) for i in range(6)] + [(300, [900.5] * 64), (301, [-900.0] * 64)]
    odd = [(400, None), (401, []), (402, [0.1] * 63), (403, [None] + [0.1] * 63), (404, [float("nan")] * 64), (405, [float("inf")] + [0.1] * 63), (406, [1e300] * 64)]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string, distance int")
    got = cluster_vectors(frame.repartition(3), clusters=7, rounds=3).collect()
    assert len(got) == len(rows)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid"]) for r in got} == _clusters(rows, 7, 3)
    assert cluster_vectors(frame.limit(0)).collect() == []
    assert {(r["vec_id"], r["distance"]) for r in cluster_vectors(frame.where("vec_id < 3")).collect()} == {(0, 0), (1, 0), (2, 0)}


def test_ngrams_with_equal_digests_stay_apart():
    ngrams = [b"a", b"b", b"a b", b"a", b"c", b"b"]
    table = intern_ngrams(ngrams, [6], 1000, digest=lambda _: 15)
    assert [table.bucket[s] for s in table.slots] == [zlib.crc32(x) % 1000 for x in ngrams]
    assert [table.count[s] for s in table.slots] == [2, 2, 1, 2, 1, 2]


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def test_resampling_equals_plain_counts(spark, odd_documents):
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(["Sea", "land", "über", "x1", "of", "the"], rng.integers(0, 60))) for _ in range(200)]
    rows = list(enumerate(texts, 100)) + [(r["doc_id"], r["text"]) for r in odd_documents.collect()]
    target = [("the sea, the SEA",), (None,), ("über land",)]
    counts = []
    for source in ([t for _, t in rows], [t for t, in target]):
        counts.append(np.bincount([zlib.crc32(f.encode()) % 10_000 for t in source for f in _features(t)], minlength=10_000).tolist())
    gain = [math.floor(1000 * math.log((t + 1) * (sum(counts[0]) + 10_000) / ((s + 1) * (sum(counts[1]) + 10_000)))) for s, t in zip(*counts, strict=True)]
    want, order = {}, []
    for i, text in rows:
        found = _features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [len(found), weight, score, None]
        if len(found) >= 39:
            order.append((-score, i))
    for rank, (_, i) in enumerate(sorted(order)[:len(order) * 25 // 100], 1):
        want[i][3] = rank
    documents = spark.createDataFrame([(i, t, "odd") for i, t in rows], "doc_id long, text string, rank string")
    got = resample_documents(documents.repartition(3), spark.createDataFrame(target, "text string")).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == want
    assert resample_documents(documents.limit(0), documents.limit(0)).collect() == []
