import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmart.operators.keys import dense_keys, extend_keys
from clickmart.operators.ranges import lookup_ranges


def test_dense_keys_match_row_number(spark):
    rnd = random.Random(7)
    ids = list({str(rnd.randint(0, 10**6)) for _ in range(3000)}) + ["", "10", "9", " 9", "é"]
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(5)
    got = {r["id"]: r["k"] for r in dense_keys(df, ["id"], "k", num_partitions=7).collect()}
    expected = {r["id"]: r["k"] for r in df.select("id", F.row_number().over(Window.orderBy("id")).alias("k")).collect()}
    assert got == expected
    assert got["10"] < got["9"]


def test_dense_keys_single_row_and_empty(spark):
    one = spark.createDataFrame([("a",)], "id string")
    assert [r["k"] for r in dense_keys(one, ["id"], "k").collect()] == [1]
    empty = spark.createDataFrame([], "id string")
    assert dense_keys(empty, ["id"], "k").count() == 0


def test_extend_keys(spark):
    existing = spark.createDataFrame([("b", 1), ("d", 2)], "id string, k long")
    cands = spark.createDataFrame([("a",), ("b",), ("c",), ("c",), ("e",)], "id string")
    got = {r["id"]: (r["k"], r["new"]) for r in extend_keys(existing, cands, "id", "k").collect()}
    assert got == {"b": (1, False), "d": (2, False), "a": (3, True), "c": (4, True), "e": (5, True)}


def test_range_lookup_matches_brute_force(spark):
    rnd = random.Random(3)
    ranges, start = [], 0
    while start < 2**21:
        width = rnd.choice([1, 10, 1000, 70000, 200000])
        if rnd.random() < 0.8:
            ranges.append((start, start + width - 1, f"r{start}"))
        start += width  # some gaps
    points = [rnd.randint(0, 2**21) for _ in range(500)] + [r[0] for r in ranges[:20]] + [r[1] for r in ranges[:20]]
    rdf = spark.createDataFrame(ranges, "lo long, hi long, name string")
    pdf = spark.createDataFrame([(i, p) for i, p in enumerate(points)] + [(10**6, None)], "pid long, v long")
    got = {r["pid"]: r["name"] for r in lookup_ranges(pdf, "v", rdf, "lo", "hi").collect()}
    for i, p in enumerate(points):
        hits = [n for lo, hi, n in ranges if lo <= p <= hi]
        assert got[i] == (hits[0] if hits else None)
    assert got[10**6] is None


def test_previous_in_order_splits_hot_key(spark):
    from clickmart.operators.sequence import previous_in_order

    rnd = random.Random(11)
    rows = [("hot", i, rnd.choice("ab")) for i in range(400)] + [(f"k{j}", i, rnd.choice("ab")) for j in range(30) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = {(r["k"], r["t"]): r["p"] for r in previous_in_order(df, "k", [F.col("t")], "v", "p", num_partitions=6).collect()}
    by_key = {}
    for k, t, v in sorted(rows):
        by_key.setdefault(k, []).append((t, v))
    for k, seq in by_key.items():
        prev = None
        for t, v in seq:
            assert got[(k, t)] == prev
            prev = v
    nxt = {(r["k"], r["t"]): r["n"] for r in previous_in_order(df, "k", [F.col("t").desc()], "v", "n", num_partitions=6).collect()}
    assert nxt[("hot", 398)] == dict(by_key["hot"])[399] and nxt[("hot", 399)] is None
