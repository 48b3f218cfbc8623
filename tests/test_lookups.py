from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from clickmart.operators.lookups import frequent_values, look_up
from clickmart.plans.sales_days import sales_by, sales_days
from clickmart.sources.documents import lenient_int


def test_lookups_of_null_and_frequent_values(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, None).when(F.col("id") % 4 == 1, "hot").otherwise(F.concat(F.lit("c"), F.col("id") % 50)).alias("c"))
    keys = spark.createDataFrame([("hot", 7)] + [(f"c{i}", 100 + i) for i in range(0, 50, 3)], "c string, k long")
    frequent = frequent_values(rows, {"c": F.array("c")}, share=0.2, least_rows=10)
    assert frequent == {"c": ["hot"]}
    want = {tuple(r) for r in rows.join(keys, "c", "left").select("id", "c", "k").collect()}
    assert {tuple(r) for r in look_up(rows, keys, "c", "k", ["hot"], F.col("id")).select("id", "c", "k").collect()} == want
    assert {tuple(r) for r in look_up(rows, keys, "c", "k", [], F.col("id")).select("id", "c", "k").collect()} == want


def test_rows_without_a_key_are_spread_over_tasks(spark):
    for name, value in (("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.enabled", "false")):
        spark.conf.set(name, value)
    try:
        rows = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, None).otherwise(F.when(F.col("id") % 4 == 1, "hot").otherwise(F.col("id").cast("string"))).alias("c"))
        keys = spark.range(8000).select(F.col("id").cast("string").alias("c"), F.col("id").alias("k")).unionByName(spark.createDataFrame([("hot", -1)], "c string, k long"))
        sizes = look_up(rows, keys, "c", "k", ["hot"], F.col("id")).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 4 and max(r["count"] for r in sizes) < 1.2 * 2000


def test_periods_from_daily_bitmaps_equal_direct_counts(spark):
    lines = [(date(2026, 3 + i % 3, 1 + i % 28) if i % 50 else None, f"o{i % 400}" if i % 7 else None, Decimal(i) if i % 5 else None, i % 4) for i in range(3000)]
    fact = spark.createDataFrame(lines, "order_date date, order_id string, sales_amount_usd decimal(38,9), order_qty long")
    days = sales_days(fact)
    for period in ("order_date", F.month("order_date"), F.quarter("order_date")):
        want = fact.groupBy(period if not isinstance(period, str) else F.col(period)).agg(F.sum("sales_amount_usd"), F.count_distinct("order_id"), F.sum("order_qty"))
        assert sorted(map(tuple, sales_by(days, period).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_amounts_are_decimal_numbers(spark):
    texts = {"5d": 0, "1f": 0, "0x10p0": 0, " 7.9 ": 7, "-2.5": -2, "1e2": 100, "": 0, "NaN": 0, "+3": 3, ".5": 0, "12 ": 12, "1,5": 0}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_int(F.col("t"), F.lit("STRING")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts
