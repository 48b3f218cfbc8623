"""Look up keys of very uneven columns without gathering their frequent values in one task.

A left join shuffles equal values to one task, all NULLs included. Here rows
whose value is NULL are spread instead, since they match nothing, and the few
values that hold a large share of the rows are looked up by a broadcast of their
key rows, whose number that share bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least share of all rows that makes a value frequent, so at most ``1 / FREQUENT_SHARE`` values are.
FREQUENT_SHARE = 0.001
#: Values with fewer rows than this never overload a task.
FREQUENT_ROWS = 100_000
_SPREAD = 1 << 16


def frequent_values(rows: DataFrame, columns: dict[str, Column], share: float = FREQUENT_SHARE, least_rows: int = FREQUENT_ROWS) -> dict[str, list[str]]:
    """Values of each column (text, or an array of texts) that hold at least ``share`` of the rows, all counted in one pass."""

    def named(name: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.struct(F.lit(name).alias("name"), value.alias("value")))

    pairs = [named(name, values) for name, values in columns.items()]
    counts = rows.select(F.inline(F.concat(*pairs))).where(F.col("value").isNotNull()).groupBy("name", "value").agg(F.count(F.lit(1)).alias("rows"))
    found: dict[str, list[str]] = {name: [] for name in columns}
    for row in counts.where(F.col("rows") >= max(least_rows, int(share * rows.count()))).collect():
        found[row["name"]].append(row["value"])
    return found


def look_up(rows: DataFrame, keys: DataFrame, on: str, key: str, frequent: list[str], spread_by: Column) -> DataFrame:
    """``rows`` with the ``key`` of their value of ``on``, NULL without one; ``keys`` has one row per value."""
    named = keys.select(F.col(on).alias("_value"), F.col(key).alias("_key"))
    rows = rows.withColumn("_frequent", F.lit(None).cast(keys.schema[key].dataType))
    if frequent:
        few = named.where(F.col("_value").isin(frequent)).withColumnRenamed("_key", "_found")
        rows = rows.drop("_frequent").join(F.broadcast(few), F.col(on) == F.col("_value"), "left").withColumnRenamed("_found", "_frequent").drop("_value")
    rare = F.when(F.col("_frequent").isNull(), F.col(on))
    # Rows that look nothing up here carry a number that no key row has. As one value, the pair keeps that number in the shuffle.
    placed = rows.withColumn("_rare", rare).withColumn("_place", F.when(F.col("_rare").isNull(), 1 + F.pmod(F.xxhash64(spread_by), F.lit(_SPREAD))).otherwise(0))
    found = placed.join(named, F.struct(F.col("_rare").alias("v"), F.col("_place").alias("n")) == F.struct(F.col("_value").alias("v"), F.lit(0).cast("bigint").alias("n")), "left")
    return found.withColumn(key, F.coalesce("_frequent", "_key")).drop("_frequent", "_rare", "_place", "_value", "_key")
