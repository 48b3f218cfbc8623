"""Dense surrogate keys 1..n in the order of natural keys.

``row_number()`` over an unpartitioned window moves every row into one task,
which does not scale to large dimensions. ``dense_keys`` numbers rows in
parallel instead:

1. range-partition and sort the rows by the natural key, and tag each row with
   ``monotonically_increasing_id()``, whose upper bits are the partition index
   and lower bits the position inside the partition;
2. materialise that result with a reliable checkpoint, so partition bounds and
   positions cannot change between the passes below;
3. count rows per partition (one small row per partition), turn the counts
   into running offsets, and broadcast them back; key = offset + position + 1.

Only the per-partition counts cross to a single task, and their number is the
partition count, not the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.session import ensure_checkpoint_dir

_POSITION_BITS = 33


def ranged_by(df: DataFrame, num_partitions: int | None, *cols) -> DataFrame:
    """Range-partition by ``cols``; the partition count is left to Spark unless given."""
    return df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)


def dense_keys(df: DataFrame, order_cols: list, key_name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..n by ``order_cols`` ascending.

    The natural key given by ``order_cols`` should be unique; ties get
    distinct keys in an unspecified order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    # Without an explicit count, adaptive execution may merge neighbouring ranges, which keeps them in order.
    tagged = (
        ranged_by(df, num_partitions, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    position = F.col("_row_tag") - F.shiftleft(part, _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return keyed.withColumn(key_name, (F.col("_offset") + position + 1).cast("bigint")).drop("_row_tag", "_part", "_offset")


def small_keys(df: DataFrame, order_cols: list, key_name: str) -> DataFrame:
    """``row_number`` keys for tables of bounded size (stores, currencies, rates)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    return df.withColumn(key_name, F.row_number().over(Window.orderBy(*cols)).cast("bigint"))


def extend_keys(existing: DataFrame, candidates: DataFrame, id_col: str, key_name: str) -> DataFrame:
    """Keep existing keys and number new IDs after the current maximum.

    ``existing`` holds ``(id_col, key_name)``; ``candidates`` holds ``id_col``.
    New IDs are numbered in binary string order starting at max(key) + 1.
    Returns every ID with its key and a ``new`` flag.
    """
    max_key: Column = existing.select(F.coalesce(F.max(key_name), F.lit(0)).cast("bigint")).scalar()
    fresh = candidates.select(id_col).distinct().join(existing.select(id_col), id_col, "left_anti")
    numbered = dense_keys(fresh, [id_col], "_new_rank")
    added = numbered.select(id_col, (F.col("_new_rank") + max_key).alias(key_name), F.lit(True).alias("new"))
    kept = existing.select(id_col, key_name, F.lit(False).alias("new"))
    return kept.unionByName(added)
