"""Previous or latest value within a key, in a given order, without one task per key.

``lag`` over ``Window.partitionBy(key)`` sends all rows of a key to one task;
a key that holds a large share of the rows (the empty user ID, a crawler)
would then be sorted and scanned by a single task. ``previous_in_order``
splits hot keys instead:

1. range-partition and sort by (key, order) so a hot key spreads over several
   partitions, tag each row with its partition and position, and checkpoint so
   the split cannot move;
2. take ``lag`` inside each (partition, key) piece;
3. summarise each piece by its last value (one row per piece) and carry it to
   the first row of the next piece of the same key with a window over the
   pieces, whose number per key is at most the partition count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators.keys import ranged_by
from clickmart.session import ensure_checkpoint_dir

_POSITION_BITS = 33


def previous_in_order(df: DataFrame, key: str, order: list[Column], value: str, out: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row with the same ``key`` in ``order`` (NULL for the first).

    ``order`` is a list of sort expressions (use ``.desc()`` for the next value
    instead of the previous one); it should order the rows of a key totally.
    """
    ranged = _in_pieces(df, key, order, num_partitions)
    in_piece = Window.partitionBy("_piece", key).orderBy("_pos")
    local = ranged.withColumn("_prev", F.lag(value).over(in_piece)).withColumn("_rank", F.row_number().over(in_piece))
    joined = _carry(ranged, local, key, F.max_by(value, "_pos"), lambda last, pieces: F.lag(last).over(pieces))
    result = F.when(F.col("_rank") == 1, F.col("_carried")).otherwise(F.col("_prev"))
    return joined.withColumn(out, result).drop("_pos", "_piece", "_prev", "_rank", "_carried")


def latest_in_order(df: DataFrame, key: str, order: list[Column], value: str, out: str,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the latest ``value`` that is not NULL up to and including each row of ``key`` in ``order``."""
    ranged = _in_pieces(df, key, order, num_partitions)
    so_far = Window.partitionBy("_piece", key).orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_prev", F.last(value, ignorenulls=True).over(so_far))
    newest = F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_pos")))
    joined = _carry(ranged, local, key, newest, lambda last, pieces: F.last(last, ignorenulls=True).over(
        pieces.rowsBetween(Window.unboundedPreceding, -1)))
    return joined.withColumn(out, F.coalesce("_prev", "_carried")).drop("_pos", "_piece", "_prev", "_carried")


def _in_pieces(df: DataFrame, key: str, order: list[Column], num_partitions: int | None) -> DataFrame:
    """Rows sorted by key and order over all partitions, with their position and partition, held in a checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    # Without an explicit count, adaptive execution may merge neighbouring ranges, which keeps them in order.
    return (
        ranged_by(df, num_partitions, F.col(key), *order)
        .sortWithinPartitions(F.col(key), *order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_piece", F.shiftright(F.col("_pos"), _POSITION_BITS))
        .checkpoint(eager=True)
    )


def _carry(ranged: DataFrame, local: DataFrame, key: str, summary: Column, carried: Callable) -> DataFrame:
    """Add ``_carried`` to ``local``: what the earlier pieces of the key hand on, from one summary per piece."""
    pieces = ranged.groupBy("_piece", key).agg(summary.alias("_last"))
    handed_on = carried("_last", Window.partitionBy(key).orderBy("_piece"))
    return local.join(pieces.withColumn("_carried", handed_on).select("_piece", key, "_carried"), ["_piece", key], "left")
