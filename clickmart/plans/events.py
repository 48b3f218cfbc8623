"""Event-table utilities: deduplication, load counts and option flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTAL = "__total__"


def dedup_events(raw_event: DataFrame) -> DataFrame:
    """One row per event_id with all columns and the number of loaded copies.

    Rows with the same event_id are identical copies, so any copy may stand
    for the event.
    """
    cols = [c for c in raw_event.columns if c != "event_id"]
    return raw_event.groupBy("event_id").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))


def write_dedup_events(raw_event: DataFrame, path: str) -> None:
    """Write the deduplicated event table (without the copy count)."""
    dedup_events(raw_event).drop("copies").write.mode("overwrite").parquet(path)


def event_type_counts(raw_event: DataFrame) -> DataFrame:
    """Rows and distinct events per event type, plus a ``__total__`` row, from one scan.

    A rollup computes the per-type groups and the grand total together; the
    grouping flag tells the total apart from the group of NULL event types.
    """
    counted = raw_event.rollup("collection").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.grouping("collection").alias("_is_total"),
    )
    label = F.when(F.col("_is_total") == 1, F.lit(TOTAL)).otherwise(F.col("collection"))
    return counted.select(label.alias("collection"), "row_count", "distinct_events")


def event_options(raw_event: DataFrame) -> DataFrame:
    """One row per top-level option of each event row (repeats stay)."""
    return raw_event.select("event_id", F.inline("option"))
