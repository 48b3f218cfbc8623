"""Point-in-range lookups as equi-joins.

A join on ``ip_from <= n <= ip_to`` alone plans as a nested loop. Each range
is expanded to the fixed-width buckets it spans (``value >> bucket_bits``), so
the lookup becomes an equi-join on the bucket plus a range filter that Spark
can hash- or sort-merge join at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16


def bucketize_ranges(ranges: DataFrame, lo: str, hi: str, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """One row per (range, bucket the range touches), as column ``_bucket``.

    Inverted ranges (lo > hi) touch no bucket.
    """
    first = F.shiftright(F.col(lo), bucket_bits)
    last = F.shiftright(F.col(hi), bucket_bits)
    return ranges.where(F.col(lo) <= F.col(hi)).withColumn("_bucket", F.explode(F.sequence(first, last)))


def lookup_ranges(points: DataFrame, value_col: str, ranges: DataFrame, lo: str, hi: str,
                  bucket_bits: int = DEFAULT_BUCKET_BITS, how: str = "left") -> DataFrame:
    """Join each point to the ranges holding its value (``lo <= value <= hi``).

    With non-overlapping ranges a point matches at most one range. Points with
    a NULL value match nothing; they are spread over buckets that no range has,
    so that they do not all meet in one task.
    """
    bucketed = bucketize_ranges(ranges, lo, hi, bucket_bits)
    nowhere = -1 - F.pmod(F.xxhash64(*points.columns), F.lit(1 << 20))
    keyed = points.withColumn("_bucket", F.coalesce(F.shiftright(F.col(value_col), bucket_bits), nowhere))
    cond = (keyed["_bucket"] == bucketed["_bucket"]) & keyed[value_col].between(bucketed[lo], bucketed[hi])
    return keyed.join(bucketed, cond, how).drop(keyed["_bucket"]).drop(bucketed["_bucket"])
