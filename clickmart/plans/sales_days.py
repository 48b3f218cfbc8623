"""Sales per day with mergeable sets of orders, from which any longer period is reported exactly.

Orders are numbered 1..n by their first day, and the orders of a day are kept as
bitmaps over those numbers. An order that spans several days counts once in each
day, and once in a month or quarter that joins those days' bitmaps, as if the
sales lines themselves were counted again. Numbering by day keeps the orders of
one day in few bitmaps, so the table stays far smaller than the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.operators.keys import dense_keys


def sales_days(fact: DataFrame) -> DataFrame:
    """Revenue, units and orders (``order_bits``) per order date and block of order numbers."""
    first = fact.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("order_date").alias("first_date"))
    numbered = dense_keys(first, ["first_date", "order_id"], "order_number").select("order_id", "order_number")
    lines = fact.select("order_date", "order_id", "sales_amount_usd", "order_qty").join(numbered, "order_id", "left")
    return lines.groupBy("order_date", F.bitmap_bucket_number("order_number").alias("order_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("order_number")).alias("order_bits"),
        F.sum("sales_amount_usd").alias("revenue_usd"), F.sum("order_qty").cast("bigint").alias("units"))


def sales_by(days: DataFrame, *period: Column | str) -> DataFrame:
    """Revenue, distinct orders and units per period that ``period`` names, from the rows of ``sales_days``."""
    names = [f"_p{i}" for i in range(len(period))]
    placed = days.select(*[(F.col(p) if isinstance(p, str) else p).alias(n) for p, n in zip(period, names, strict=True)],
                         "order_block", "order_bits", "revenue_usd", "units")
    merged = placed.groupBy(*names, "order_block").agg(
        F.bitmap_or_agg("order_bits").alias("bits"), F.sum("revenue_usd").alias("revenue_usd"), F.sum("units").alias("units"))
    return merged.groupBy(*names).agg(
        F.sum("revenue_usd").alias("revenue_usd"),
        F.coalesce(F.sum(F.when(F.col("order_block").isNotNull(), F.bitmap_count("bits"))), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"))
