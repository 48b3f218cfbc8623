"""Audits of cart lines before revenue is reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.money import is_listed_currency
from clickmart.plans.staging import cart_lines


def _distinct_lines(checkouts: DataFrame, cols: list[str]) -> DataFrame:
    return cart_lines(checkouts).select("event_id", "cart_product_index", *cols).distinct()


def currency_alias_audit(checkouts: DataFrame) -> DataFrame:
    """Every raw currency text with its code, cart-line count and whether the code is listed."""
    lines = _distinct_lines(checkouts, ["raw_currency", "currency_code"])
    return lines.groupBy(F.col("raw_currency"), "currency_code").agg(F.count(F.lit(1)).alias("lines")).select(
        "raw_currency", "currency_code", "lines", is_listed_currency("currency_code").alias("mapped"))


def price_parse_failures(checkouts: DataFrame) -> DataFrame:
    """Cart lines whose raw price is NULL, does not parse, or carries a minus sign."""
    lines = _distinct_lines(checkouts, ["raw_price", "unit_price"])
    problem = (F.when(F.col("raw_price").isNull(), F.lit("null_price"))
               .when(F.col("unit_price").isNull(), F.lit("unparsed"))
               .when(F.col("raw_price").contains("-"), F.lit("negative")))
    return lines.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "event_id", "cart_product_index", "raw_price", "unit_price", "problem")
