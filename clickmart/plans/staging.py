"""Staging views: renames, casts and flattening over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.calendar import epoch_to_date, epoch_to_timestamp, parse_local_datetime, time_of_day
from clickmart.functions.money import normalize_currency, parse_decimal_text, parse_price

CHECKOUT = "checkout_success"


def stg_checkout_success(raw_event: DataFrame) -> DataFrame:
    """Completed checkouts, one row per loaded checkout event (repeats stay)."""
    local = parse_local_datetime("local_time")
    return raw_event.where(F.col("collection") == CHECKOUT).select(
        "event_id",
        "order_id",
        F.col("user_id_db").alias("customer_id"),
        "store_id",
        "device_id",
        F.col("ip").alias("ip_address"),
        "time_stamp",
        epoch_to_timestamp("time_stamp").alias("event_timestamp"),
        epoch_to_date("time_stamp").alias("order_date"),
        local.alias("order_datetime_local"),
        time_of_day(local).alias("order_time_local"),
        "current_url",
        "referrer_url",
        "email_address",
        "user_agent",
        "resolution",
        "cart_products",
    )


def cart_lines(checkouts: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per cart item of each checkout, with raw and parsed price and currency.

    ``cart_product_index`` is the 0-based position; an empty cart gives no row.
    ``extra`` names checkout columns to carry along.
    """
    # Zipping the needed fields (instead of exploding whole items) lets the scan skip the nested option lists.
    fields = ["product_id", "amount", "price", "currency"]
    items = F.arrays_zip(*[F.col(f"cart_products.{f}").alias(f) for f in fields])
    exploded = checkouts.select(
        "event_id", "order_id", *extra,
        F.posexplode(items).alias("cart_product_index", "item"),
    )
    return exploded.select(
        "event_id",
        "order_id",
        *extra,
        F.col("cart_product_index").cast("bigint").alias("cart_product_index"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.amount").alias("order_qty"),
        parse_price("item.price").alias("unit_price"),
        normalize_currency("item.currency").alias("currency_code"),
        F.col("item.price").alias("raw_price"),
        F.col("item.currency").alias("raw_currency"),
    )


STG_CART_PRODUCT_COLUMNS = ["event_id", "order_id", "cart_product_index", "product_id", "order_qty", "unit_price", "currency_code"]


def stg_cart_product(checkouts: DataFrame) -> DataFrame:
    """Cart items of checkouts: position, quantity, parsed price and currency code."""
    return cart_lines(checkouts).select(*STG_CART_PRODUCT_COLUMNS)


def stg_ip_location(raw_ip_location: DataFrame) -> DataFrame:
    """Loaded IP locations with warehouse names; rows without an IP dropped."""
    return raw_ip_location.where(F.col("ip").isNotNull()).select(
        F.col("ip").alias("ip_address"),
        "country_code",
        "country_name",
        F.col("region").alias("region_name"),
        F.col("city").alias("city_name"),
    )


def stg_product(raw_product: DataFrame) -> DataFrame:
    """Crawled products with warehouse names; rows without a product ID dropped."""
    return raw_product.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", F.col("url").alias("product_url"), "final_url"
    )


def stg_exchange_rate(exchange_rate: DataFrame) -> DataFrame:
    """Flat rate seed with its text rates safely read as decimals."""
    return exchange_rate.select("currency_code", parse_decimal_text("exchange_rate_to_usd").alias("exchange_rate_to_usd"))
