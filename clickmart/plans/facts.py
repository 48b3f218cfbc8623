"""The sales fact: one row per purchased cart item with its dimension keys.

Repeated checkout rows are collapsed before anything else. Lookups in
small dimensions are left equi-joins, which adaptive execution turns into
broadcast joins. Customers, devices, products and IPs are looked up so that
guests and very frequent values do not gather in one task (``operators.lookups``). The IP location lookup first reduces the IP table to
one row per IP, so no line can fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.calendar import date_key, month_start
from clickmart.functions.money import times_exact
from clickmart.functions.web import line_key
from clickmart.operators.lookups import frequent_values, look_up

FACT_COLUMNS = [
    "sales_order_detail_key", "customer_key", "product_key", "date_key", "location_key", "device_key",
    "store_key", "currency_key", "order_id", "event_id", "cart_product_index", "ip_address", "currency_code",
    "order_qty", "unit_price", "sales_amount", "exchange_rate_to_usd", "unit_price_usd", "sales_amount_usd",
    "order_date", "order_datetime_utc", "order_datetime_local", "order_time_local",
]

_LOC = ["country_code", "country_name", "region_name", "city_name"]


def purchase_lines(checkouts: DataFrame) -> DataFrame:
    """Distinct cart items with a product ID, carrying the checkout's attributes."""
    from clickmart.plans.staging import cart_lines

    carried = ("customer_id", "store_id", "device_id", "ip_address", "event_timestamp", "order_date",
               "order_datetime_local", "order_time_local")
    lines = cart_lines(checkouts, extra=carried).where(F.col("product_id").isNotNull()).drop("raw_price", "raw_currency")
    return lines.distinct()


def ip_location_keys(stg_locations: DataFrame, locations: DataFrame) -> DataFrame:
    """One location key per IP: its greatest location tuple matched to the dimension, NULL as empty."""
    per_ip = stg_locations.groupBy("ip_address").agg(F.max(F.struct(*_LOC)).alias("loc"))
    filled = per_ip.select("ip_address", *[F.coalesce(F.col(f"loc.{c}"), F.lit("")).alias(c) for c in _LOC])
    dims = locations.select("location_key", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in _LOC])
    return filled.join(dims, _LOC, "left").select("ip_address", "location_key")


def empty_location_key(locations: DataFrame):
    """Scalar column: key of the all-empty location tuple (failed lookups), else NULL."""
    empty = locations.where(F.greatest(*[F.coalesce(F.col(c), F.lit("")) != "" for c in _LOC]) == F.lit(False))
    return empty.select(F.max("location_key")).scalar()


def fact_sales_order_detail(checkouts: DataFrame, customers: DataFrame, products: DataFrame, devices: DataFrame,
                            stores: DataFrame, currencies: DataFrame, stg_locations: DataFrame,
                            locations: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the sales fact from staged checkouts, the dimensions and monthly rates.

    ``rates`` is the monthly seed (currency_code, rate_month, exchange_rate_to_usd).
    """
    lines = purchase_lines(checkouts)
    uneven = {name: F.array(name) for name in ("customer_id", "device_id", "ip_address")}
    frequent = frequent_values(checkouts, uneven | {"product_id": F.coalesce(F.col("cart_products.product_id"), F.array())})
    rate_lookup = rates.select(
        "currency_code", F.col("rate_month").alias("_rate_month"),
        F.col("exchange_rate_to_usd").cast("decimal(13,9)").alias("_rate"),
    )
    joined = (
        lines.withColumn("_rate_month", month_start("order_date"))
        .join(stores.select("store_id", "store_key"), "store_id", "left")
        .join(currencies.select("currency_code", "currency_key"), "currency_code", "left")
        .join(rate_lookup, ["currency_code", "_rate_month"], "left")
    )
    for keys, on, key in ((customers, "customer_id", "customer_key"), (products, "product_id", "product_key"), (devices, "device_id", "device_key"),
                          (ip_location_keys(stg_locations, locations).withColumnRenamed("location_key", "_ip_loc"), "ip_address", "_ip_loc")):
        joined = look_up(joined, keys, on, key, frequent[on], F.struct("event_id", "cart_product_index"))
    sales_amount = times_exact(F.col("unit_price"), F.col("order_qty"))
    return joined.select(
        line_key("event_id", "cart_product_index").alias("sales_order_detail_key"),
        "customer_key",
        "product_key",
        date_key("order_date").alias("date_key"),
        F.coalesce(F.col("_ip_loc"), empty_location_key(locations)).alias("location_key"),
        "device_key",
        "store_key",
        "currency_key",
        "order_id",
        "event_id",
        "cart_product_index",
        "ip_address",
        "currency_code",
        "order_qty",
        "unit_price",
        sales_amount.alias("sales_amount"),
        F.col("_rate").cast("decimal(38,9)").alias("exchange_rate_to_usd"),
        times_exact(F.col("unit_price"), F.col("_rate"), factor_scale=9).alias("unit_price_usd"),
        times_exact(sales_amount, F.col("_rate"), factor_scale=9).alias("sales_amount_usd"),
        "order_date",
        F.col("event_timestamp").alias("order_datetime_utc"),
        "order_datetime_local",
        "order_time_local",
    )
