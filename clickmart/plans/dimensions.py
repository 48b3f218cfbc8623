"""Dimension models.

Per-member attributes are computed with aggregates (``max_by``, ``min``,
``max``) that Spark combines map-side, so a member holding a large share of
the events does not overload one task. Keys are numbered 1..n in binary
string order of the natural key with ``dense_keys``, which stays parallel for
large dimensions; only the monthly rate seed, a fixed reference table, uses a
plain ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.calendar import calendar_columns, epoch_to_date, epoch_to_timestamp
from clickmart.functions.money import currency_name, currency_symbol
from clickmart.functions.text import normalize_email
from clickmart.functions.web import DEFAULT_BRAND, STORE_RULES, store_label, url_domain
from clickmart.operators.keys import dense_keys, small_keys

#: End of validity of a current row.
OPEN_END = "3000-01-01 00:00:00"


def _recency():
    """Order of 'latest': greatest time_stamp (NULL oldest), then greatest event_id."""
    return F.struct(F.col("time_stamp"), F.col("event_id"))


def latest_value(value, when_present=None):
    """Aggregate: the value of the latest row, optionally among rows where ``when_present``."""
    order = _recency() if when_present is None else F.when(when_present, _recency())
    return F.max_by(value, order)


def customer_attributes(raw_event: DataFrame) -> DataFrame:
    return (
        raw_event.where(F.col("user_id_db").isNotNull())
        .groupBy(F.col("user_id_db").alias("customer_id"))
        .agg(
            latest_value(F.col("email_address"), F.col("email_address").isNotNull()).alias("raw_email"),
            F.min("time_stamp").alias("first_ts"),
        )
    )


def dim_customer(raw_event: DataFrame) -> DataFrame:
    """One always-current row per user ID seen in events (the empty ID included)."""
    attrs = customer_attributes(raw_event)
    keyed = dense_keys(attrs, ["customer_id"], "customer_key")
    return keyed.select(
        "customer_key",
        "customer_id",
        normalize_email("raw_email").alias("email_address"),
        epoch_to_timestamp("first_ts").alias("valid_from"),
        F.lit(OPEN_END).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_device(raw_event: DataFrame) -> DataFrame:
    """One row per device with its latest user agent and resolution, even when NULL."""
    attrs = (
        raw_event.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            latest_value(F.struct("user_agent", "resolution")).alias("latest"),
            F.min("time_stamp").alias("first_ts"),
            F.max("time_stamp").alias("last_ts"),
        )
    )
    keyed = dense_keys(attrs, ["device_id"], "device_key")
    return keyed.select(
        "device_key",
        "device_id",
        F.col("latest.user_agent").alias("user_agent"),
        F.col("latest.resolution").alias("screen_resolution"),
        epoch_to_timestamp("first_ts").alias("first_seen_at"),
        epoch_to_timestamp("last_ts").alias("last_seen_at"),
    )


def dim_store(raw_event: DataFrame, brand: str = DEFAULT_BRAND, rules=STORE_RULES) -> DataFrame:
    """One row per store with its latest domain, a label from the domain and its activity span."""
    domain = url_domain("current_url")
    attrs = (
        raw_event.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            latest_value(domain, domain.isNotNull()).alias("store_domain"),
            F.min("time_stamp").alias("first_ts"),
            F.max("time_stamp").alias("last_ts"),
        )
    )
    keyed = dense_keys(attrs, ["store_id"], "store_key")
    return keyed.select(
        "store_key",
        "store_id",
        store_label(F.col("store_domain"), F.col("store_id"), brand, rules).alias("store_name"),
        "store_domain",
        epoch_to_timestamp("first_ts").alias("first_seen_at"),
        epoch_to_timestamp("last_ts").alias("last_seen_at"),
    )


def product_universe(raw_event: DataFrame) -> DataFrame:
    """Every product ID the events mention: product, viewed product and cart items."""
    ids = F.concat(F.array("product_id", "viewing_product_id"), F.coalesce(F.col("cart_products.product_id"), F.array()))
    return (
        raw_event.select(F.explode(ids).alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .distinct()
    )


def product_attributes(stg_products: DataFrame) -> DataFrame:
    """Per crawled product ID, the greatest (name, url, final url) tuple, NULL lowest."""
    return stg_products.groupBy("product_id").agg(
        F.max(F.struct("product_name", "product_url", "final_url")).alias("attrs")
    )


def dim_product(raw_event: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Every product seen in events, named from crawled pages when available."""
    joined = product_universe(raw_event).join(product_attributes(stg_products), "product_id", "left")
    keyed = dense_keys(joined, ["product_id"], "product_key")
    return keyed.select(
        "product_key",
        "product_id",
        F.coalesce(F.col("attrs.product_name"), F.concat(F.lit("Unknown Product "), F.col("product_id"))).alias("product_name"),
        F.col("attrs.product_url").alias("product_url"),
        F.col("attrs.final_url").alias("final_url"),
    )


def dim_date(raw_event: DataFrame, rates: DataFrame) -> DataFrame:
    """Observed UTC event dates plus rate months, with calendar attributes."""
    event_dates = raw_event.where(F.col("time_stamp").isNotNull()).select(epoch_to_date("time_stamp").alias("full_date"))
    rate_dates = rates.select(F.col("rate_month").alias("full_date"))
    dates = event_dates.unionByName(rate_dates).distinct()
    return dates.select(*calendar_columns("full_date"))


_LOCATION_PARTS = ["country_code", "country_name", "region_name", "city_name"]


def dim_location(stg_locations: DataFrame) -> DataFrame:
    """Distinct location tuples, NULL and empty parts merged; empty parts sort first."""
    filled = stg_locations.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in _LOCATION_PARTS]).distinct()
    keyed = dense_keys(filled, _LOCATION_PARTS, "location_key")
    return keyed.select("location_key", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in _LOCATION_PARTS])


def dim_currency(cart_items: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per currency code found in carts or rates, with name and symbol."""
    codes = cart_items.select("currency_code").unionByName(rates.select("currency_code")).distinct()
    keyed = dense_keys(codes, ["currency_code"], "currency_key")
    return keyed.select(
        "currency_key",
        "currency_code",
        currency_name("currency_code").alias("currency_name"),
        currency_symbol("currency_code").alias("currency_symbol"),
    )


def fact_exchange_rate(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """One row per monthly rate, keyed by currency and month-start date."""
    from clickmart.functions.calendar import date_key

    keyed = small_keys(rates, ["currency_code", "rate_month"], "exchange_rate_key")
    return keyed.join(currencies.select("currency_code", "currency_key"), "currency_code", "left").select(
        "exchange_rate_key",
        "currency_key",
        date_key("rate_month").alias("date_key"),
        "currency_code",
        "rate_month",
        F.col("exchange_rate_to_usd").cast("decimal(38,9)").alias("exchange_rate_to_usd"),
    )
