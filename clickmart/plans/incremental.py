"""Incremental sales loads and stable dimension keys across runs.

A scheduled run adds the checkouts whose event time is strictly later than
the latest order time already loaded, and upserts their lines by line key:
existing lines with the same key are replaced, others are kept. The sales
table is partitioned by order month. A run writes the months its new lines fall
in to folders of their own and then switches the table's record, which names the
folder of every month, in one step; a run that stops before that changes
nothing for readers. A rerun with no new input writes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.money import times_exact
from clickmart.functions.web import line_key
from clickmart.operators import versions
from clickmart.operators.catalog import Catalog, replace_parts
from clickmart.operators.keys import dense_keys, extend_keys
from clickmart.plans.facts import purchase_lines
from clickmart.plans.staging import stg_checkout_success
from clickmart.session import ensure_checkpoint_dir

#: Watermark of an empty sales table.
EMPTY_WATERMARK = datetime(1900, 1, 1)
SALES_LINE_COLUMNS = ["sales_order_detail_key", "event_id", "cart_product_index", "order_id", "order_qty", "unit_price",
                      "sales_amount", "currency_code", "order_datetime_utc", "order_date"]
SALES_LINE_SCHEMA = ("sales_order_detail_key bigint, event_id string, cart_product_index bigint, order_id string, "
                     "order_qty bigint, unit_price decimal(38,9), sales_amount decimal(38,9), currency_code string, "
                     "order_datetime_utc timestamp, order_date date, order_month string")
MONTH = "order_month"
LINE_KEY = ["event_id", "cart_product_index"]
SALES_TABLE = "sales_lines"


def sales_lines(raw_event: DataFrame) -> DataFrame:
    """Sales lines (one per checkout cart item with a product) of the events, without dimension keys."""
    lines = purchase_lines(stg_checkout_success(raw_event))
    return lines.select(
        line_key("event_id", "cart_product_index").alias("sales_order_detail_key"),
        "event_id", "cart_product_index", "order_id", "order_qty", "unit_price",
        times_exact(F.col("unit_price"), F.col("order_qty")).alias("sales_amount"),
        "currency_code", F.col("event_timestamp").alias("order_datetime_utc"), "order_date",
        F.date_format("order_date", "yyyy-MM").alias(MONTH),
    )


def watermark(existing: DataFrame, lookback_seconds: int = 0):
    """Scalar column: the latest loaded order time (1900-01-01 when none), less an optional look-back."""
    latest = F.coalesce(F.max("order_datetime_utc"), F.lit(EMPTY_WATERMARK).cast("timestamp"))
    if lookback_seconds:
        latest = latest - F.make_interval(secs=F.lit(lookback_seconds))
    return existing.select(latest).scalar()


def read_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The sales table, or an empty frame when it does not exist yet."""
    current = Catalog(spark, table_path).read(SALES_TABLE)
    return spark.createDataFrame([], SALES_LINE_SCHEMA) if current is None else current


def new_lines(existing: DataFrame, candidate_lines: DataFrame, lookback_seconds: int = 0) -> DataFrame:
    """Candidate lines of checkouts strictly later than the latest loaded one, once per line key.

    Late arrivals at or before it are never added. A look-back re-reads that
    many seconds before the cut-off as well; this is safe because lines are
    upserted by their key.
    """
    return candidate_lines.where(F.col("order_datetime_utc") > watermark(existing, lookback_seconds)).dropDuplicates(LINE_KEY)


def changed_months(existing: DataFrame, newer: DataFrame) -> tuple[DataFrame, set[str]]:
    """New content of the order months that ``newer`` lines fall in or leave, and the names of those months."""
    # A line sent again with another time leaves the month that holds its old version.
    left = existing.join(newer.select(*LINE_KEY), LINE_KEY, "left_semi").select(MONTH)
    # A few months at most, whatever the number of lines.
    months = {row[MONTH] for row in newer.select(MONTH).unionByName(left).distinct().collect()}
    kept = existing.where(F.col(MONTH).isin(*months)).join(newer.select(*LINE_KEY), LINE_KEY, "left_anti")
    return kept.unionByName(newer), months


def run_incremental_sales(spark: SparkSession, table_path: str, raw_event: DataFrame, lookback_seconds: int = 0) -> int:
    """One scheduled run: upsert the new sales of ``raw_event``; returns the lines written."""
    ensure_checkpoint_dir(spark)
    catalog = Catalog(spark, table_path)
    existing = read_sales(spark, table_path)
    newer = new_lines(existing, sales_lines(raw_event), lookback_seconds).checkpoint(eager=True)
    if newer.isEmpty():
        return 0
    content, months = changed_months(existing, newer)
    written = catalog.write(SALES_TABLE, content.hint("rebalance", F.col(MONTH)), MONTH)
    catalog.switch({SALES_TABLE: replace_parts(catalog.entries().get(SALES_TABLE), written, {f"{MONTH}={month}" for month in months})})
    return written.rows


def late_checkouts(new_events: DataFrame, known_event_ids: DataFrame, loaded: DataFrame) -> DataFrame:
    """Checkouts first seen now whose event time is at or before the watermark, so never loaded.

    Only checkouts with at least one cart item that has a product ID are
    listed; a NULL event time is neither loaded nor listed.
    """
    w = watermark(loaded)
    checkouts = stg_checkout_success(new_events).where(
        F.exists("cart_products", lambda item: item["product_id"].isNotNull()) & F.col("event_timestamp").isNotNull())
    fresh = checkouts.select("event_id", "order_id", "event_timestamp").dropDuplicates(["event_id"]).join(
        known_event_ids, "event_id", "left_anti")
    late = fresh.where(F.col("event_timestamp") <= w)
    return late.select(
        "event_id", "order_id", "event_timestamp", w.alias("watermark"),
        (F.unix_timestamp(w) - F.unix_timestamp("event_timestamp")).cast("bigint").alias("lag_seconds"),
    )


def customer_ids(raw_event: DataFrame) -> DataFrame:
    return raw_event.where(F.col("user_id_db").isNotNull()).select(F.col("user_id_db").alias("customer_id")).distinct()


def number_customers(raw_event: DataFrame) -> DataFrame:
    """First run of the customer keys: 1..n in binary string order."""
    return dense_keys(customer_ids(raw_event), ["customer_id"], "customer_key")


def extend_customer_keys(existing_keys: DataFrame, raw_event: DataFrame) -> DataFrame:
    """Later run: existing customers keep their keys, new ones are numbered after the maximum."""
    return extend_keys(existing_keys.select("customer_id", "customer_key"), customer_ids(raw_event), "customer_id", "customer_key")


def run_customer_keys(spark: SparkSession, table_path: str, raw_event: DataFrame) -> int:
    """Extend the stored customer keys with the customers of ``raw_event`` and publish a new version."""
    existing = versions.read_current(spark, table_path, "customer_id string, customer_key bigint, new boolean")
    return versions.publish(extend_customer_keys(existing, raw_event).select("customer_id", "customer_key", "new"), table_path)
