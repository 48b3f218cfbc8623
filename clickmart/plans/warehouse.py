"""The star schema over one set of raw tables, and the full rebuild that writes it.

``Star`` computes each model once per instance: dimensions whose keys are
numbered with ``dense_keys`` are materialised by that step, so the fact and the
checks that read a dimension see the same keys.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.plans import dimensions as dims
from clickmart.plans import facts, staging
from clickmart.sources.tables import RawTables

DIMENSIONS = ["dim_customer", "dim_product", "dim_date", "dim_location", "dim_device", "dim_store", "dim_currency"]
FACTS = ["fact_exchange_rate", "fact_sales_order_detail"]
STAGING = ["stg_checkout_success", "stg_cart_product", "stg_ip_location", "stg_product", "stg_exchange_rate"]
#: Source recorded on each mart's rows.
RECORD_SOURCES = {
    "dim_customer": "raw_event", "dim_product": "raw_event", "dim_date": "raw_event",
    "dim_location": "raw_ip_location", "dim_device": "raw_event", "dim_store": "raw_event",
    "dim_currency": "stg_cart_product", "fact_exchange_rate": "exchange_rate_monthly",
    "fact_sales_order_detail": "checkout_success", "sales_days": "fact_sales_order_detail", "customer_snapshot_scd2": "checkout_success",
}


class Star:
    """Lazily built models of one warehouse over ``raw``."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def stg_checkout_success(self) -> DataFrame:
        return staging.stg_checkout_success(self.raw.raw_event)

    @cached_property
    def stg_cart_product(self) -> DataFrame:
        return staging.stg_cart_product(self.stg_checkout_success)

    @cached_property
    def stg_ip_location(self) -> DataFrame:
        return staging.stg_ip_location(self.raw.raw_ip_location)

    @cached_property
    def stg_product(self) -> DataFrame:
        return staging.stg_product(self.raw.raw_product)

    @cached_property
    def stg_exchange_rate(self) -> DataFrame:
        return staging.stg_exchange_rate(self.raw.exchange_rate)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.raw.raw_event)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.raw.raw_event, self.stg_product)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.raw.raw_event, self.raw.exchange_rate_monthly)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dims.dim_location(self.stg_ip_location)

    @cached_property
    def dim_device(self) -> DataFrame:
        return dims.dim_device(self.raw.raw_event)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dims.dim_store(self.raw.raw_event)

    @cached_property
    def dim_currency(self) -> DataFrame:
        return dims.dim_currency(self.stg_cart_product, self.raw.exchange_rate_monthly)

    @cached_property
    def fact_exchange_rate(self) -> DataFrame:
        return dims.fact_exchange_rate(self.raw.exchange_rate_monthly, self.dim_currency)

    @cached_property
    def fact_sales_order_detail(self) -> DataFrame:
        return facts.fact_sales_order_detail(
            self.stg_checkout_success, self.dim_customer, self.dim_product, self.dim_device, self.dim_store,
            self.dim_currency, self.stg_ip_location, self.dim_location, self.raw.exchange_rate_monthly,
        )

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)


#: Stamps on the rows of every mart.
AUDIT_COLUMNS = ("loaded_at", "record_source")


def with_audit(df: DataFrame, loaded_at: datetime, source: str) -> DataFrame:
    """Stamp mart rows with their load time and source."""
    return df.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")).withColumn("record_source", F.lit(source))


def build_warehouse(spark: SparkSession, raw: RawTables, warehouse_dir: str, loaded_at: datetime | None = None,
                    database: str = "clickmart", state: str = "") -> DataFrame:
    """Rebuild the star schema under ``warehouse_dir`` in dependency order.

    Staging models become temporary views. The marts are written, dimensions
    before the facts that read them, and become current together (see
    ``plans.marts``); ``database`` gets a view of each. The customer snapshot is
    kept between builds and advanced by one snapshot run (see
    ``plans.history``). Returns one row per model with its row count.
    """
    from clickmart.plans.history import read_history, run_snapshot
    from clickmart.plans.marts import Marts

    loaded_at = loaded_at or datetime.now(timezone.utc).replace(tzinfo=None)
    root = warehouse_dir.rstrip("/")
    marts = Marts(raw, f"{root}/marts", state, loaded_at)
    counts = []
    for name in STAGING:
        marts.star.model(name).createOrReplaceTempView(name)
        counts.append((name, spark.table(name).count()))
    counts += [(name, entry.rows) for name, entry in marts.build(*DIMENSIONS, *FACTS).items()]
    marts.catalog.create_views(database)
    snapshot_path = f"{root}/customer_snapshot_scd2"
    run_snapshot(spark, snapshot_path, marts.star.stg_checkout_success, loaded_at)
    snapshot = read_history(spark, snapshot_path)
    snapshot.createOrReplaceTempView("customer_snapshot_scd2")
    counts.append(("customer_snapshot_scd2", snapshot.count()))
    return spark.createDataFrame(counts, "model string, row_count bigint")
