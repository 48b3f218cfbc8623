"""Scheduled refresh of the whole warehouse: add newly arrived raw rows and carry them through to sales.

Each run adds its rows to the raw tables as a load of its own, extends the
dimensions without changing a key that was given before, and adds the lines of
checkouts later than all loaded ones to the sales fact. Raw tables, dimensions,
facts, the customer snapshot and the violations of the fact's rules become
current together; a run that stops earlier changes nothing. A run repeated under
its name replaces its own load.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.catalog import Catalog, TableEntry, replace_parts
from clickmart.operators.keys import dense_keys
from clickmart.plans import dimensions as dims
from clickmart.plans import facts, history, quality
from clickmart.plans.incremental import MONTH, changed_months, new_lines
from clickmart.plans.warehouse import RECORD_SOURCES, Star, with_audit
from clickmart.session import ensure_checkpoint_dir
from clickmart.sources.tables import RawTables

#: Key of each dimension whose keys stay as given, and the columns that tell its members apart.
MEMBERS = {
    "dim_customer": ("customer_key", ["customer_id"]),
    "dim_product": ("product_key", ["product_id"]),
    "dim_location": ("location_key", ["country_code", "country_name", "region_name", "city_name"]),
    "dim_device": ("device_key", ["device_id"]),
    "dim_store": ("store_key", ["store_id"]),
    "dim_currency": ("currency_key", ["currency_code"]),
}
_RAW = ("raw_event", "raw_ip_location", "raw_product")
_LOAD, _FACT = "load", "fact_sales_order_detail"


def keep_keys(previous: DataFrame, members: DataFrame, key: str, told_by: list[str]) -> DataFrame:
    """``members`` with the keys that ``previous`` gave them; new ones are numbered on from its greatest key, in the order of their own."""
    known = previous.select(F.col(key).alias("_kept"), *[F.col(c).alias(f"_{c}") for c in told_by])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in told_by])
    matched = members.join(known, same, "left").drop(*[f"_{c}" for c in told_by])
    greatest = previous.select(F.coalesce(F.max(key), F.lit(0))).scalar()
    added = dense_keys(matched.where(F.col("_kept").isNull()), [key], "_rank").withColumn(key, greatest + F.col("_rank"))
    return matched.where(F.col("_kept").isNotNull()).withColumn(key, F.col("_kept")).select(members.columns).unionByName(added.select(members.columns))


def refresh_warehouse(catalog: Catalog, arrived: RawTables, run: str, run_at: datetime) -> dict[str, int]:
    """One run over the raw rows that ``arrived``; returns the rows written per table and the violations of the fact's rules."""
    ensure_checkpoint_dir(catalog.spark)
    current, written = catalog.entries(), {}

    def keep(name: str, rows: DataFrame, partition_by: str | None = None, rules=None) -> DataFrame:
        written[name] = catalog.write(name, rows, partition_by, rules)
        return catalog.frame(name, written[name])

    raw = {}
    for name in _RAW:
        load = catalog.write(name, getattr(arrived, name).withColumn(_LOAD, F.lit(run)), _LOAD)
        written[name] = replace_parts(current.get(name), load, {f"{_LOAD}={run}"})
        raw[name] = catalog.frame(name, written[name]).drop(_LOAD)
    star = Star(RawTables(**raw, exchange_rate_monthly=arrived.exchange_rate_monthly))

    held = {"dim_date": keep("dim_date", with_audit(star.dim_date, run_at, RECORD_SOURCES["dim_date"]))}
    for name, (key, told_by) in MEMBERS.items():
        members = star.model(name)
        if name in current:
            members = keep_keys(catalog.frame(name, current[name]), members, key, told_by)
        held[name] = keep(name, with_audit(members, run_at, RECORD_SOURCES[name]))
    rates = dims.fact_exchange_rate(arrived.exchange_rate_monthly, held["dim_currency"])
    keep("fact_exchange_rate", with_audit(rates, run_at, RECORD_SOURCES["fact_exchange_rate"]))

    fact = _add_sales(catalog, current.get(_FACT), star, held, run_at)
    if fact:
        written[_FACT] = fact
    violations = keep("fact_violations", quality.fact_quality_tests(catalog.frame(_FACT, fact or current[_FACT])))
    written[history.CHANGES] = history.log_changes(catalog, star.stg_checkout_success, run_at)
    catalog.switch(written)
    return {name: entry.rows for name, entry in written.items()} | {"fact_violations": violations.count()}


def _add_sales(catalog: Catalog, current: TableEntry | None, star: Star, held: dict[str, DataFrame], run_at: datetime) -> TableEntry | None:
    """Entry of the sales fact with the lines of checkouts later than all it has; None if there are none."""
    built = facts.fact_sales_order_detail(
        star.stg_checkout_success, held["dim_customer"], held["dim_product"], held["dim_device"], held["dim_store"], held["dim_currency"],
        star.stg_ip_location, held["dim_location"], star.raw.exchange_rate_monthly)
    lines = with_audit(built, run_at, RECORD_SOURCES[_FACT]).withColumn(MONTH, F.date_format("order_date", "yyyy-MM"))
    existing = catalog.frame(_FACT, current) if current else catalog.spark.createDataFrame([], lines.schema)
    newer = new_lines(existing, lines).checkpoint(eager=True)
    if current and newer.isEmpty():
        return None
    content, months = changed_months(existing, newer)
    return replace_parts(current, catalog.write(_FACT, content.hint("rebalance", F.col(MONTH)), MONTH), {f"{MONTH}={month}" for month in months})
