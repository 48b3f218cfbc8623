"""Data-quality checks on the warehouse models.

A check finds violating rows; an empty result (or zero failures) passes.
Not-null, range and accepted-value checks of one model share a single
aggregate pass; uniqueness is a grouped count and relationships are anti
joins, so every check runs in parallel over whole tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    test: str  # not_null, unique, relationships, between, in_set, compound_unique
    parent: str | None = None
    parent_column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    values: tuple | None = None
    columns: tuple | None = None


def _nn(model, *cols):
    return [Check(model, c, "not_null") for c in cols]


def _uq(model, *cols):
    return [Check(model, c, "unique") for c in cols]


def _rel(model, column, parent, parent_column):
    return [Check(model, column, "relationships", parent=parent, parent_column=parent_column)]


# The declared checks of the warehouse models: 32 not null, 14 unique,
# 9 relationships, 5 ranges, 1 accepted set and 1 compound unique key.
DECLARED_CHECKS: list[Check] = (
    _uq("dim_customer", "customer_key") + _nn("dim_customer", "customer_key", "customer_id", "valid_from", "valid_to", "is_current")
    + [Check("dim_customer", "is_current", "in_set", values=(True, False))]
    + _uq("dim_product", "product_key", "product_id") + _nn("dim_product", "product_key", "product_id")
    + _uq("dim_date", "date_key", "full_date") + _nn("dim_date", "date_key", "full_date")
    + [Check("dim_date", "month_number", "between", min_value=1, max_value=12),
       Check("dim_date", "quarter_number", "between", min_value=1, max_value=4)]
    + _uq("dim_location", "location_key") + _nn("dim_location", "location_key")
    + _uq("dim_device", "device_key", "device_id") + _nn("dim_device", "device_key", "device_id")
    + _uq("dim_store", "store_key", "store_id") + _nn("dim_store", "store_key", "store_id")
    + _uq("dim_currency", "currency_key", "currency_code") + _nn("dim_currency", "currency_key", "currency_code")
    + [Check("fact_exchange_rate", "currency_key, date_key", "compound_unique", columns=("currency_key", "date_key"))]
    + _uq("fact_exchange_rate", "exchange_rate_key")
    + _nn("fact_exchange_rate", "exchange_rate_key", "currency_key", "date_key", "exchange_rate_to_usd")
    + _rel("fact_exchange_rate", "currency_key", "dim_currency", "currency_key")
    + _rel("fact_exchange_rate", "date_key", "dim_date", "date_key")
    + [Check("fact_exchange_rate", "exchange_rate_to_usd", "between", min_value=0)]
    + _uq("fact_sales_order_detail", "sales_order_detail_key")
    + _nn("fact_sales_order_detail", "sales_order_detail_key", "customer_key", "product_key", "date_key", "location_key",
          "device_key", "store_key", "currency_key", "order_id", "event_id", "order_qty", "sales_amount_usd")
    + _rel("fact_sales_order_detail", "customer_key", "dim_customer", "customer_key")
    + _rel("fact_sales_order_detail", "product_key", "dim_product", "product_key")
    + _rel("fact_sales_order_detail", "date_key", "dim_date", "date_key")
    + _rel("fact_sales_order_detail", "location_key", "dim_location", "location_key")
    + _rel("fact_sales_order_detail", "device_key", "dim_device", "device_key")
    + _rel("fact_sales_order_detail", "store_key", "dim_store", "store_key")
    + _rel("fact_sales_order_detail", "currency_key", "dim_currency", "currency_key")
    + [Check("fact_sales_order_detail", "order_qty", "between", min_value=0),
       Check("fact_sales_order_detail", "sales_amount_usd", "between", min_value=0)]
)


def _outside(c: Column, lo, hi) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return c.isNotNull() & cond


_ROW_TESTS = ("not_null", "between", "in_set")


def _breaks(chk: Check) -> Column:
    """Whether a row breaks a not-null, range or set check."""
    c = F.col(chk.column)
    if chk.test == "not_null":
        return c.isNull()
    return _outside(c, chk.min_value, chk.max_value) if chk.test == "between" else c.isNotNull() & ~c.isin(*chk.values)


def row_rules(model: str) -> dict[str, Column]:
    """The declared checks of a model that look at one row at a time: ``test column`` and the condition that breaks it."""
    return {f"{chk.test} {chk.column}": _breaks(chk) for chk in DECLARED_CHECKS if chk.model == model and chk.test in _ROW_TESTS}


def duplicate_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-NULL values (or tuples) of ``cols`` held by more than one row, with their row count."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values with no parent row, with the number of child rows holding them."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return (
        child.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        .join(keys, column, "left_anti")
    )


def _stack(df: DataFrame, labels_and_cols: list[tuple[str, str]]) -> DataFrame:
    """One row (label, value as text) per listed column of each row, NULL values dropped."""
    pairs = F.array(*[F.struct(F.lit(label).alias("label"), F.col(c).cast("string").alias("value"))
                      for label, c in labels_and_cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def _unique_failures(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Duplicated values per unique check: one stacked aggregation per model, not one per column."""
    parts = []
    by_model: dict[str, list[Check]] = {}
    for chk in checks:
        by_model.setdefault(chk.model, []).append(chk)
    for model, group in by_model.items():
        stacked = _stack(models[model], [(f"{model}|{chk.column}", chk.column) for chk in group])
        dups = stacked.groupBy("label", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(dups.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("failures")))
    return reduce(DataFrame.unionByName, parts)


def _relationship_failures(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Orphan values per relationship check, all relationships in one anti join."""
    by_child: dict[str, list[Check]] = {}
    for chk in checks:
        by_child.setdefault(chk.model, []).append(chk)
    children = reduce(DataFrame.unionByName, [
        _stack(models[child], [(f"{chk.model}|{chk.column}", chk.column) for chk in group]).distinct()
        for child, group in by_child.items()
    ])
    parents = reduce(DataFrame.unionByName, [
        models[chk.parent].select(F.lit(f"{chk.model}|{chk.column}").alias("label"),
                                  F.col(chk.parent_column).cast("string").alias("value"))
        for chk in checks
    ]).where(F.col("value").isNotNull())
    orphans = children.join(parents, ["label", "value"], "left_anti")
    return orphans.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def run_checks(models: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS,
               counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Run declared checks; one row per check with its failure count.

    Columns: model, column_name, test_name, failures, passed. For uniqueness
    checks ``failures`` counts duplicated values; for relationships, orphan
    values; otherwise violating rows. Row checks take the counts in ``counted``
    (by model, then ``test column``), made while the models were written;
    without those they share one aggregate per model. Uniqueness checks take one
    stacked aggregation per model, and all relationships one anti join.
    """
    spark = next(iter(models.values())).sparkSession
    results: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for chk in checks:
        if chk.test in _ROW_TESTS:
            by_model.setdefault(chk.model, []).append(chk)
    for model, group in by_model.items():
        if counted is None:
            agg = models[model].agg(*[F.count_if(_breaks(chk)).alias(f"c{i}") for i, chk in enumerate(group)])
            results.append(agg.select(F.inline(F.array(*[
                F.struct(F.lit(chk.model).alias("model"), F.lit(chk.column).alias("column_name"),
                         F.lit(chk.test).alias("test_name"), F.col(f"c{i}").cast("bigint").alias("failures"))
                for i, chk in enumerate(group)]))))
    if counted is not None:
        results.append(spark.createDataFrame(
            [(chk.model, chk.column, chk.test, counted[chk.model][f"{chk.test} {chk.column}"]) for group in by_model.values() for chk in group],
            "model string, column_name string, test_name string, failures bigint"))
    keyed = [chk for chk in checks if chk.test in ("unique", "relationships")]
    counted = reduce(DataFrame.unionByName, [
        _unique_failures(models, [c for c in keyed if c.test == "unique"]),
        _relationship_failures(models, [c for c in keyed if c.test == "relationships"]),
    ])
    listing = spark.createDataFrame([(f"{c.model}|{c.column}", c.test, c.model, c.column) for c in keyed],
                                    "label string, test_name string, model string, column_name string")
    per_check = listing.join(counted.withColumnRenamed("failures", "f"), "label", "left").select(
        "model", "column_name", "test_name", F.coalesce(F.col("f"), F.lit(0)).cast("bigint").alias("failures"))
    results.append(per_check)
    for chk in checks:
        if chk.test == "compound_unique":
            failures = duplicate_values(models[chk.model], list(chk.columns)).agg(
                F.count(F.lit(1)).cast("bigint").alias("failures"))
            results.append(failures.select(F.lit(chk.model).alias("model"), F.lit(chk.column).alias("column_name"),
                                           F.lit(chk.test).alias("test_name"), "failures"))
    out = reduce(DataFrame.unionByName, results)
    return out.withColumn("passed", F.col("failures") == 0)


# --- checks with their own output shapes ---------------------------------------

KEY_CHECKS = [
    ("dim_customer", ["customer_key"]),
    ("dim_product", ["product_key"]),
    ("dim_date", ["date_key"]),
    ("dim_location", ["location_key"]),
    ("dim_device", ["device_key"]),
    ("dim_store", ["store_key"]),
    ("dim_currency", ["currency_key"]),
    ("fact_exchange_rate", ["exchange_rate_key"]),
    ("fact_sales_order_detail", ["sales_order_detail_key"]),
    ("fact_exchange_rate", ["currency_key", "date_key"]),
]


def key_integrity_checks(models: dict[str, DataFrame]) -> DataFrame:
    """Per model key: NULL rows and duplicated values; passes when both are 0."""
    parts = []
    for model, cols in KEY_CHECKS:
        df = models[model]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        dups = duplicate_values(df, cols).agg(F.count(F.lit(1)).cast("bigint")).scalar()
        parts.append(df.agg(F.count_if(any_null).cast("bigint").alias("null_rows")).select(
            F.lit(model).alias("model"), F.lit(", ".join(cols)).alias("key_columns"), "null_rows",
            dups.alias("duplicate_values")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", (F.col("null_rows") == 0) & (F.col("duplicate_values") == 0))


FACT_NULL_RULES = [
    ("null_customer_key", "customer_key"),
    ("null_date_key", "date_key"),
    ("null_location_key", "location_key"),
    ("null_device_key", "device_key"),
    ("null_store_key", "store_key"),
    ("null_currency_key", "currency_key"),
]


def fact_quality_tests(fact: DataFrame) -> DataFrame:
    """The nine singular rules on the sales fact; one row per violation."""
    key = "sales_order_detail_key"
    rules = [F.when(F.col(c).isNull(), F.lit(name)) for name, c in FACT_NULL_RULES] + [
        F.when(F.col("sales_amount") < 0, F.lit("negative_sales_amount")),
        F.when(F.col("sales_amount_usd") < 0, F.lit("negative_sales_amount_usd")),
    ]
    per_row = fact.select(F.col(key), F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("test_name"))
    row_rules = per_row.select("test_name", F.col(key).cast("string").alias("failed_value"), F.lit(1).cast("bigint").alias("total_rows"))
    dups = duplicate_values(fact, [key]).select(
        F.lit("duplicate_sales_order_detail_key").alias("test_name"),
        F.col(key).cast("string").alias("failed_value"), F.col("rows").cast("bigint").alias("total_rows"))
    return dups.unionByName(row_rules)


RANGE_CHECKS = [
    ("dim_date", "month_number", 1, 12),
    ("dim_date", "quarter_number", 1, 4),
    ("fact_exchange_rate", "exchange_rate_to_usd", 0, None),
    ("fact_sales_order_detail", "order_qty", 0, None),
    ("fact_sales_order_detail", "sales_amount_usd", 0, None),
]


def range_checks(models: dict[str, DataFrame], counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Rows whose non-NULL value lies outside the declared inclusive bounds; ``counted`` as in ``run_checks``."""
    if counted is not None:
        rows = [(m, c, counted[m][f"between {c}"]) for m, c, _, _ in RANGE_CHECKS]
        out = next(iter(models.values())).sparkSession.createDataFrame(rows, "model string, column_name string, failures bigint")
    else:
        out = reduce(DataFrame.unionByName, [
            models[m].agg(F.count_if(_outside(F.col(c), lo, hi)).cast("bigint").alias("failures"))
            .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), "failures")
            for m, c, lo, hi in RANGE_CHECKS
        ])
    return out.withColumn("passed", F.col("failures") == 0)


ORPHAN_CHECKS = [
    ("fact_sales_order_detail", "customer_key", "dim_customer"),
    ("fact_sales_order_detail", "product_key", "dim_product"),
    ("fact_sales_order_detail", "location_key", "dim_location"),
    ("fact_sales_order_detail", "device_key", "dim_device"),
    ("fact_sales_order_detail", "store_key", "dim_store"),
    ("fact_sales_order_detail", "currency_key", "dim_currency"),
    ("fact_exchange_rate", "currency_key", "dim_currency"),
    ("fact_exchange_rate", "date_key", "dim_date"),
]


def orphan_fact_keys(models: dict[str, DataFrame]) -> DataFrame:
    """Fact foreign-key values that point to no dimension row."""
    parts = [
        orphan_values(models[child], col, models[parent], col).select(
            F.lit(f"{child}.{col}").alias("relation"), F.col(col).cast("bigint").alias("key_value"),
            F.col("rows").cast("bigint").alias("rows"))
        for child, col, parent in ORPHAN_CHECKS
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_products(raw_product: DataFrame) -> DataFrame:
    """Product IDs held by two or more crawl rows, with success rows and distinct names."""
    return (
        raw_product.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("status") == "success").alias("success_rows"),
            F.count_distinct("product_name").alias("distinct_names"),
        )
        .where(F.col("row_count") > 1)
    )


def ip_match_coverage(raw_event: DataFrame, raw_ip_location: DataFrame) -> DataFrame:
    """Event rows with an IP, split into those matching a location row and not.

    Counts follow the left join, where an IP with k location rows counts k
    times. Both sides are first reduced to one row per IP, so a hot IP never
    lands its rows in a single join task.
    """
    events = raw_event.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("ev"))
    locs = raw_ip_location.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("loc"))
    joined = events.join(locs, "ip", "left")
    return joined.agg(
        F.coalesce(F.sum(F.col("ev") * F.coalesce(F.col("loc"), F.lit(1))), F.lit(0)).cast("bigint").alias("total_event_rows_with_ip"),
        F.coalesce(F.sum(F.when(F.col("loc").isNull(), F.col("ev"))), F.lit(0)).cast("bigint").alias("unmatched_ip_rows"),
        F.coalesce(F.sum(F.col("ev") * F.col("loc")), F.lit(0)).cast("bigint").alias("matched_ip_rows"),
    )
