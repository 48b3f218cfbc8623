"""Sales reports over the star schema.

Revenue is the sum of ``sales_amount_usd``. Dimension attributes are joined
after aggregating the fact where the grouping key is the dimension key, so
the join touches one row per group instead of every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.calendar import month_start
from clickmart.plans.sales_days import sales_by


def _revenue():
    return F.sum("sales_amount_usd").alias("revenue_usd")


def _orders():
    return F.count_distinct("order_id").alias("orders")


def executive_kpis(fact: DataFrame) -> DataFrame:
    """US-dollar revenue, orders, buying customers, units and lines."""
    return fact.agg(
        _revenue(), _orders(),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("order_qty").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_by_day(days: DataFrame) -> DataFrame:
    """Daily US-dollar revenue, orders and units, from the rows of ``sales_days``."""
    return sales_by(days, "order_date").withColumnRenamed("_p0", "order_date")


def revenue_by_month(days: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly US-dollar revenue and orders; sales without a date form one NULL row."""
    period = ["year_number", "month_number", "quarter_number", "month_name"]
    dated = days.join(dates.select(F.col("full_date").alias("order_date"), *period), "order_date", "left")
    return sales_by(dated, *period).toDF(*period, "revenue_usd", "orders", "units").drop("units")


def revenue_by_quarter(days: DataFrame, dates: DataFrame) -> DataFrame:
    """Quarterly US-dollar revenue, orders and units; sales without a date form one NULL row."""
    period = ["year_number", "quarter_number"]
    dated = days.join(dates.select(F.col("full_date").alias("order_date"), *period), "order_date", "left")
    return sales_by(dated, *period).toDF(*period, "revenue_usd", "orders", "units")


def revenue_by_store(fact: DataFrame, stores: DataFrame) -> DataFrame:
    per_store = fact.groupBy("store_key").agg(_revenue(), _orders())
    return per_store.join(stores.select("store_key", "store_id", "store_name", "store_domain"), "store_key", "left").select(
        "store_key", "store_id", "store_name", "store_domain", "revenue_usd", "orders")


def _with_location(fact: DataFrame, locations: DataFrame, cols: list[str]) -> DataFrame:
    return fact.join(locations.select("location_key", *cols), "location_key", "left")


def revenue_by_country(fact: DataFrame, locations: DataFrame) -> DataFrame:
    return _with_location(fact, locations, ["country_name"]).groupBy("country_name").agg(
        _revenue(), _orders(), F.count(F.lit(1)).alias("lines"))


def revenue_by_region(fact: DataFrame, locations: DataFrame) -> DataFrame:
    return _with_location(fact, locations, ["country_name", "region_name"]).groupBy("country_name", "region_name").agg(
        _revenue(), _orders())


def customer_distribution_by_country(fact: DataFrame, locations: DataFrame) -> DataFrame:
    return _with_location(fact, locations, ["country_name"]).groupBy("country_name").agg(
        F.count_distinct("customer_key").alias("customers"))


#: Relative standard deviation asked of the HyperLogLog++ sketch; the
#: dashboard needs estimates within 5%, several standard deviations away.
APPROX_RSD = 0.01


def approx_distinct_customers_by_country(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct buying customers per country from a mergeable sketch (no exact distinct shuffle)."""
    return _with_location(fact, locations, ["country_name"]).groupBy("country_name").agg(
        F.approx_count_distinct("customer_key", APPROX_RSD).cast("double").alias("approx_customers"))


def _top(per_product: DataFrame, products: DataFrame, measure: str, k: int) -> DataFrame:
    named = per_product.join(products.select("product_key", "product_id", "product_name"), "product_key", "left")
    top = named.orderBy(F.col(measure).desc(), F.col("product_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col("product_id").asc())).cast("int")
    return top.select(rank.alias("rank"), "product_key", "product_id", "product_name", measure)


def top_products_by_revenue(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest US-dollar revenue, ties by product ID."""
    per = fact.where(F.col("sales_amount_usd").isNotNull()).groupBy("product_key").agg(_revenue())
    return _top(per, products, "revenue_usd", k)


def top_products_by_quantity(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units sold, ties by product ID."""
    per = fact.groupBy("product_key").agg(F.sum("order_qty").cast("bigint").alias("units"))
    return _top(per, products, "units", k)


def revenue_by_store_currency_month(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Local and US-dollar sales per store, currency and order month."""
    per = fact.groupBy("store_key", "currency_code", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("sales_amount_usd").alias("revenue_usd"),
        F.count_if(F.col("sales_amount_usd").isNull()).alias("unconverted_lines"),
    )
    with_id = per.join(stores.select("store_key", "store_id"), "store_key", "left")
    return with_id.groupBy("store_id", "currency_code", "order_month").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("sales_amount").alias("sales_amount"),
        F.sum("revenue_usd").alias("revenue_usd"), F.sum("unconverted_lines").cast("bigint").alias("unconverted_lines"))


def missing_rate_lines(fact: DataFrame) -> DataFrame:
    """Lines without a US-dollar rate, per currency and order month."""
    return fact.where(F.col("exchange_rate_to_usd").isNull()).groupBy(
        "currency_code", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("sales_amount"))


def product_view_to_purchase(references: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: detail views, cart adds, orders and units, and the view-to-order ratio.

    ``references`` are product references (event_id, source_event, product_id);
    ``lines`` are cart lines (event_id, cart_product_index, product_id, order_qty).
    Each source is aggregated on its own and the results are stacked and summed,
    so no outer join is needed.
    """
    views = references.where(F.col("source_event") == "view_product_detail").groupBy("product_id").agg(
        F.count_distinct("event_id").alias("views"))
    adds = references.where(F.col("source_event") == "add_to_cart_action").groupBy("product_id").agg(
        F.count_distinct("event_id").alias("cart_adds"))
    bought = (lines.select("event_id", "cart_product_index", "product_id", "order_qty").distinct()
              .groupBy("product_id").agg(F.count_distinct("event_id").alias("orders"),
                                         F.sum("order_qty").alias("units")))
    zero = F.lit(0).cast("bigint")
    stacked = (
        views.select("product_id", "views", zero.alias("cart_adds"), zero.alias("orders"), zero.alias("units"))
        .unionByName(adds.select("product_id", zero.alias("views"), "cart_adds", zero.alias("orders"), zero.alias("units")))
        .unionByName(bought.select("product_id", zero.alias("views"), zero.alias("cart_adds"), "orders",
                                   F.coalesce(F.col("units"), zero).alias("units")))
    )
    per = stacked.where(F.col("product_id").isNotNull() & (F.col("product_id") != "")).groupBy("product_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["views", "cart_adds", "orders", "units"]])
    per = per.where(F.greatest("views", "cart_adds", "orders", "units") > 0)
    return per.withColumn("view_to_order", F.when(F.col("views") > 0, F.col("orders") / F.col("views")))
