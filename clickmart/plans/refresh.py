"""The whole chain in one run: sources, landing files, raw tables, star schema, readable sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickmart.operators.versions import commit_version, new_version, publish, read_current
from clickmart.plans import facts, geo, products, quality
from clickmart.plans.warehouse import DIMENSIONS, Star
from clickmart.sources import documents, landing
from clickmart.sources.tables import RawTables


def refresh_from_source(docs: DataFrame, ip_ranges: DataFrame, responses: DataFrame, monthly_rates: DataFrame, target: str) -> DataFrame:
    """Sales lines with product, store and country names, rebuilt from the sources.

    Every step reads what the one before it wrote under ``target``: landing
    files, raw tables, dimensions, the sales fact and the violations of its
    quality rules. Raises ``BadLineBudgetExceeded`` if a raw table does not load.
    """
    spark = docs.sparkSession
    located = geo.geolocate(geo.distinct_ips(documents.normalized_events(docs)), ip_ranges)
    crawled = products.outcomes_as_raw_products(products.resolve_attempts(responses))
    files = new_version(spark, f"{target}/landing_zone")
    documents.export_landing_zone(docs, located, crawled, files, new_version(spark, f"{target}/rejected_documents"))
    commit_version(spark, files)

    raw = {}
    for prefix, table in landing.ROUTES.items():
        lines = landing.relative_path_lines(spark.read.text(f"{files}/{prefix}"), f"{files}/")
        raw[table], report = landing.load_raw_table(lines, table, f"{target}/raw/{table}")
        if not report.succeeded:
            raise landing.BadLineBudgetExceeded(f"{table}: {report.bad_lines} bad lines")

    def written(name: str, df: DataFrame) -> DataFrame:
        publish(df, f"{target}/{name}")
        return read_current(spark, f"{target}/{name}")

    star = Star(RawTables(**raw, exchange_rate_monthly=monthly_rates))
    dims = {name: written(name, star.model(name)) for name in DIMENSIONS}
    sales = written("fact_sales_order_detail", facts.fact_sales_order_detail(
        star.stg_checkout_success, dims["dim_customer"], dims["dim_product"], dims["dim_device"], dims["dim_store"],
        dims["dim_currency"], star.stg_ip_location, dims["dim_location"], monthly_rates))
    written("fact_violations", quality.fact_quality_tests(sales))
    named = (sales.join(dims["dim_product"].select("product_key", "product_name"), "product_key", "left")
             .join(dims["dim_store"].select("store_key", "store_name"), "store_key", "left")
             .join(dims["dim_location"].select("location_key", "country_name"), "location_key", "left"))
    return named.select("event_id", "cart_product_index", "order_id", "order_date", "currency_code", "order_qty", "sales_amount",
                        "sales_amount_usd", "product_name", "store_name", "country_name")
