"""All figures and charts of the sales dashboard as one table, so that its pages always agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.plans import reports

#: Marts whose rows the dashboard shows, in the order ``dashboard`` takes them.
DASHBOARD_MARTS = ("fact_sales_order_detail", "sales_days", "dim_store", "dim_location", "dim_product")


def dashboard(fact: DataFrame, days: DataFrame, stores: DataFrame, locations: DataFrame, products: DataFrame) -> DataFrame:
    """One row per point of a chart: ``chart``, ``label``, ``sublabel`` and ``value``."""

    def points(chart: str, rows: DataFrame, value: str, label=None, sublabel=None) -> DataFrame:
        texts = [F.lit(None) if c is None else F.col(c) for c in (label, sublabel)]
        return rows.select(F.lit(chart).alias("chart"), texts[0].cast("string").alias("label"), texts[1].cast("string").alias("sublabel"),
                           F.col(value).cast("decimal(38,9)").alias("value"))

    headline = reports.executive_kpis(fact)
    charts = [points(chart, headline, value) for chart, value in (
        ("total_revenue", "revenue_usd"), ("total_orders", "orders"), ("total_customers", "customers"), ("total_products_sold", "units"))]
    return reduce(DataFrame.unionByName, charts + [
        points("revenue_trend", reports.revenue_by_day(days), "revenue_usd", "order_date"),
        points("revenue_by_store", reports.revenue_by_store(fact, stores), "revenue_usd", "store_id", "store_name"),
        points("revenue_by_country", reports.revenue_by_country(fact, locations), "revenue_usd", "country_name"),
        points("revenue_by_region", reports.revenue_by_region(fact, locations), "revenue_usd", "country_name", "region_name"),
        points("customer_distribution", reports.customer_distribution_by_country(fact, locations), "customers", "country_name"),
        points("top_products_by_revenue", reports.top_products_by_revenue(fact, products), "revenue_usd", "product_id", "product_name"),
        points("top_products_by_quantity", reports.top_products_by_quantity(fact, products), "units", "product_id", "product_name"),
    ])
