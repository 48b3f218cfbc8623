"""Jobs that keep their results: what they return is what a later job can read."""

from clickmart import jobs
from clickmart.operators import versions
from clickmart.session import warehouse_root


def test_refresh_agrees_with_its_own_fact(spark, data_root):
    root = f"{data_root}/sf0.001"
    lines = jobs.refresh_warehouse_from_source(spark, root).collect()
    docs = jobs.export_event_landing(spark, root)
    bought = docs.where("collection = 'checkout_success'").selectExpr("event_id", "posexplode(cart_products) AS (at, item)").where("item.product_id IS NOT NULL")
    assert sorted((r["event_id"], r["cart_product_index"]) for r in lines) == sorted((r["event_id"], r["at"]) for r in bought.collect())
    assert lines and all(r["product_name"] for r in lines)
    assert any(r["country_name"] for r in lines) and any(r["sales_amount_usd"] for r in lines)


def test_crawl_outputs_are_kept(spark, data_root):
    root, output = f"{data_root}/sf0.001", warehouse_root(spark)
    final = jobs.resolve_retry_outcomes(spark, root).collect()
    kept = versions.read_current(spark, f"{output}/crawl/raw_product")
    assert kept.count() == sum(r["status"] == "success" for r in final) > 0
    jobs.distinct_product_urls(spark, root)
    report = versions.read_current(spark, f"{output}/run_reports/product_urls").first()
    assert report["references_read"] >= report["products_kept"] > 0
