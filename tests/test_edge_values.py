from decimal import Decimal

from pyspark.sql import functions as F

from clickmart.functions import calendar, money, web
from clickmart.plans.dimensions import product_universe
from clickmart.plans.geo import range_problems


def test_large_amounts_and_odd_epochs_do_not_stop_a_job(spark):
    df = spark.createDataFrame([(Decimal(10) ** 19, 3, 1_770_000_000_000_000), (Decimal("2.5"), 12_345_678_901, 86_400)], "p decimal(38,9), q long, t long")
    rows = df.select(money.times_exact("p", "q").alias("a"), calendar.epoch_to_date("t").cast("string").alias("d"),
                     calendar.epoch_to_timestamp("t").isNull().alias("n")).collect()
    assert [tuple(r) for r in rows] == [(Decimal(3) * 10 ** 19, None, True), (Decimal("30864197252.5"), "1970-01-02", False)]


def test_trailing_line_breaks_are_not_part_of_an_address(spark):
    df = spark.createDataFrame([("10.1.2.3\n",), ("10.1.2.3",)], "ip string")
    assert [tuple(r) for r in df.select(web.is_ipv4("ip"), web.mask_ip("ip")).collect()] == [(False, "****"), (True, "10.1.*.*")]


def test_products_of_events_without_a_cart(spark):
    events = spark.createDataFrame([("1", None, None), (None, "2", [("3",)])], "product_id string, viewing_product_id string, cart_products array<struct<product_id:string>>")
    assert {r[0] for r in product_universe(events).collect()} == {"1", "2", "3"}


def test_ranges_with_the_same_start_overlap(spark):
    ranges = spark.createDataFrame([(10, 20), (10, 30), (40, 50)], "ip_from long, ip_to long")
    found = range_problems(ranges).where(F.col("problem") == "overlap").collect()
    assert [(r["ip_from"], r["other_ip_from"]) for r in found] == [(10, 10), (10, 10)]
