"""Shopper behaviour: visits, campaign credit and products bought together.

A crawler or a shared device can hold a large share of all events, so events
are put in order through ``operators.sequence``, which splits such a device
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.calendar import epoch_to_timestamp
from clickmart.operators.sequence import latest_in_order, previous_in_order

#: A visit ends when a device is silent for longer than this.
VISIT_GAP_SECONDS = 1_800
CHECKOUT = "checkout_success"


def visitor_sessions(raw_event: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """One row per visit: its device, start, end, landing page and steps towards a purchase.

    Events without a device or time belong to no visit.
    """
    events = raw_event.where(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull()).select(
        "event_id", "device_id", "time_stamp", "current_url", "collection").dropDuplicates(["event_id"])
    order = [F.col("time_stamp"), F.col("event_id")]
    after = previous_in_order(events, "device_id", order, "time_stamp", "_before")
    opens = F.col("_before").isNull() | (F.col("time_stamp") - F.col("_before") > gap_seconds)
    visits = latest_in_order(after.withColumn("_opened", F.when(opens, F.col("time_stamp"))), "device_id", order, "_opened", "_start")

    def steps(collection: str, name: str):
        return F.count_if(F.col("collection") == collection).alias(name)

    return visits.groupBy("device_id", "_start").agg(
        F.max("time_stamp").alias("_end"), F.count(F.lit(1)).alias("events"),
        F.min_by("current_url", F.struct(*order)).alias("landing_url"),
        steps("view_product_detail", "product_views"), steps("add_to_cart_action", "cart_adds"), steps(CHECKOUT, "checkouts"),
    ).select("device_id", epoch_to_timestamp("_start").alias("session_start"), epoch_to_timestamp("_end").alias("session_end"),
             "events", "landing_url", "product_views", "cart_adds", "checkouts")


def checkout_campaigns(raw_event: DataFrame) -> DataFrame:
    """The campaign (``utm_source``, ``utm_medium``) each checkout is credited to, NULL without one.

    A checkout that names a campaign keeps it; any other takes the latest one
    that brought its device to the shop, up to the checkout's own second.
    """
    named = F.col("utm_source").isNotNull() & ~F.col("utm_source").isin("", "False")
    events = raw_event.select(
        "event_id", "device_id", "time_stamp", (F.col("collection") == CHECKOUT).alias("bought"),
        F.when(named, F.struct("utm_source", "utm_medium")).alias("named")).dropDuplicates(["event_id"])
    bought, placed = F.coalesce("bought", F.lit(False)), F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull()
    touches = events.where(placed & (F.col("named").isNotNull() | bought)).withColumn("asks", F.col("named").isNull())
    # Within a second, checkouts that ask for a campaign come after the events that name one.
    credited = latest_in_order(touches, "device_id", [F.col("time_stamp"), F.col("asks"), F.col("event_id")], "named", "campaign")
    alone = events.where(bought & ~placed).select("event_id", F.col("named").alias("campaign"))
    return credited.where(bought).select("event_id", "campaign").unionByName(alone).select("event_id", "campaign.*")


def revenue_by_campaign(fact: DataFrame, raw_event: DataFrame) -> DataFrame:
    """US-dollar revenue, orders and lines per marketing source and medium."""
    lines = fact.select("event_id", "order_id", "sales_amount_usd").join(checkout_campaigns(raw_event), "event_id", "left")
    return lines.groupBy("utm_source", "utm_medium").agg(
        F.sum("sales_amount_usd").cast("decimal(38,9)").alias("revenue_usd"), F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"))


def products_bought_together(raw_event: DataFrame) -> DataFrame:
    """Every pair of products that share a checkout, with ``lift``: how much more often than chance.

    Pairs are made inside each basket and counted before the shuffle, so a
    popular product never meets all its baskets in one task.
    """
    checkouts = raw_event.where(F.col("collection") == CHECKOUT).select(
        "event_id", F.col("cart_products.product_id").alias("ids")).dropDuplicates(["event_id"])
    baskets = checkouts.select(F.array_sort(F.array_distinct(F.filter("ids", lambda x: x.isNotNull() & (x != "")))).alias("ids")).where(
        F.size("ids") > 0)
    sold = baskets.select(F.explode("ids").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = (
        baskets.select("ids", F.posexplode("ids").alias("at", "product_a"))
        .select("product_a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together")))
    total = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (
        pairs.join(sold.select(F.col("product").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
        .join(sold.select(F.col("product").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
        .select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
                (F.col("baskets_together") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))
