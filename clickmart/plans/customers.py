"""Shoppers recognised across accounts and email addresses, what they bought and what they left in their carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.calendar import epoch_to_timestamp
from clickmart.functions.text import normalize_email
from clickmart.operators.components import connected_components
from clickmart.operators.lookups import frequent_values, look_up
from clickmart.plans.products import references_with_time

CHECKOUT, ADD_TO_CART = "checkout_success", "add_to_cart_action"


def _identifiers(events: DataFrame) -> DataFrame:
    """Events with the customer ID (``customer``) and email address (``email``) they carry, each marked by its kind; NULL and empty ones are NULL."""
    email = normalize_email("email_address")
    return events.select("event_id", "collection", F.when(F.col("user_id_db") != "", F.concat(F.lit("customer "), F.col("user_id_db"))).alias("customer"),
                         F.when(email != "", F.concat(F.lit("email "), email)).alias("email"))


def recognise_persons(raw_event: DataFrame) -> DataFrame:
    """Person of every customer ID and email address: ``identifier`` (its kind and value) and ``person``.

    Identifiers belong to one person when an event carries both, or a chain of
    such events links them. A person is named by one of its identifiers.
    """
    found = _identifiers(raw_event).select("customer", "email").distinct()
    linked = connected_components(found.where(F.col("customer").isNotNull() & F.col("email").isNotNull()), "customer", "email")
    every = found.select(F.explode(F.array("customer", "email")).alias("identifier")).where(F.col("identifier").isNotNull()).distinct()
    return every.join(linked, F.col("identifier") == F.col("node"), "left").select("identifier", F.coalesce("component", "identifier").alias("person"))


def customer_lifetime_value(raw_event: DataFrame, fact: DataFrame, persons: DataFrame) -> DataFrame:
    """What each person bought, over all their accounts and email addresses; sales without any identifier form one row."""
    buyers = _identifiers(raw_event.where(F.col("collection") == CHECKOUT)).dropDuplicates(["event_id"]).select(
        "event_id", F.coalesce("customer", "email").alias("identifier"))
    lines = fact.select("event_id", "cart_product_index", "order_id", "order_date", "sales_amount_usd").join(buyers, "event_id", "left")
    sold = look_up(lines, persons, "identifier", "person", [], F.struct("event_id", "cart_product_index")).groupBy("person").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"), F.count_distinct("order_id").alias("orders"),
        F.sum("sales_amount_usd").alias("revenue_usd"), F.count(F.lit(1)).alias("lines"))
    is_customer = F.col("identifier").startswith("customer ")
    value = F.regexp_replace("identifier", "^(customer|email) ", "")
    known = persons.groupBy("person").agg(
        F.min(F.when(is_customer, value)).alias("customer_id"), F.min(F.when(~is_customer, value)).alias("email_address"),
        F.count_if(is_customer).alias("customer_ids"), F.count_if(~is_customer).alias("emails"))
    return sold.join(known, "person", "left").select(
        "customer_id", "email_address", F.coalesce("customer_ids", F.lit(0)).alias("customer_ids"), F.coalesce("emails", F.lit(0)).alias("emails"),
        "first_order_date", "last_order_date", "orders", "revenue_usd", "lines")


def abandoned_carts(raw_event: DataFrame) -> DataFrame:
    """Products each device put in the cart after its last checkout: open adds, the latest of them and an email address to write to.

    An add is open if its device has no checkout in the same second or later.
    The address is that of the device's latest event that has one.
    """
    events = raw_event.where(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull())
    email = normalize_email("email_address")
    per_device = events.groupBy("device_id").agg(F.struct(
        F.max(F.when(F.col("collection") == CHECKOUT, F.col("time_stamp"))).alias("last_checkout"),
        F.max_by(email, F.when(email != "", F.struct("time_stamp", "event_id"))).alias("email")).alias("state"))
    owners = events.where(F.col("collection") == ADD_TO_CART).select("event_id", "device_id").distinct()
    adds = references_with_time(events).where((F.col("source_event") == ADD_TO_CART) & (F.col("product_id") != "")).join(owners, "event_id")
    # One crawler may hold a large share of all events.
    known = look_up(adds, per_device, "device_id", "state", frequent_values(owners, {"device_id": F.array("device_id")})["device_id"], F.col("event_id"))
    still_open = known.where(F.col("state.last_checkout").isNull() | (F.col("time_stamp") > F.col("state.last_checkout")))
    return still_open.groupBy("device_id", "product_id").agg(
        F.count(F.lit(1)).alias("adds"), epoch_to_timestamp(F.max("time_stamp")).alias("last_added_at"), F.first("state.email").alias("email_address"))
