"""Role-based masking of personal data in checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.web import mask_email, mask_ip

ADMIN = "admin"


def checkout_contacts(checkouts: DataFrame, role: str) -> DataFrame:
    """Event, customer, email and IP of each checkout as ``role`` may see them.

    Admins see the values; every other role sees ``ja****@example.com``-style
    emails and ``a.b.*.*`` IPs.
    """
    if role == ADMIN:
        return checkouts.select("event_id", "customer_id", "email_address", "ip_address")
    return checkouts.select(
        "event_id", "customer_id",
        mask_email("email_address").alias("email_address"),
        mask_ip("ip_address").alias("ip_address"),
    )


def create_masked_view(checkouts: DataFrame, admins: DataFrame, view_name: str = "checkout_contacts") -> None:
    """Register one view of checkout contacts for everybody, which decides by its reader at every query.

    Users named in ``admins.user_name`` when the query runs see the values, all
    others see them masked.
    """
    reads_all = admins.where(F.col("user_name") == F.current_user()).select(F.count(F.lit(1)) > 0).scalar()
    checkouts.select(
        "event_id", "customer_id",
        F.when(reads_all, F.col("email_address")).otherwise(mask_email("email_address")).alias("email_address"),
        F.when(reads_all, F.col("ip_address")).otherwise(mask_ip("ip_address")).alias("ip_address"),
    ).createOrReplaceTempView(view_name)
