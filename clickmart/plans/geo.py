"""Visitor IPs: extraction, geolocation by IP ranges, and range-table validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.web import ipv4_to_long, is_ipv4
from clickmart.operators.ranges import DEFAULT_BUCKET_BITS, bucketize_ranges, lookup_ranges

LOCATION_FIELDS = ["country_code", "country_name", "region", "city"]


def distinct_ips(raw_event: DataFrame) -> DataFrame:
    """Distinct visitor IPs (not NULL, not empty), exact text, in no particular order."""
    return raw_event.select("ip").where(F.col("ip").isNotNull() & (F.col("ip") != "")).distinct()


def unique_ips(raw_event: DataFrame) -> DataFrame:
    """Distinct visitor IPs in binary string order (a global range-partitioned sort)."""
    return distinct_ips(raw_event).orderBy("ip")


def write_unique_ips(ips: DataFrame, path: str) -> None:
    ips.write.mode("overwrite").json(path)


def geolocate(ips: DataFrame, ip_ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Location of each IP from inclusive, non-overlapping IPv4 ranges, or an error row.

    Invalid texts (IPv6, padded, malformed) and addresses in gaps get NULL
    location fields and an error message.
    """
    points = ips.select("ip").withColumn("_n", ipv4_to_long("ip"))
    ranges = ip_ranges.select("ip_from", "ip_to", *LOCATION_FIELDS)
    found = lookup_ranges(points, "_n", ranges, "ip_from", "ip_to", bucket_bits)
    error = (F.when(~is_ipv4("ip"), F.lit("invalid IPv4 address"))
             .when(F.col("ip_from").isNull(), F.lit("address not in any range")))
    return found.select("ip", *LOCATION_FIELDS, error.alias("error"))


def write_geo_outputs(located: DataFrame, csv_path: str, json_path: str) -> dict:
    """Found locations as a five-column CSV with header; all rows, errors included, as JSON lines.

    The located rows are checkpointed first so both outputs and the counts come
    from one computation. Returns IPs read, found and failed.
    """
    from clickmart.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(located.sparkSession)
    fixed = located.checkpoint(eager=True)
    fixed.where(F.col("error").isNull()).select("ip", *LOCATION_FIELDS).write.mode("overwrite").option("header", True).csv(csv_path)
    fixed.write.mode("overwrite").json(json_path)
    counts = fixed.agg(F.count(F.lit(1)).alias("read"), F.count_if(F.col("error").isNull()).alias("found")).first()
    return {"read": counts["read"], "found": counts["found"], "failed": counts["read"] - counts["found"]}


def range_problems(ip_ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Inverted ranges, and ordered pairs (A, B) with A.ip_from <= B.ip_from <= A.ip_to.

    Each range start B.ip_from is looked up among the ranges covering its
    bucket, exactly like an address lookup, so only ranges that share a bucket
    are compared.
    """
    inverted = ip_ranges.where(F.col("ip_from") > F.col("ip_to")).select(
        "ip_from", F.lit(None).cast("bigint").alias("other_ip_from"), F.lit("inverted").alias("problem"))
    a = bucketize_ranges(ip_ranges.select(F.col("ip_from").alias("a_from"), F.col("ip_to").alias("a_to")), "a_from", "a_to", bucket_bits)
    b = ip_ranges.select(F.col("ip_from").alias("b_from"), F.col("ip_to").alias("b_to")).withColumn(
        "_bucket", F.shiftright(F.col("b_from"), bucket_bits))
    pairs = b.join(a, "_bucket").where(
        F.col("b_from").between(F.col("a_from"), F.col("a_to"))
        & ((F.col("a_from") != F.col("b_from")) | (F.col("a_to") != F.col("b_to")))
    )
    overlaps = pairs.select(F.col("a_from").alias("ip_from"), F.col("b_from").alias("other_ip_from"), F.lit("overlap").alias("problem"))
    return inverted.unionByName(overlaps)
