"""Product references for crawling product names, and crawl outcomes.

The crawl itself (HTTP fetching) is outside Spark. These jobs produce the
URLs to fetch, turn stored fetch responses into outcomes (name, success or
failure with reason) and resolve retries, all as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.text import slug_name, utrim
from clickmart.functions.titles import page_title

# Product event types, in the priority order that decides which URL of a
# product is crawled (detail pages first).
PRODUCT_EVENT_TYPES = [
    "view_product_detail",
    "select_product_option",
    "select_product_option_quality",
    "add_to_cart_action",
    "product_detail_recommendation_visible",
    "product_detail_recommendation_noticed",
    "product_view_all_recommend_clicked",
]
#: The event type whose product is the viewed product and whose page is the referrer.
RECOMMEND_CLICK = "product_view_all_recommend_clicked"
#: HTTP statuses worth another attempt (besides requests that raised an error).
RETRYABLE_STATUSES = [403, 429, 500, 502, 503, 504]
SUCCESS_STATUSES = [200, 201]
MAX_ATTEMPTS = 3


def references_with_time(raw_event: DataFrame) -> DataFrame:
    """One (event_id, source_event, product_id, url, time_stamp) per distinct product event.

    Recommendation clicks use the viewed product and the referrer page; other
    types use product_id (viewing_product_id when that is NULL or empty) and
    the current page. Values are neither trimmed nor filtered.
    """
    events = raw_event.where(F.col("collection").isin(PRODUCT_EVENT_TYPES)).select(
        "event_id", "collection", "product_id", "viewing_product_id", "current_url", "referrer_url", "time_stamp").distinct()
    click = F.col("collection") == RECOMMEND_CLICK
    own_id = F.when(F.col("product_id").isNull() | (F.col("product_id") == ""), F.col("viewing_product_id")).otherwise(F.col("product_id"))
    return events.select(
        "event_id",
        F.col("collection").alias("source_event"),
        F.when(click, F.col("viewing_product_id")).otherwise(own_id).alias("product_id"),
        F.when(click, F.col("referrer_url")).otherwise(F.col("current_url")).alias("url"),
        "time_stamp",
    )


def product_references(raw_event: DataFrame) -> DataFrame:
    """One (event_id, source_event, product_id, url) per distinct product event."""
    return references_with_time(raw_event).drop("time_stamp")


def write_references_by_type(references: DataFrame, path: str) -> None:
    """One JSON-lines output per event type (``source_event=<type>/``), replacing earlier output.

    References carrying ``time_stamp`` keep it, so the merge step can order them.
    """
    references.write.mode("overwrite").partitionBy("source_event").json(path)


def export_references_by_type(references: DataFrame, path: str) -> DataFrame:
    """Write one JSON-lines output per product event type in the new folder ``path``; returns the lines in each.

    Every type gets its output, also one without events.
    """
    spark, line = references.sparkSession, "source_event string, product_id string, url string"
    references.select("source_event", "product_id", "url", F.col("source_event").alias("event_type")).write.option(
        "ignoreNullFields", "false").partitionBy("event_type").json(path)
    written = dict(spark.read.schema(line).json(path).groupBy("source_event").count().collect())
    for missing in set(PRODUCT_EVENT_TYPES) - set(written):
        spark.createDataFrame([], line).write.json(f"{path}/event_type={missing}")
    return spark.createDataFrame([(t, written.get(t, 0)) for t in PRODUCT_EVENT_TYPES], "source_event string, row_count long")


def read_reference_extracts(spark, path: str) -> DataFrame:
    """Read the per-type reference outputs back as one frame; types missing on disk are simply absent."""
    schema = "event_id string, product_id string, url string, time_stamp bigint, source_event string"
    return spark.read.schema(schema).json(path)


def _priority():
    expr = None
    for i, t in enumerate(PRODUCT_EVENT_TYPES, start=1):
        expr = F.when(F.col("source_event") == t, F.lit(i)) if expr is None else expr.when(F.col("source_event") == t, F.lit(i))
    return expr


def distinct_product_urls(references: DataFrame) -> DataFrame:
    """One URL per product: highest-priority type, then earliest time (NULL last), then smallest event_id.

    ``references`` needs event_id, source_event, product_id, url and time_stamp.
    """
    valid = references.where(
        F.col("product_id").isNotNull() & (F.col("product_id") != "") & F.col("url").isNotNull() & (F.col("url") != ""))
    order = F.struct(_priority(), F.col("time_stamp").isNull(), F.col("time_stamp"), F.col("event_id"))
    return valid.groupBy("product_id").agg(F.min_by("url", order).alias("url"))


def pending_products(product_urls: DataFrame, raw_product: DataFrame) -> DataFrame:
    """Products still to crawl: trimmed IDs with no crawl outcome of any status."""
    trimmed = product_urls.select(utrim("product_id").alias("product_id"), "url").where(F.col("product_id") != "")
    one_each = trimmed.groupBy("product_id").agg(F.min("url").alias("url"))
    done = raw_product.where(F.col("product_id").isNotNull()).select(utrim("product_id").alias("product_id"))
    return one_each.join(done, "product_id", "left_anti")


def page_titles(responses: DataFrame) -> DataFrame:
    """Title of every successful response that has a page body."""
    ok = responses.where(F.col("status_code").isin(SUCCESS_STATUSES) & F.col("html").isNotNull())
    return ok.select("product_id", "attempt", page_title("html").alias("title"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Outcome of every fetch attempt.

    200/201: named by the page title, else the slug of the final URL (the URL
    when no final URL); success with a name, else failed ``title_not_found``.
    Other statuses: failed ``status_<code>`` without a name. No status (the
    request raised): failed with the error text, no final URL, named by the
    slug of the URL. Adds ``retryable`` for errors and transient statuses.
    """
    status = F.col("status_code")
    ok = status.isin(SUCCESS_STATUSES)
    # Only successful pages reach the parser; other bodies become NULL and are skipped cheaply.
    title = page_title(F.when(ok, F.col("html")))
    staged = responses.select(
        utrim("product_id").alias("product_id"), "attempt", "url", "final_url", "status_code", "error",
        title.alias("_title"),
    )
    ok_name = F.coalesce(F.col("_title"), slug_name(F.coalesce(F.col("final_url"), F.col("url"))))
    name = F.when(status.isNull(), slug_name("url")).when(ok, ok_name)
    outcome = staged.withColumn("product_name", name)
    success = ok & F.col("product_name").isNotNull()
    reason = (F.when(status.isNull(), F.col("error"))
              .when(ok, F.when(~success, F.lit("title_not_found")))
              .otherwise(F.concat(F.lit("status_"), status.cast("string"))))
    return outcome.select(
        "product_id", "attempt",
        F.when(success, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        "product_name", "url",
        F.when(status.isNull(), F.lit(None).cast("string")).otherwise(F.col("final_url")).alias("final_url"),
        "status_code",
        reason.alias("reason"),
        (status.isNull() | status.isin(RETRYABLE_STATUSES)).alias("retryable"),
    )


OUTCOME_COLUMNS = ["product_id", "status", "product_name", "url", "final_url", "status_code", "reason"]


def first_pass_outcomes(responses: DataFrame) -> DataFrame:
    """Outcomes of the first attempt of every product."""
    return classify_responses(responses.where(F.col("attempt") == 1)).select(*OUTCOME_COLUMNS)


def write_outcomes(outcomes: DataFrame, path: str) -> None:
    """Append outcomes to ``path``, successes and failures in separate ``status=`` outputs."""
    outcomes.write.mode("append").partitionBy("status").json(path)


def retry_candidates(first_pass: DataFrame) -> DataFrame:
    """Every first-pass failure, flagged when its cause is worth retrying."""
    status = F.col("status_code")
    return first_pass.where(F.col("status") == "failed").select(
        "product_id", "url", "status_code", "reason",
        (status.isNull() | status.isin(RETRYABLE_STATUSES)).alias("retryable"))


def resolve_attempts(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Final outcome per product over attempts 1..max_attempts.

    The outcome is the first attempt that succeeds or fails without being
    retryable, else the last attempt. A final failure without a name is named
    by the slug of its URL. A repeated attempt number is decided by the
    smaller URL, then status code. Pages are classified where they are read, so
    only short outcomes are shuffled.
    """
    attempts = classify_responses(responses.where(F.col("attempt").between(1, max_attempts)))
    classified = attempts.groupBy("product_id", "attempt").agg(
        F.min_by(F.struct(*OUTCOME_COLUMNS[1:], "retryable"), F.struct("url", "status_code")).alias("r")).select("product_id", "attempt", "r.*")
    terminal = (F.col("status") == "success") | ~F.col("retryable")
    order = F.when(terminal, F.col("attempt")).otherwise(F.lit(2 * max_attempts + 1) - F.col("attempt"))
    chosen = classified.groupBy("product_id").agg(
        F.min_by(F.struct(*OUTCOME_COLUMNS[1:], "attempt"), order).alias("o"))
    o = chosen.select("product_id", "o.*")
    named = F.when((F.col("status") == "failed") & F.col("product_name").isNull(), slug_name("url")).otherwise(F.col("product_name"))
    return o.select("product_id", "status", named.alias("product_name"), "url", "final_url", "status_code", "reason",
                    F.col("attempt").cast("int").alias("attempts_used"))


def crawl_run_metrics(first_pass: DataFrame, final: DataFrame) -> DataFrame:
    """Products, successes and failures of the first pass and after retries."""
    def totals(df, name):
        return df.agg(
            F.count(F.lit(1)).alias("products"),
            F.count_if(F.col("status") == "success").alias("succeeded"),
            F.count_if(F.col("status") != "success").alias("failed"),
        ).select(F.lit(name).alias("pass"), "products", "succeeded", "failed")
    return totals(first_pass, "first").unionByName(totals(final, "final"))


def outcomes_as_raw_products(outcomes: DataFrame) -> DataFrame:
    """Crawl successes shaped as raw product rows (``method`` unknown)."""
    return outcomes.where(F.col("status") == "success").select(
        "product_id", "product_name", "url", "final_url", "status_code", "status",
        F.lit(None).cast("string").alias("method"), "reason")


def write_product_urls(references: DataFrame, path: str) -> dict:
    """Write the distinct product URLs as JSON lines, replacing earlier output.

    Returns references read and products kept, counted while writing through
    an observation rather than by extra passes.
    """
    from pyspark.sql import Observation

    seen = Observation("product_references")
    observed = references.observe(seen, F.count(F.lit(1)).alias("references_read"))
    urls = distinct_product_urls(observed)
    kept = Observation("product_urls")
    urls.observe(kept, F.count(F.lit(1)).alias("products_kept")).write.mode("overwrite").json(path)
    return {**seen.get, **kept.get}


def write_retry_input(candidates: DataFrame, path: str) -> None:
    """Write the retry candidates as the input of the retry pass, replacing earlier input."""
    candidates.write.mode("overwrite").json(path)


def write_final_outcomes(final: DataFrame, raw_product_path: str, failures_path: str) -> None:
    """Append final successes as raw product rows and keep final failures apart."""
    outcomes_as_raw_products(final).write.mode("append").parquet(raw_product_path)
    final.where(F.col("status") != "success").write.mode("append").parquet(failures_path)
