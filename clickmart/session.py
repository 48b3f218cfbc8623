"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every clickmart job assumes. UTC keeps event dates stable; AQE
#: re-plans joins from runtime sizes and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove a job's checkpoint files once the DataFrames that use them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "clickmart", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the clickmart defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Event times are UTC; timestamps are shown and bucketed in the session time zone.
SESSION_TIME_ZONE = "UTC"
#: JSON objects may repeat a key (the last value wins), as standard JSON parsers accept.
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def apply_job_settings(spark: SparkSession) -> None:
    """Session settings the jobs rely on: UTC session time and lenient duplicate JSON keys.

    Both are runtime SQL settings, so they can be applied to a session that
    was created elsewhere.
    """
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    if spark.conf.get(ALLOW_DUPLICATE_KEYS, "false") != "true":
        spark.conf.set(ALLOW_DUPLICATE_KEYS, "true")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir``, which on a cluster names a
    shared file system. It is applied to the SparkContext when the context has
    none yet. A session without any checkpoint folder is an error: jobs that
    materialise intermediate results must not fall back to local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running clickmart jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under the session's SQL warehouse where clickmart writes its tables."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/clickmart"
