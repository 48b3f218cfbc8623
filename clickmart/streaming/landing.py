"""Stream landing files into raw tables, purchase lines and live daily counts.

The source is Spark's file stream over the landing folder: each new file is
read whole in one micro-batch, and the stream's checkpoint records which files
are done, so a restart neither loses nor repeats a file. Every micro-batch is
handled in ``foreachBatch`` and written under ``batch=<id>``; a batch replayed
after a failure overwrites its own output, which makes the sinks exactly-once.

Routing and parsing follow ``clickmart.sources.landing``; the bad-line budget
applies per file: a file within budget appends its good lines, a file over
budget appends nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.sources import landing
from clickmart.sources.landing import BAD_LINE_BUDGET, ROUTES

FILE_STATUS_SCHEMA = "file_path string, target_table string, good_lines bigint, bad_lines bigint, status string"


def landing_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines ``(file_path, line)`` of files arriving under ``landing_root``."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(landing_root)
    return landing.relative_path_lines(lines, landing_root.rstrip("/") + "/")


def landing_table_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """Streaming lines ``(file_path, line)`` of a Parquet table of landing files.

    Unlike a folder of files, such a table may hold files of any name: Spark
    never lists files whose names start with ``_`` or ``.``.
    """
    return spark.readStream.schema("file_path string, line string").parquet(table_path)


def _lines_of(spark: SparkSession, landing_source: str | DataFrame) -> DataFrame:
    return landing_stream(spark, landing_source) if isinstance(landing_source, str) else landing_source


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or an empty frame when nothing has been written to ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def classify_files(lines: DataFrame, budget: int = BAD_LINE_BUDGET):
    """Per-file parse results of a batch of lines.

    Returns (statuses, parsed): one status row per file, and per raw table the
    parsed lines of the files routed to it (``row`` typed, ``bad_reason``).
    """
    routed = lines.withColumn("target_table", landing.route_table(F.col("file_path")))
    parsed = {table: landing.parse_lines(routed.where(F.col("target_table") == table), table) for table in ROUTES.values()}
    per_file = None
    for table, part in parsed.items():
        counts = part.groupBy("file_path").agg(
            F.count_if(F.col("bad_reason").isNull()).alias("good_lines"),
            F.count_if(F.col("bad_reason").isNotNull()).alias("bad_lines"))
        per_file = counts if per_file is None else per_file.unionByName(counts)
    all_files = lines.select("file_path").distinct().withColumn("_route", landing.route_table(F.col("file_path")))
    statuses = all_files.join(per_file, "file_path", "left").select(
        "file_path",
        F.col("_route").alias("target_table"),
        F.coalesce("good_lines", F.lit(0)).cast("bigint").alias("good_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        F.when(F.col("_route").isNull(), F.lit("skipped"))
        .when(F.coalesce("bad_lines", F.lit(0)) > budget, F.lit("rejected"))
        .otherwise(F.lit("appended")).alias("status"),
    )
    return statuses, parsed


def accepted_rows(statuses: DataFrame, parsed: dict, table: str) -> DataFrame:
    """Good rows of the files of ``table`` that are within their budget, from the results of ``classify_files``."""
    ok_files = statuses.where((F.col("status") == "appended") & (F.col("target_table") == table)).select("file_path")
    good = parsed[table].where(F.col("bad_reason").isNull()).join(ok_files, "file_path", "left_semi")
    return good.select("row.*")


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/batch={batch_id}")


#: Partition day of rows without a date, so they still land in a partition.
NO_DAY = "0001-01-01"


def _day(col: str):
    return F.coalesce(F.col(col), F.lit(NO_DAY).cast("date"))


def start_raw_ingest(spark: SparkSession, landing_source: str | DataFrame, output_root: str, checkpoint_path: str,
                     budget: int = BAD_LINE_BUDGET, available_now: bool = True) -> StreamingQuery:
    """Append the good rows of each accepted landing file to its raw table.

    Writes ``<output_root>/<table>/batch=<id>`` per raw table and the file
    statuses to ``<output_root>/_files/batch=<id>``.
    """
    out = output_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        statuses, parsed = classify_files(batch, budget)
        statuses = statuses.persist()
        for table in ROUTES.values():
            _write_batch(accepted_rows(statuses, parsed, table), f"{out}/{table}", batch_id)
        _write_batch(statuses, f"{out}/_files", batch_id)
        statuses.unpersist()
        batch.unpersist()

    writer = _lines_of(spark, landing_source).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Union of every batch written under ``path`` (``batch`` column dropped)."""
    return read_if_written(spark, path, schema + ", batch bigint").drop("batch")


def file_statuses(spark: SparkSession, output_root: str) -> DataFrame:
    return read_batches(spark, f"{output_root.rstrip('/')}/_files", FILE_STATUS_SCHEMA)


PURCHASE_LINE_COLUMNS = ["event_id", "cart_product_index", "product_id", "order_qty", "unit_price", "currency_code"]
PURCHASE_LINE_SCHEMA = ("event_id string, cart_product_index bigint, product_id string, order_qty bigint, "
                        "unit_price decimal(38,9), currency_code string, order_date date, version bigint, day date")


def start_checkout_lines(spark: SparkSession, landing_source: str | DataFrame, lines_path: str, checkpoint_path: str,
                         budget: int = BAD_LINE_BUDGET, available_now: bool = True) -> StreamingQuery:
    """Append one purchase line per checkout cart item and version of it.

    A line that was sent before is skipped, also if its file comes again. A line
    sent anew with other content is kept beside the earlier one, and
    ``current_purchase_lines`` picks one of them by content alone, so neither the
    order in which files arrive nor a restart changes the result. Each batch
    compares with earlier batches only, so a replayed batch sees the same table,
    and overwrites its own ``batch=<id>`` folder. Lines are stored by order day
    and the comparison includes the day, so only the days a batch touches are
    read back, however long the stream has run.
    """
    from clickmart.plans.staging import stg_cart_product, stg_checkout_success

    def handle(batch: DataFrame, batch_id: int) -> None:
        statuses, parsed = classify_files(batch, budget)
        events = accepted_rows(statuses, parsed, "raw_event")
        checkouts = stg_checkout_success(events)
        lines = stg_cart_product(checkouts).join(checkouts.select("event_id", "order_date").distinct(), "event_id", "left")
        keys = ["day", "event_id", "cart_product_index", "version"]
        fresh = lines.select(*PURCHASE_LINE_COLUMNS, "order_date").withColumns({
            "version": F.xxhash64(*PURCHASE_LINE_COLUMNS, "order_date"), "day": _day("order_date")}).dropDuplicates(keys)
        existing = _earlier_batches(batch.sparkSession, lines_path, batch_id, PURCHASE_LINE_SCHEMA)
        new_lines = fresh.join(existing.select(*keys), keys, "left_anti")
        _write_batch(new_lines, lines_path, batch_id, partition_by="day")

    writer = _lines_of(spark, landing_source).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_purchase_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    """One line per event and cart position: of several versions the one with the latest order day."""
    lines = read_batches(spark, lines_path, PURCHASE_LINE_SCHEMA)
    latest = F.max_by(F.struct(*PURCHASE_LINE_COLUMNS[2:]), F.struct("order_date", "version"))
    return lines.groupBy("event_id", "cart_product_index").agg(latest.alias("line")).select("event_id", "cart_product_index", "line.*")


def _earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    return read_if_written(spark, path, schema + ", batch bigint").where(F.col("batch") < batch_id).drop("batch")


EVENT_KEY_SCHEMA = "event_id string, event_date date, collection string, day date"


def start_daily_event_counts(spark: SparkSession, landing_source: str | DataFrame, keys_path: str, counts_path: str,
                             checkpoint_path: str, budget: int = BAD_LINE_BUDGET,
                             available_now: bool = True) -> StreamingQuery:
    """Keep live counts of distinct events per UTC day and event type.

    Each batch appends the events not seen before on their day with their type,
    and then rewrites the counts of the days it touched, so a late event counts
    on its own day, a re-sent file adds nothing, and files give the same counts
    in any order.
    """
    from clickmart.functions.calendar import epoch_to_date

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        statuses, parsed = classify_files(batch, budget)
        events = accepted_rows(statuses, parsed, "raw_event").where(F.col("event_id").isNotNull())
        keys = events.select("event_id", epoch_to_date("time_stamp").alias("event_date"), "collection")
        keys = keys.distinct().withColumn("day", _day("event_date"))
        seen = _earlier_batches(spark_, keys_path, batch_id, EVENT_KEY_SCHEMA)
        same = (keys["day"] == seen["day"]) & (keys["event_id"] == seen["event_id"]) & keys["collection"].eqNullSafe(seen["collection"])
        new_keys = keys.join(seen, same, "left_anti").persist()
        _write_batch(new_keys, keys_path, batch_id, partition_by="day")
        all_keys = _earlier_batches(spark_, keys_path, batch_id + 1, EVENT_KEY_SCHEMA)
        touched = new_keys.select("day").distinct()
        counts = (all_keys.join(touched, "day", "left_semi")
                  .groupBy("event_date", "collection").agg(F.count(F.lit(1)).alias("events")))
        _write_batch(counts, counts_path, batch_id)
        new_keys.unpersist()

    writer = _lines_of(spark, landing_source).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Latest count of each (event_date, collection) from the counts written per batch."""
    df = read_if_written(spark, counts_path, "event_date date, collection string, events bigint, batch bigint")
    latest = F.max_by(F.col("events"), F.col("batch"))
    return df.groupBy("event_date", "collection").agg(latest.alias("events"))
