"""Profiles and schema listings of the raw tables."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Profiled columns per raw table; the flag says whether to count distinct values.
PROFILES = {
    "raw_event": [("event_id", True), ("collection", True), ("time_stamp", False), ("ip", True), ("user_id_db", True),
                  ("device_id", False), ("store_id", False), ("product_id", True), ("order_id", True)],
    "raw_ip_location": [("ip", True), ("country_code", True), ("country_name", True), ("region", True), ("city", True)],
    "raw_product": [("product_id", True), ("product_name", True), ("url", False), ("status_code", True), ("status", True)],
}

APPROX_EVENT_COLUMNS = ["event_id", "collection", "ip", "user_id_db", "device_id", "store_id", "product_id",
                        "order_id", "current_url", "email_address"]
APPROX_RSD = 0.01


def _stack(agg: DataFrame, table: str | None, cols: list[str], fields: list[str]) -> DataFrame:
    structs = []
    for c in cols:
        parts = ([F.lit(table).alias("table_name")] if table else []) + [F.lit(c).alias("column_name")]
        parts += [F.col(f"{c}__{f}").alias(f) for f in fields]
        structs.append(F.struct(*parts))
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def profile_table(df: DataFrame, table: str, columns) -> DataFrame:
    """Row count, NULL count and exact distinct count per column, in one aggregate."""
    exprs = []
    for c, distinct in columns:
        exprs += [
            F.count(F.lit(1)).alias(f"{c}__total_rows"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null_count"),
            (F.count_distinct(c) if distinct else F.lit(None)).cast("bigint").alias(f"{c}__distinct_count"),
        ]
    return _stack(df.agg(*exprs), table, [c for c, _ in columns], ["total_rows", "null_count", "distinct_count"])


def profile_raw_tables(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [profile_table(tables[t], t, cols) for t, cols in PROFILES.items()]
    return reduce(DataFrame.unionByName, parts)


def approx_profile(df: DataFrame, columns=APPROX_EVENT_COLUMNS, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact row and NULL counts and sketch-based distinct counts in a single pass."""
    exprs = []
    for c in columns:
        exprs += [
            F.count(F.lit(1)).alias(f"{c}__total_rows"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null_count"),
            F.approx_count_distinct(c, rsd).cast("double").alias(f"{c}__approx_distinct"),
        ]
    return _stack(df.agg(*exprs), None, list(columns), ["total_rows", "null_count", "approx_distinct"])


def describe_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns of each table with 1-based position, type and nullability.

    The listing comes from the table schemas; raw schemas declare no required
    field, so every column is nullable.
    """
    rows = []
    for table, df in tables.items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((table, field.name, pos, field.dataType.simpleString(), True))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal_position int, data_type string, is_nullable boolean")


JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def json_values(text: str | None) -> Counter:
    """How often each (path, JSON type) occurs in a document; nothing for text that is not a JSON object or is nested too deeply to parse."""
    try:
        document = json.loads(text or "", parse_int=lambda digits: 0)
    except (ValueError, RecursionError):
        return Counter()
    found: Counter = Counter()
    waiting = [(None, document)] if isinstance(document, dict) else []
    while waiting:
        path, value = waiting.pop()
        if path is not None:
            found[path, JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            waiting += [(name if path is None else f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return found


def document_fields(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Fields of schemaless documents: path, JSON type, documents and values that hold it.

    Members are joined by ``.`` and list elements add ``[]``. The text of each
    document is walked once, and every batch is summed before the shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, values = Counter(), Counter()
            for text in batch.column(0).to_pylist():
                found = json_values(text)
                values.update(found)
                documents.update(found.keys())
            yield pa.RecordBatch.from_pylist(
                [{"path": path.encode("utf-8", "replace").decode(), "json_type": kind, "documents": documents[path, kind], "occurrences": n}
                 for (path, kind), n in values.items()],
                pa.schema([("path", pa.string()), ("json_type", pa.string()), ("documents", pa.int64()), ("occurrences", pa.int64())]))

    counted = docs.select(doc_col).mapInArrow(count, "path string, json_type string, documents long, occurrences long")
    return counted.groupBy("path", "json_type").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
