"""Normalise schemaless event documents into fixed-schema event rows, and export them.

Source documents are loosely typed JSON: IDs arrive as numbers or strings,
``option`` and ``cart_products`` may be objects or strings instead of lists,
list elements may be scalars, and amounts may be text. Each document is
parsed twice, both inside the JVM: once as VARIANT, which gives every value's
type and the shape of the lists, and once with ``from_json`` into text
leaves, which keeps each number exactly as written (``12.0`` stays ``12.0``).

Conversion to text: strings unchanged, booleans ``True``/``False``, integers
in decimal, other numbers as the shortest round-trip decimal (``1e+20`` style
outside 1e-4..1e16), JSON null or absent as NULL.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.catalog import Catalog
from clickmart.operators.versions import file_system
from clickmart.schemas import RAW_EVENT

#: Fields converted to text; the others pass through as text unchanged.
STRINGIFIED = ["user_id_db", "store_id", "show_recommendation", "recommendation", "utm_source", "utm_medium",
               "product_id", "viewing_product_id", "order_id"]
PASS_THROUGH = ["collection", "local_time", "ip", "user_agent", "resolution", "device_id", "api_version",
                "current_url", "referrer_url", "email_address"]
OPTION_FIELDS = ["option_label", "option_id", "value_label", "value_id"]
CART_TEXT_FIELDS = ["product_id", "price", "currency"]
_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
EXPORT_FILE_ROWS = 500_000
#: A decimal number; a cast alone would also take Java's hexadecimal numbers and type suffixes.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _vtype(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def python_float_text(raw: Column) -> Column:
    """Java's text of a double (``1.0E20``) as Python's shortest repr (``1e+20``)."""
    d = raw.try_cast("double")
    positional = F.regexp_replace(raw.try_cast("decimal(38,18)").cast("string"), r"0+$", "")
    positional = F.when(positional.endswith("."), F.concat(positional, F.lit("0"))).otherwise(positional)
    mant = F.regexp_replace(F.regexp_extract(raw, r"^(-?[0-9.]+)[eE]", 1), r"\.0$", "")
    exp = F.regexp_extract(raw, r"[eE](-?[0-9]+)$", 1).try_cast("int")
    scientific = F.concat(mant, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0"))
    small_enough = (F.abs(d) >= 1e-4) & (F.abs(d) < 1e16)
    return F.when((d == 0) | small_enough, positional).otherwise(scientific)


def to_text(raw: Column, vtype: Column) -> Column:
    """Text of a JSON value given its raw text (from ``from_json``) and VARIANT type."""
    is_float = (vtype == "DOUBLE") | (vtype == "FLOAT") | (vtype.startswith("DECIMAL") & raw.rlike(r"[.eE]"))
    return (
        F.when(vtype.isNull() | (vtype == "VOID"), F.lit(None).cast("string"))
        .when(vtype == "BOOLEAN", F.when(raw == "true", F.lit("True")).otherwise(F.lit("False")))
        .when(is_float, python_float_text(raw))
        .otherwise(raw)
    )


def lenient_int(raw: Column, vtype: Column) -> Column:
    """Number truncated toward zero; NULL, empty, objects or junk give 0."""
    as_double = raw.try_cast("double")
    numeric = (F.when(vtype.isin(*_INT_TYPES), raw.try_cast("bigint"))
               .when(vtype.startswith("DECIMAL") | (vtype == "DOUBLE"), as_double.try_cast("bigint"))
               .when(vtype == "BOOLEAN", F.when(raw == "true", F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
               .when((vtype == "STRING") & F.regexp_replace(raw, r"(?U)^\s+|\s+$", "").rlike(DECIMAL_TEXT),
                     F.regexp_replace(raw, r"(?U)^\s+|\s+$", "").try_cast("double").try_cast("bigint")))
    return F.coalesce(numeric, F.lit(0).cast("bigint"))


def _objects(raw_list: Column, variant_list: Column, fields: list[str]):
    """Pair each object element of a JSON list with its parsed text fields.

    ``raw_list`` is the list's raw JSON text, ``variant_list`` the list as
    VARIANT. Non-list values give an empty list; non-object elements are
    dropped. Returns an array of structs (t: element fields as text, v: the
    element as VARIANT).
    """
    schema = "struct<" + ",".join(f"`{f}`:string" for f in fields) + ">"
    texts = F.from_json(raw_list, f"array<string>")
    elems = F.try_variant_get(variant_list, "$", "array<variant>")
    zipped = F.arrays_zip(F.coalesce(texts, F.array().cast("array<string>")).alias("t"),
                          F.coalesce(elems, F.array().cast("array<variant>")).alias("v"))
    objs = F.filter(zipped, lambda z: F.schema_of_variant(z["v"]).startswith("OBJECT"))
    return F.transform(objs, lambda z: F.struct(F.from_json(z["t"], schema).alias("t"), z["v"].alias("v")))


def _clean_options(raw_list: Column, variant_list: Column) -> Column:
    return F.transform(_objects(raw_list, variant_list, OPTION_FIELDS), lambda o: F.struct(*[
        to_text(o["t"][f], F.schema_of_variant(F.try_variant_get(o["v"], f"$.{f}", "variant"))).alias(f) for f in OPTION_FIELDS
    ]))


def _clean_cart(raw_list: Column, variant_list: Column) -> Column:
    fields = CART_TEXT_FIELDS + ["amount", "option"]

    def item(o):
        vt = lambda f: F.schema_of_variant(F.try_variant_get(o["v"], f"$.{f}", "variant"))
        return F.struct(
            to_text(o["t"]["product_id"], vt("product_id")).alias("product_id"),
            lenient_int(o["t"]["amount"], vt("amount")).alias("amount"),
            to_text(o["t"]["price"], vt("price")).alias("price"),
            to_text(o["t"]["currency"], vt("currency")).alias("currency"),
            _clean_options(o["t"]["option"], F.try_variant_get(o["v"], "$.option", "variant")).alias("option"),
        )
    return F.transform(_objects(raw_list, variant_list, fields), item)


def _non_finite_amount(v: Column) -> Column:
    items = F.coalesce(F.try_variant_get(v, "$.cart_products", "array<variant>"), F.array().cast("array<variant>"))
    return F.exists(items, lambda e: F.coalesce(
        F.schema_of_variant(F.try_variant_get(e, "$.amount", "variant")).contains("$numberDouble"), F.lit(False)))


def normalize_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Normalise documents; adds ``event`` (the 24-column row) and ``error`` (NULL when normalised)."""
    text_schema = "struct<" + ",".join(
        [f"`{f}`:string" for f in PASS_THROUGH + STRINGIFIED + ["time_stamp", "option", "cart_products"]]) + ">"
    from clickmart.session import apply_job_settings
    from clickmart.sources.landing import evaluate_once, is_json_text

    apply_job_settings(docs.sparkSession)
    parsed = docs.withColumn("_v", F.try_parse_json(F.col(doc_col))).withColumn(
        "_t", F.from_json(F.col(doc_col), text_schema, {"mode": "PERMISSIVE"}))
    v, t = F.col("_v"), F.col("_t")
    ts_type = _vtype(v, "$.time_stamp")
    ts_text = F.regexp_replace(t["time_stamp"], r"(?U)^\s+|\s+$", "")
    time_stamp = (F.when(ts_type.isin(*_INT_TYPES), t["time_stamp"].try_cast("bigint"))
                  .when((ts_type == "STRING") & ts_text.rlike(r"^[+-]?[0-9]+$"), ts_text.try_cast("bigint")))
    values = {
        "event_id": F.try_variant_get(v, "$._id['$oid']", "string"),
        "time_stamp": time_stamp,
        "option": _clean_options(t["option"], F.try_variant_get(v, "$.option", "variant")),
        "cart_products": _clean_cart(t["cart_products"], F.try_variant_get(v, "$.cart_products", "variant")),
        "payload_json": F.col(doc_col),
    }
    for f in PASS_THROUGH:
        values[f] = t[f]
    for f in STRINGIFIED:
        values[f] = to_text(t[f], _vtype(v, f"$.{f}"))
    event = F.struct(*[values[f.name].cast(f.dataType).alias(f.name) for f in RAW_EVENT.fields])
    error = (F.when(v.isNull() | ~is_json_text(F.col(doc_col), v) | ~F.schema_of_variant(v).startswith("OBJECT"),
                    F.lit("not a JSON object (or non-finite number)"))
             .when(_non_finite_amount(v), F.lit("non-finite amount")))
    outputs = [F.col(c) for c in docs.columns] + [event.alias("event"), error.alias("error")]
    return evaluate_once(parsed, outputs)


def normalized_events(docs: DataFrame) -> DataFrame:
    """The normalised rows of the documents that normalise."""
    return normalize_documents(docs).where(F.col("error").isNull()).select("event.*")


def document_ips(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Distinct visitor IPs of all documents, also of those that do not normalise."""
    ips = docs.select(F.from_json(F.col(doc_col), "ip string")["ip"].alias("ip"))
    return ips.where(F.col("ip") != "").distinct()


def sample_documents(docs: DataFrame, n: int = 10_000, order_col: str = "doc_seq") -> DataFrame:
    """The first ``n`` documents in scan order (a top-n, not a random sample)."""
    return docs.orderBy(order_col).limit(n)


def export_events(docs: DataFrame, landing_root: str, rejects_path: str | None = None,
                  rows_per_file: int = EXPORT_FILE_ROWS) -> dict:
    """Publish normalised events as gzip JSON-lines files under ``raw/event/``.

    Files hold at most ``rows_per_file`` rows and keep NULL fields. Rejected
    documents go to ``rejects_path`` as gzip JSON lines with their ``error``.
    Each document is normalised once: one write deals both kinds to folders of
    their own, which then move to their places, and counts them on the way.
    Returns documents read, written and rejected.
    """
    from clickmart.sources.jsonl import rename_part_suffix

    spark, root, seen = docs.sparkSession, landing_root.rstrip("/"), Observation()
    staging = f"{root}/export-{uuid4().hex}"
    fs, folder, jvm = file_system(spark, staging)
    places = {"written": f"{root}/raw/event"} | ({"rejected": rejects_path} if rejects_path else {})
    for target in places.values():
        if fs.exists(jvm.org.apache.hadoop.fs.Path(target)):
            raise FileExistsError(target)
    good = F.col("error").isNull()
    counted = normalize_documents(docs).observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(good).alias("written"))
    as_written = {"ignoreNullFields": "false"}
    line = F.when(good, F.to_json("event", as_written)).otherwise(F.to_json(F.struct(*docs.columns, "error"), as_written))
    (counted.select(F.when(good, F.lit("written")).otherwise(F.lit("rejected")).alias("outcome"), line.alias("value"))
     .write.option("maxRecordsPerFile", rows_per_file).option("compression", "gzip").partitionBy("outcome").text(staging))
    for outcome, target in places.items():
        path = jvm.org.apache.hadoop.fs.Path(target)
        fs.mkdirs(path.getParent())
        found = jvm.org.apache.hadoop.fs.Path(folder, f"outcome={outcome}")
        if not fs.exists(found):  # no document of this kind
            fs.mkdirs(path)
        elif not fs.rename(found, path):
            raise OSError(f"cannot move {outcome} documents to {target}")
        rename_part_suffix(spark, target, ".txt.gz")
    fs.delete(folder, True)
    counts = seen.get
    return {"read": counts["read"], "written": counts["written"], "rejected": counts["read"] - counts["written"]}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a dump of JSON-lines files (one per line, blank lines skipped): ``doc_seq``, ``file_path`` and ``doc``.

    ``doc_seq`` counts from 0 over the files in binary order of their path, which
    is given relative to ``path``, and within a file from top to bottom. It does
    not depend on how Spark deals files to tasks.
    """
    from clickmart.operators.keys import dense_keys
    from clickmart.sources.landing import is_blank, path_below

    # Within a block of a file, rows keep their order in one task.
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        path_below(path).alias("file_path"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("doc"))
    numbered = dense_keys(lines.where(~is_blank(F.col("doc"))), ["file_path", "_block", "_at"], "doc_seq")
    return numbered.select((F.col("doc_seq") - 1).alias("doc_seq"), "file_path", "doc")


def document_id(doc: Column) -> Column:
    """Text of ``_id.$oid`` of a document; NULL for text that is not a JSON object."""
    from clickmart.sources.landing import is_json_text

    value = F.try_parse_json(doc)
    return F.when(is_json_text(doc, value) & F.schema_of_variant(value).startswith("OBJECT"), F.try_variant_get(value, "$._id['$oid']", "string"))


def import_documents(catalog: Catalog, path: str, table: str = "source_documents") -> DataFrame:
    """Replace the source collection by a dump once all of it has been read; returns the new collection."""
    docs = read_documents(catalog.spark, path).withColumn("event_id", document_id(F.col("doc")))
    catalog.switch({table: catalog.write(table, docs.select("doc_seq", "file_path", "event_id", "doc"))})
    return catalog.read(table)


def export_landing_zone(docs: DataFrame, located_ips: DataFrame, crawled: DataFrame, landing_root: str,
                        rejects_path: str | None = None) -> dict:
    """Publish events, IP locations and crawled products under their landing prefixes.

    Events go through ``export_events``; IP lookups (locations, or ``ip`` and
    ``error``) and crawled products are written as gzip JSON lines under
    ``raw/ip_location/`` and ``raw/product/``. None of these folders may exist
    yet. Returns the row counts per prefix.
    """
    from pyspark.sql import Observation

    from clickmart.sources.jsonl import rename_part_suffix

    root = landing_root.rstrip("/")
    report = {"raw/event": export_events(docs, root, rejects_path)}
    for prefix, df in (("raw/ip_location", located_ips), ("raw/product", crawled)):
        seen = Observation(prefix.replace("/", "_"))
        (df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "gzip")
         .json(f"{root}/{prefix}"))
        rename_part_suffix(docs.sparkSession, f"{root}/{prefix}")
        report[prefix] = seen.get["rows"]
    return report
