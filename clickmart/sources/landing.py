"""Landing files: routing, line validation and loading into raw tables.

Landing files are gzip JSON-lines files under ``raw/event/``,
``raw/ip_location/`` and ``raw/product/``. The loaders work on a DataFrame of
lines ``(file_path, line)``: in production it comes from
``read_landing_lines`` over the landing folder; a table of lines works the
same way.

A line is parsed against the declared schema of its table. Unknown fields
are ignored and absent fields give NULL; an integer written as a quoted
string is accepted for a BIGINT field. A line that is not a JSON object or
holds a value of the wrong type is bad. Blank lines are skipped.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions.text import utrim
from clickmart.operators.catalog import Catalog, replace_parts
from clickmart.operators.versions import commit_version, new_version, write_version
from clickmart.schemas import RAW_SCHEMAS
from clickmart.session import apply_job_settings

log = logging.getLogger(__name__)

#: Landing prefixes and the raw table each feeds.
ROUTES = {
    "raw/event/": "raw_event",
    "raw/ip_location/": "raw_ip_location",
    "raw/product/": "raw_product",
}
#: Suffix of a landing file; Spark's own JSON writer names files ``.json.gz``.
LANDING_SUFFIXES = (".jsonl.gz",)
BAD_LINE_BUDGET = 1000
_CORRUPT = "_corrupt_record"


def read_landing_lines(spark: SparkSession, landing_root: str) -> DataFrame:
    """Lines of every file under ``landing_root`` as ``(file_path, line)``.

    ``file_path`` is relative to the root. gzip files are decompressed by the
    text reader; each file is read whole by one task because gzip cannot be
    split, so keep many moderate files rather than a few huge ones.
    """
    root = landing_root.rstrip("/") + "/"
    lines = spark.read.option("recursiveFileLookup", "true").text(landing_root)
    return relative_path_lines(lines, root)


def relative_path_lines(lines: DataFrame, root: str) -> DataFrame:
    return lines.select(path_below(root).alias("file_path"), F.col("value").alias("line"))


def path_below(root: str) -> Column:
    """Path of the file that a row was read from, relative to ``root``."""
    return F.regexp_replace(F.col("_metadata.file_path"), r"^.*?" + _quote(root.rstrip("/").split("://")[-1].lstrip("/") + "/"), "")


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def route_table(path_col: Column) -> Column:
    """Raw table a landing path feeds, or NULL when no table takes it."""
    expr = None
    for prefix, table in ROUTES.items():
        cond = path_col.startswith(prefix) & _has_landing_suffix(path_col)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def _has_landing_suffix(path_col: Column) -> Column:
    cond = None
    for suffix in LANDING_SUFFIXES:
        c = path_col.endswith(suffix)
        cond = c if cond is None else (cond | c)
    return cond


def is_blank(line_col: Column) -> Column:
    return line_col.rlike(r"(?U)^\s*$")


def _lenient_schema(schema: T.StructType) -> T.StructType:
    """The declared schema with BIGINT fields read as text (quoted integers)."""
    def relax(dt):
        if isinstance(dt, T.LongType):
            return T.StringType()
        if isinstance(dt, T.ArrayType):
            return T.ArrayType(relax(dt.elementType))
        if isinstance(dt, T.StructType):
            return T.StructType([T.StructField(f.name, relax(f.dataType)) for f in dt.fields])
        return dt
    return relax(schema)


def _integer_fields(schema: T.StructType):
    """Paths of BIGINT fields: top level ('time_stamp',) or inside arrays ('cart_products', 'amount')."""
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.LongType):
            out.append((f.name,))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            for g in f.dataType.elementType.fields:
                if isinstance(g.dataType, T.LongType):
                    out.append((f.name, g.name))
    return out


_INT_TEXT = r"^-?[0-9]+\z"
_INT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _vtype(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _fits(v: Column, path: str, dt: T.DataType) -> Column:
    """Whether the JSON value at ``path`` (absent or null allowed) has a type the field accepts."""
    t = _vtype(v, path)
    empty = t.isNull() | (t == "VOID")
    if isinstance(dt, T.StringType):
        return empty | (t == "STRING")
    if isinstance(dt, T.LongType):
        return empty | t.isin(*_INT_TYPES) | (t == "STRING")  # quoted integers are checked as text
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
        elems = F.coalesce(F.try_variant_get(v, path, "array<variant>"), F.array().cast("array<variant>"))
        return empty | (t.startswith("ARRAY") & F.forall(elems, _element_fits(dt.elementType)))
    return F.lit(True)


def _element_fits(elem: T.StructType):
    """Lambda for ``forall``: an array element is null or an object whose fields fit."""
    def check(e):
        et = F.schema_of_variant(e)
        fields = [_fits(e, f"$.{f.name}", f.dataType) for f in elem.fields]
        ok = fields[0]
        for f in fields[1:]:
            ok = ok & f
        return (et == "VOID") | (et.startswith("OBJECT") & ok)
    return check


def wrong_type_fields(v: Column, schema: T.StructType) -> Column:
    """Names of top-level fields whose JSON value does not fit the declared type."""
    return F.filter(
        F.array(*[F.when(~_fits(v, f"$.{f.name}", f.dataType), F.lit(f.name)) for f in schema.fields]),
        lambda x: x.isNotNull())


def _is_bigint(text: Column) -> Column:
    return text.rlike(_INT_TEXT) & text.try_cast("bigint").isNotNull()


def _not_integer_field(name: str):
    """Lambda for ``exists``: the element's field holds non-integer text."""
    return lambda x: x[name].isNotNull() & ~_is_bigint(x[name])


def _typed_element(elem: T.StructType):
    """Lambda for ``transform``: cast an element's integer text fields to BIGINT."""
    def fix(x):
        return F.struct(*[
            (x[g.name].try_cast("bigint") if isinstance(g.dataType, T.LongType) else x[g.name]).alias(g.name)
            for g in elem.fields
        ])
    return fix


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse non-blank lines for ``table``; adds ``row`` (typed) and ``bad_reason``.

    ``bad_reason`` is NULL for a good line. Input must have column ``line``.
    """
    apply_job_settings(lines.sparkSession)
    schema = RAW_SCHEMAS[table]
    lenient = _lenient_schema(schema)
    with_corrupt = T.StructType(lenient.fields + [T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(F.col("line"), with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    df = (lines.where(~is_blank(F.col("line"))).withColumn("_p", parsed)
          .withColumn("_v", F.try_parse_json(F.col("line"))))
    wrong = wrong_type_fields(F.col("_v"), schema)
    problems = [
        F.when(~is_json_text(F.col("line"), F.col("_v")), F.lit("not valid JSON")),
        F.when(~F.ltrim(F.col("line")).startswith("{"), F.lit("not a JSON object")),
        F.when(F.size(wrong) > 0, F.concat(F.lit("wrong type in "), F.array_join(wrong, ", "))),
        F.when(F.col("_p").isNull() | F.col(f"_p.{_CORRUPT}").isNotNull(), F.lit("malformed JSON or wrong field type")),
    ]
    typed_fields = []
    for field in schema.fields:
        src = F.col(f"_p.{field.name}")
        if isinstance(field.dataType, T.LongType):
            problems.append(F.when(src.isNotNull() & ~_is_bigint(src), F.lit(f"{field.name} is not an integer")))
            typed_fields.append(src.try_cast("bigint").alias(field.name))
        elif isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            elem = field.dataType.elementType
            int_names = [g.name for g in elem.fields if isinstance(g.dataType, T.LongType)]
            for name in int_names:
                problems.append(F.when(
                    F.exists(F.coalesce(src, F.array()), _not_integer_field(name)),
                    F.lit(f"{field.name}.{name} is not an integer"),
                ))
            if int_names:
                typed_fields.append(F.transform(src, _typed_element(elem)).cast(field.dataType).alias(field.name))
            else:
                typed_fields.append(src.cast(field.dataType).alias(field.name))
        else:
            typed_fields.append(src.cast(field.dataType).alias(field.name))
    reason = F.coalesce(*problems)
    outputs = [F.col(c) for c in lines.columns] + [reason.alias("bad_reason"), F.struct(*typed_fields).alias("row")]
    return evaluate_once(df, outputs)


def evaluate_once(df: DataFrame, outputs: list) -> DataFrame:
    """Select ``outputs`` so that later filters on them do not re-evaluate them.

    Catalyst pushes a filter through a projection by copying the projected
    expression into the filter; for an expensive parse that means parsing each
    line twice, and before any repartitioning. Emitting the results through a
    one-row generator stops that: a filter on generator output stays above it.
    """
    return df.select(F.inline(F.array(F.struct(*outputs))))


def landing_lines_for(lines: DataFrame, table: str) -> DataFrame:
    """Lines of the files routed to ``table``."""
    return lines.where(route_table(F.col("file_path")) == table)


@dataclass
class LoadReport:
    table: str
    rows_loaded: int
    bad_lines: int
    succeeded: bool


class BadLineBudgetExceeded(RuntimeError):
    pass


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("bad_reason").isNull()).select("row.*")


def load_raw_table(lines: DataFrame, table: str, target_path: str | None = None,
                   budget: int = BAD_LINE_BUDGET) -> tuple[DataFrame, LoadReport]:
    """Load the landing lines of ``table`` and replace the table when within budget.

    With a ``target_path``, every line is parsed once: the good rows are
    written as a new version while bad lines are counted, and the version
    becomes the table only with at most ``budget`` bad lines. Without one, the
    good rows are returned unwritten. A load beyond the budget returns an empty
    frame, logs the most frequent reasons and leaves the earlier table.
    """
    spark = lines.sparkSession
    parsed = parse_lines(landing_lines_for(lines, table), table)
    bad_lines = F.count_if(F.col("bad_reason").isNotNull()).alias("bad")
    if target_path:
        path = new_version(spark, target_path)
        seen = Observation()
        write_version(good_rows(parsed.observe(seen, bad_lines)), path)
        bad = seen.get["bad"]
        rows = spark.read.schema(RAW_SCHEMAS[table]).parquet(path)
        good = rows.count()
    else:
        counts = parsed.agg(bad_lines, F.count(F.lit(1)).alias("read")).first()
        bad, good, rows = counts["bad"], counts["read"] - counts["bad"], good_rows(parsed)
    if bad > budget:
        reasons = parsed.where(F.col("bad_reason").isNotNull()).groupBy("bad_reason").count().orderBy(F.desc("count")).limit(10)
        log.error("%s not loaded, %d bad lines: %s", table, bad, [tuple(r) for r in reasons.collect()])
        return spark.createDataFrame([], RAW_SCHEMAS[table]), LoadReport(table, 0, bad, False)
    if target_path:
        commit_version(spark, path)
    return rows, LoadReport(table, good, bad, True)


def reload_raw_tables(lines: DataFrame, raw_root: str, budget: int = BAD_LINE_BUDGET) -> DataFrame:
    """Replace all raw tables under ``raw_root``; the first failed load ends the run.

    Returns one row per table with its rows, bad lines and ``loaded``,
    ``failed`` or ``not_run``.
    """
    report: list[tuple] = []
    for table in ROUTES.values():
        if any(status == "failed" for *_, status in report):
            report.append((table, 0, 0, "not_run"))
            continue
        _, load = load_raw_table(lines, table, f"{raw_root}/{table}", budget)
        report.append((table, load.rows_loaded, load.bad_lines, "loaded" if load.succeeded else "failed"))
    return lines.sparkSession.createDataFrame(report, "target_table string, rows_loaded long, bad_lines long, status string")


def rejected_lines(lines: DataFrame, line_no_col: str | None = "line_no") -> DataFrame:
    """Bad lines of every routed landing file, with the table they were meant for."""
    routed = lines.withColumn("target_table", route_table(F.col("file_path"))).where(F.col("target_table").isNotNull())
    out = None
    for table in ROUTES.values():
        part = parse_lines(routed.where(F.col("target_table") == table), table).where(F.col("bad_reason").isNotNull())
        cols = ["file_path"] + ([line_no_col] if line_no_col else []) + ["target_table", "line", F.col("bad_reason").alias("reason")]
        part = part.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def is_json_text(line: Column, parsed: Column | None = None) -> Column:
    """True when the text is exactly one JSON value (surrounding white space allowed).

    Spark's parsers are each lenient in one way: ``parse_json`` ignores text
    after the value, and the JSON path functions stop at the first complete
    value. A line is valid only when ``parse_json`` accepts it (``parsed`` may
    pass an existing parse) and the line also fits, alone, both as an object
    member and as the single element of an array, which rejects anything left
    over. The two wrappers are only scanned, not rebuilt.
    """
    variant_ok = (parsed if parsed is not None else F.try_parse_json(line)).isNotNull()
    as_member = F.json_object_keys(F.concat(F.lit('{"v":'), line, F.lit("}"))).isNotNull()
    as_element = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.coalesce(variant_ok & as_member & as_element, F.lit(False))


def validate_landing_files(lines: DataFrame) -> DataFrame:
    """Per ``.jsonl.gz`` file: good, bad and blank lines, passing when none is bad.

    A non-blank line is good when it is exactly one JSON value.
    """
    apply_job_settings(lines.sparkSession)
    files = lines.where(F.col("file_path").endswith(".jsonl.gz"))
    blank = is_blank(F.col("line"))
    valid = is_json_text(F.col("line"))
    return (
        files.groupBy("file_path")
        .agg(
            F.count_if(~blank & valid).alias("good_lines"),
            F.count_if(~blank & ~valid).alias("bad_lines"),
            F.count_if(blank).alias("blank_lines"),
        )
        .withColumn("passed", F.col("bad_lines") == 0)
    )


QUARANTINE = "landing_rejects"


def quarantine_lines(catalog: Catalog, rejects: DataFrame, run: str) -> DataFrame:
    """Add rejected landing lines to the quarantine table under the name of their run; returns the run's lines.

    A run that is repeated, also after it stopped half-way, replaces its own
    lines, so each is there once. ``run`` should name the files that were read.
    """
    named = rejects.withColumn("run", F.lit(run))
    catalog.switch({QUARANTINE: replace_parts(catalog.entries().get(QUARANTINE), catalog.write(QUARANTINE, named, "run"), {f"run={run}"})})
    return catalog.read(QUARANTINE).where(F.col("run") == run).drop("run")


class LandingValidationFailed(RuntimeError):
    """Files with bad lines kept a publication from starting; ``report`` has the result of every file."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def publish_validated(lines: DataFrame, target_root: str) -> DataFrame:
    """Publish landing files only when every file passes validation.

    Validates all ``.jsonl.gz`` files first; if any has a bad line nothing is
    written and ``LandingValidationFailed`` lists the failing files. Otherwise
    the files are written as ``publish_valid_files`` does. Returns the
    validation result.
    """
    report = validate_landing_files(lines).persist()
    failing = report.where(~F.col("passed"))
    failed = failing.count()
    if failed:
        examples = [r["file_path"] for r in failing.select("file_path").limit(10).collect()]
        raise LandingValidationFailed(f"{failed} landing files have bad lines, for example {examples}", report)
    _write_files(lines.where(F.col("file_path").endswith(".jsonl.gz")), target_root)
    return report


def publish_valid_files(lines: DataFrame, target_root: str) -> DataFrame:
    """Publish every routed landing file without a bad line; returns the validation result of the others.

    ``target_root`` must not exist yet. A file becomes one gzip file in a
    folder named by its whole path, so that no name is hidden from Spark's
    readers; ``read_published_lines`` gives the lines back for loading.
    """
    routed = lines.where(route_table(F.col("file_path")).isNotNull())
    report = validate_landing_files(routed)
    _write_files(routed.join(report.where("passed").select("file_path"), "file_path", "left_semi"), target_root)
    return report.where(~F.col("passed"))


def _write_files(lines: DataFrame, target_root: str) -> None:
    ordered = lines.where(~is_blank(F.col("line"))).repartition("file_path").sortWithinPartitions("file_path", "line_no")
    ordered.select("file_path", utrim("line").alias("value")).write.option("compression", "gzip").partitionBy("file_path").text(target_root)


def read_published_lines(spark: SparkSession, published_root: str) -> DataFrame:
    """Lines of published files as ``(file_path, line_no, line)``, numbered from 0 in each file."""
    lines = spark.read.option("lineSep", "\n").text(published_root)
    path = F.col("file_path") if "file_path" in lines.columns else F.lit(None)
    placed = lines.select(path.cast("string").alias("file_path"), F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    number = F.row_number().over(Window.partitionBy("file_path").orderBy("_at")) - 1
    return placed.select("file_path", number.cast("bigint").alias("line_no"), "line")
