"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

INPUT_TABLES = ["raw_event", "raw_ip_location", "raw_product", "exchange_rate_monthly", "exchange_rate", "event_docs",
                "landing_files", "fetch_responses", "ip_ranges"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duckdb_rows(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def compare(spark_df, sql: str, root: str):
    cols, expected = duckdb_rows(sql, root)
    got_cols = spark_df.columns
    assert got_cols == cols, (got_cols, cols)
    got = Counter(tuple(norm(r[c]) for c in cols) for r in spark_df.collect())
    want = Counter(tuple(norm(r[c]) for c in cols) for r in expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, {"missing": list(missing.items())[:5], "extra": list(extra.items())[:5]}
