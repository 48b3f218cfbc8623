"""Writers and readers at the edges, exercised end to end in a scratch folder."""

import gzip
import json
import os

from clickmart.operators.catalog import Catalog
from clickmart.sources import documents, jsonl, landing

RESP = "product_id string, url string, attempt int, final_url string, status_code long, html string, error string"


def test_quarantine_and_jsonl(spark, scratch_dir):
    # made-up landing lines, one deliberately broken
    lines = spark.createDataFrame([("raw/product/p.jsonl.gz", 0, "{oops"), ("raw/product/p.jsonl.gz", 1, '{"product_id": "1"}')],
                                  "file_path string, line_no long, line string")
    catalog = Catalog(spark, scratch_dir + "/quarantine")
    for run in ("monday", "monday", "tuesday"):
        assert [r["line"] for r in landing.quarantine_lines(catalog, landing.rejected_lines(lines), run).collect()] == ["{oops"]
    assert sorted(r["run"] for r in catalog.read("landing_rejects").collect()) == ["monday", "tuesday"]
    df = spark.createDataFrame([("a", None)], "k string, v string")
    jsonl.write_jsonl(df, scratch_dir + "/j", gzip=True, keep_nulls=True)
    back = jsonl.read_jsonl(spark, scratch_dir + "/j", df.schema)
    assert [tuple(r) for r in back.collect()] == [("a", None)]


def test_a_dump_is_read_in_its_own_order(spark, scratch_dir):
    # made-up documents: a small file sorts before a large one, whatever Spark reads first
    os.makedirs(scratch_dir + "/dump/b")
    files = {"dump/b/x.jsonl": [f'{{"_id": {{"$oid": "b{i}"}}}}' for i in range(3000)], "dump/a.jsonl": ['{"_id": {"$oid": "a0"}}', "  ", "[1]", "oops"]}
    for name, lines in files.items():
        with open(f"{scratch_dir}/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        catalog = Catalog(spark, scratch_dir + "/c")
        rows = documents.import_documents(catalog, scratch_dir).orderBy("doc_seq").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["doc_seq"] for r in rows] == list(range(3003))
    assert [(r["file_path"], r["event_id"], r["doc"]) for r in rows[:3]] == [("dump/a.jsonl", "a0", files["dump/a.jsonl"][0]), ("dump/a.jsonl", None, "[1]"), ("dump/a.jsonl", None, "oops")]
    assert [r["doc"] for r in rows[3:]] == files["dump/b/x.jsonl"]
