"""Publishing and loading landing files, with everything read back from what was written."""

from clickmart.operators import versions
from clickmart.plans import profiling
from clickmart.sources import landing

LINES = "file_path string, line_no long, line string"


def test_failed_load_keeps_the_earlier_table(spark, scratch_dir):
    # made-up landing lines, some deliberately broken
    good = [("raw/event/a.jsonl.gz", 0, '{"event_id": "1"}'), ("raw/event/a.jsonl.gz", 1, " "), ("raw/event/a.jsonl.gz", 2, '{"event_id": "1"}')]
    broken = [("raw/ip_location/a.jsonl.gz", n, "{oops") for n in range(3)]
    root = scratch_dir + "/raw"
    first = landing.reload_raw_tables(spark.createDataFrame(good + broken[:1], LINES), root, budget=1)
    assert [tuple(r) for r in first.collect()] == [
        ("raw_event", 2, 0, "loaded"), ("raw_ip_location", 0, 1, "loaded"), ("raw_product", 0, 0, "loaded")]
    more = [("raw/event/b.jsonl.gz", 0, '{"event_id": "2"}'), ("raw/product/p.jsonl.gz", 0, '{"product_id": "1"}')]
    again = landing.reload_raw_tables(spark.createDataFrame(good + more + broken, LINES), root, budget=1)
    assert [tuple(r) for r in again.collect()] == [
        ("raw_event", 3, 0, "loaded"), ("raw_ip_location", 0, 3, "failed"), ("raw_product", 0, 0, "not_run")]
    assert versions.committed_versions(spark, root + "/raw_ip_location") == [1]
    assert versions.read_current(spark, root + "/raw_event").count() == 3
    assert versions.new_version(spark, root + "/raw_ip_location").endswith("/v=3")


def test_document_fields(spark):
    # made-up documents, one of them not JSON
    docs = ['{"a": {"B": 1, "b": 1.0}, "l": [{"x": null}, {"x": "s"}, {"x": "t"}], "": true}', '{"a": NaN, "l": []}', "[1]", "{oops", None]
    got = {(r["path"], r["json_type"]): (r["documents"], r["occurrences"])
           for r in profiling.document_fields(spark.createDataFrame([(d,) for d in docs], "doc string")).collect()}
    assert got == {
        ("a", "object"): (1, 1), ("a.B", "integer"): (1, 1), ("a.b", "decimal"): (1, 1), ("l", "array"): (2, 2), ("l[]", "object"): (1, 3),
        ("l[].x", "null"): (1, 1), ("l[].x", "string"): (1, 2), ("", "boolean"): (1, 1), ("a", "decimal"): (1, 1)}
