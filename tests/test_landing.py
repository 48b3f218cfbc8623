import json

from pyspark.sql import functions as F

from clickmart.sources import landing


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_routing(spark):
    df = spark.createDataFrame([("raw/event/a.jsonl.gz",), ("raw/event/a.csv",), ("x/a.jsonl.gz",), ("raw/product/p.jsonl.gz",)], "p string")
    assert [r[0] for r in df.select(landing.route_table(F.col("p"))).collect()] == ["raw_event", None, None, "raw_product"]


def test_product_lines(spark):
    # made-up landing lines, some deliberately malformed
    good = json.dumps({"product_id": "1", "status_code": "200", "status": "success", "extra": 1})
    bad_status = json.dumps({"product_id": "2", "status_code": "OK"})
    rows = [("raw/product/a.jsonl.gz", 0, good), ("raw/product/a.jsonl.gz", 1, "   "), ("raw/product/a.jsonl.gz", 2, bad_status),
            ("raw/product/a.jsonl.gz", 3, '{"product_id": "3"'), ("raw/product/a.jsonl.gz", 4, "[1, 2]")]
    loaded, report = landing.load_raw_table(lines_df(spark, rows), "raw_product")
    got = loaded.collect()
    assert report.rows_loaded == 1 and report.bad_lines == 3 and report.succeeded
    assert got[0]["status_code"] == 200 and got[0]["product_id"] == "1"
    rejects = landing.rejected_lines(lines_df(spark, rows)).collect()
    assert sorted(r["line_no"] for r in rejects) == [2, 3, 4]


def test_budget(spark):
    # made-up landing lines, most deliberately malformed
    rows = [("raw/ip_location/a.jsonl.gz", i, "not json") for i in range(3)] + [("raw/ip_location/a.jsonl.gz", 9, '{"ip": "1"}')]
    loaded, report = landing.load_raw_table(lines_df(spark, rows), "raw_ip_location", budget=2)
    assert not report.succeeded and loaded.count() == 0
    loaded, report = landing.load_raw_table(lines_df(spark, rows), "raw_ip_location", budget=3)
    assert report.succeeded and loaded.count() == 1


def test_event_lines_nested_integers(spark):
    # made-up event lines
    line = json.dumps({"event_id": "e", "time_stamp": "17", "cart_products": [{"product_id": "p", "amount": "2"}], "option": []})
    bad = json.dumps({"event_id": "f", "cart_products": [{"amount": "two"}]})
    loaded, report = landing.load_raw_table(lines_df(spark, [("raw/event/d/a.jsonl.gz", 0, line), ("raw/event/d/a.jsonl.gz", 1, bad)]), "raw_event")
    row = loaded.first()
    assert row["time_stamp"] == 17 and row["cart_products"][0]["amount"] == 2 and report.bad_lines == 1


def test_validate_files(spark):
    # made-up landing files with deliberately broken lines
    rows = [("raw/event/a.jsonl.gz", 0, '{"a":1}'), ("raw/event/a.jsonl.gz", 1, ""), ("raw/event/a.jsonl.gz", 2, "{oops"),
            ("raw/event/b.jsonl.gz", 0, "3"), ("tmp/c.csv", 0, "x")]
    got = {r["file_path"]: r for r in landing.validate_landing_files(lines_df(spark, rows)).collect()}
    assert set(got) == {"raw/event/a.jsonl.gz", "raw/event/b.jsonl.gz"}
    a = got["raw/event/a.jsonl.gz"]
    assert (a["good_lines"], a["bad_lines"], a["blank_lines"], a["passed"]) == (1, 1, 1, False)
    assert got["raw/event/b.jsonl.gz"]["passed"]


def test_publish_validated_stops_on_bad_file(spark, scratch_dir):
    import pytest

    good = [("raw/event/a.jsonl.gz", 0, '{"a":1}'), ("raw/event/a.jsonl.gz", 1, '{"a":2}')]
    report = landing.publish_validated(lines_df(spark, good), scratch_dir + "/ok")
    assert report.first()["passed"]
    assert spark.read.text(scratch_dir + "/ok").count() == 2
    with pytest.raises(landing.LandingValidationFailed):
        landing.publish_validated(lines_df(spark, good + [("raw/event/b.jsonl.gz", 0, "{bad")]), scratch_dir + "/no")


def test_json_text_validity(spark):
    import json as _json

    # made-up lines covering JSON edge cases
    lines = ['{"a":1,"a":2}', ' {"a":1} ', '"str"', "null", "true", '{"a":1} x', "{'a':1}", '{"a":1}}', "1] , [2",
             '[1] [2]', '{"a":1', "", "   ", '{"a":"tab\there"}', "[null]"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(landing.is_json_text(F.col("line"))).collect()]

    def ok(x):
        try:
            _json.loads(x)
            return True
        except ValueError:
            return False

    assert got == [ok(x) for x in lines]


def test_trailing_text_makes_a_line_bad(spark):
    rows = [("raw/ip_location/a.jsonl.gz", 0, '{"ip": "1"} trailing'), ("raw/ip_location/a.jsonl.gz", 1, '{"ip": "2"}')]
    loaded, report = landing.load_raw_table(lines_df(spark, rows), "raw_ip_location")
    assert report.bad_lines == 1 and [r["ip"] for r in loaded.collect()] == ["2"]


def test_wrong_json_types_are_bad(spark):
    # made-up landing lines with values of the wrong type
    rows = [("raw/event/a.jsonl.gz", 0, json.dumps({"event_id": 5})),
            ("raw/event/a.jsonl.gz", 1, json.dumps({"event_id": "e", "ip": {"a": 1}})),
            ("raw/event/a.jsonl.gz", 2, json.dumps({"event_id": "e", "option": [{"option_id": 7}]})),
            ("raw/event/a.jsonl.gz", 3, json.dumps({"event_id": "e", "cart_products": [{"amount": True}]})),
            ("raw/event/a.jsonl.gz", 4, json.dumps({"event_id": "e", "cart_products": [None, {"amount": "3", "option": []}]})),
            ("raw/event/a.jsonl.gz", 5, json.dumps({"event_id": "e", "time_stamp": None, "option": None}))]
    rejects = {r["line_no"]: r["reason"] for r in landing.rejected_lines(lines_df(spark, rows)).collect()}
    assert set(rejects) == {0, 1, 2, 3}
    assert "event_id" in rejects[0] and "ip" in rejects[1]
