import gzip
import json
import os

from clickmart.streaming import landing as stream


def write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def checkout(eid, ts, items):
    return json.dumps({"event_id": eid, "collection": "checkout_success", "time_stamp": ts,
                       "cart_products": [{"product_id": p, "amount": 1, "price": "10.00", "currency": "EUR"} for p in items]})


def test_ingest_lines_and_counts_survive_restart_and_resends(spark, scratch_dir):
    # made-up landing files, one with a deliberately broken line
    land = os.path.join(scratch_dir, "landing")
    write(land, "raw/event/d1/a.jsonl.gz", [checkout("e1", 1778846400, ["p1", "p2"]), "", "{broken"])
    write(land, "raw/product/p.jsonl.gz", [json.dumps({"product_id": "1", "status_code": "OK"})])
    os.makedirs(os.path.join(land, "tmp"), exist_ok=True)
    with open(os.path.join(land, "tmp", "x.csv"), "w") as fh:
        fh.write("a,b\n")
    out = os.path.join(scratch_dir, "out")
    stream.start_raw_ingest(spark, land, out, out + "/_ck", budget=0).awaitTermination()
    lines_out = os.path.join(scratch_dir, "lines")
    stream.start_checkout_lines(spark, land, lines_out, lines_out + "_ck").awaitTermination()
    counts_out = os.path.join(scratch_dir, "counts")
    stream.start_daily_event_counts(spark, land, counts_out + "/k", counts_out + "/c", counts_out + "/ck").awaitTermination()

    # a re-sent copy of the first file and a late event arrive, then every stream restarts
    write(land, "raw/event/d1/a-retry.jsonl.gz", [checkout("e1", 1778846400, ["p1", "p2"])])
    write(land, "raw/event/d7/b.jsonl.gz", [checkout("e2", 1778846400 - 6 * 86400, ["p3"])])
    stream.start_raw_ingest(spark, land, out, out + "/_ck", budget=0).awaitTermination()
    stream.start_checkout_lines(spark, land, lines_out, lines_out + "_ck").awaitTermination()
    stream.start_daily_event_counts(spark, land, counts_out + "/k", counts_out + "/c", counts_out + "/ck").awaitTermination()

    statuses = {r["file_path"]: r for r in stream.file_statuses(spark, out).collect()}
    assert statuses["raw/event/d1/a.jsonl.gz"]["status"] == "rejected"  # one bad line, budget 0
    assert statuses["raw/event/d1/a-retry.jsonl.gz"]["status"] == "appended"
    assert statuses["tmp/x.csv"]["status"] == "skipped" and statuses["tmp/x.csv"]["target_table"] is None
    assert statuses["raw/product/p.jsonl.gz"]["status"] == "rejected"
    assert len(statuses) == 5
    lines = stream.current_purchase_lines(spark, lines_out).collect()
    assert sorted((r["event_id"], r["cart_product_index"]) for r in lines) == [("e1", 0), ("e1", 1), ("e2", 0)]
    counts = {(str(r["event_date"]), r["collection"]): r["events"] for r in stream.current_daily_counts(spark, counts_out + "/c").collect()}
    assert counts == {("2026-05-15", "checkout_success"): 1, ("2026-05-09", "checkout_success"): 1}


def test_files_give_the_same_result_in_any_order(spark, scratch_dir):
    # made-up events: e1 is sent again with another day and price, e2 with another type
    day = 86400
    first = [checkout("e1", 1778846400, ["p1"]), json.dumps({"event_id": "e2", "collection": "view", "time_stamp": 1778846400})]
    second = [checkout("e1", 1778846400 + day, ["p9"]), json.dumps({"event_id": "e2", "collection": "click", "time_stamp": 1778846400})]
    results = []
    for name, order in (("x", (first, second)), ("y", (second, first))):
        land, out = os.path.join(scratch_dir, name), os.path.join(scratch_dir, name + "-out")
        for number, lines in enumerate(order):
            write(land, f"raw/event/d/{number}.jsonl.gz", lines)
            stream.start_checkout_lines(spark, land, out + "/l", out + "/lck").awaitTermination()
            stream.start_daily_event_counts(spark, land, out + "/k", out + "/c", out + "/ck").awaitTermination()
        results.append(([tuple(r)[:4] for r in stream.current_purchase_lines(spark, out + "/l").collect()],
                        {(str(r["event_date"]), r["collection"]): r["events"] for r in stream.current_daily_counts(spark, out + "/c").collect()}))
    assert results[0] == results[1] == ([("e1", 0, "p9", 1)], {
        ("2026-05-15", "checkout_success"): 1, ("2026-05-16", "checkout_success"): 1, ("2026-05-15", "view"): 1, ("2026-05-15", "click"): 1})
