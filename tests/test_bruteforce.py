"""Jobs without reference SQL, checked against plain-Python versions of their rules on the sample tables."""

import json
import os
import re

import pytest

from clickmart import jobs

STRINGIFIED = ["user_id_db", "store_id", "show_recommendation", "recommendation", "utm_source", "utm_medium",
               "product_id", "viewing_product_id", "order_id"]
PASS_THROUGH = ["collection", "local_time", "ip", "user_agent", "resolution", "device_id", "api_version",
                "current_url", "referrer_url", "email_address"]
OPTION_FIELDS = ["option_label", "option_id", "value_label", "value_id"]


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, (int, float)):
        return repr(v)
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def options(v):
    return [tuple(text(o.get(f)) for f in OPTION_FIELDS) for o in v if isinstance(o, dict)] if isinstance(v, list) else []


def normalize(doc):
    d = json.loads(doc)
    items = d.get("cart_products") if isinstance(d.get("cart_products"), list) else []
    items = [c for c in items if isinstance(c, dict)]
    if any(isinstance(c.get("amount"), dict) and "$numberDouble" in c["amount"] for c in items):
        return None
    ts = d.get("time_stamp")
    if isinstance(ts, bool) or not isinstance(ts, (int, str)) or (isinstance(ts, str) and not re.fullmatch(r"\s*[+-]?\d+\s*", ts)):
        ts = None
    out = {"event_id": d["_id"]["$oid"], "time_stamp": int(ts) if ts is not None else None, "payload_json": doc}
    out.update({f: d.get(f) for f in PASS_THROUGH})
    out.update({f: text(d.get(f)) for f in STRINGIFIED})
    out["option"] = options(d.get("option"))
    out["cart_products"] = [(text(c.get("product_id")), text(c.get("price")),
                             text(c.get("currency")), options(c.get("option"))) for c in items]
    return out


def spark_row(r):
    d = r.asDict(recursive=False)
    d["option"] = [tuple(o) for o in d["option"]]
    d["cart_products"] = [(c["product_id"], c["price"], c["currency"], [tuple(o) for o in c["option"]])
                          for c in d["cart_products"]]
    return d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_event_landing_matches_rules(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    if not os.path.exists(f"{root}/event_docs.parquet"):
        pytest.skip("no event_docs")
    docs = [r["doc"] for r in spark.read.parquet(f"{root}/event_docs.parquet").select("doc").collect()]
    expected = {}
    for doc in docs:
        n = normalize(doc)
        if n is not None:
            expected[n["event_id"]] = n
    got = {r["event_id"]: spark_row(r) for r in jobs.export_event_landing(spark, root).collect()}
    assert set(got) == set(expected)
    for eid, want in expected.items():
        for k, v in want.items():
            assert got[eid][k] == v, (eid, k, got[eid][k], v)


def test_approximate_counts_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.01"
    approx = {r["column_name"]: r for r in jobs.approx_profile_raw_event(spark, root).collect()}
    raw = spark.read.parquet(f"{root}/raw_event.parquet")
    for col, r in approx.items():
        exact = raw.where(raw[col].isNotNull()).select(col).distinct().count()
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact, col
    est = {r["country_name"]: r["approx_customers"] for r in jobs.approx_distinct_customers_by_country(spark, root).collect()}
    exact = {r["country_name"]: r["customers"] for r in jobs.customer_distribution_by_country(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_landing_files_matches_rules(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    if not os.path.exists(f"{root}/landing_files.parquet"):
        pytest.skip("no landing_files")
    expected = {}
    for r in spark.read.parquet(f"{root}/landing_files.parquet").collect():
        if not r["file_path"].endswith(".jsonl.gz"):
            continue
        counts = expected.setdefault(r["file_path"], [0, 0, 0])
        if not r["line"].strip():
            counts[2] += 1
            continue
        try:
            json.loads(r["line"])
            counts[0] += 1
        except ValueError:
            counts[1] += 1
    got = {r["file_path"]: [r["good_lines"], r["bad_lines"], r["blank_lines"]] for r in jobs.validate_landing_files(spark, root).collect()}
    assert got == expected


#: Product names taken from page URLs; ``tests/test_functions.py`` holds worked examples of them.
URL_NAMES: dict = {}


def name_urls(spark, rows):
    from clickmart.functions.text import slug_name

    urls = sorted({u for r in rows for u in (r["url"], r["final_url"]) if u is not None})
    frame = spark.createDataFrame([(u,) for u in urls], "u string")
    URL_NAMES.update({r[0]: r[1] for r in frame.select("u", slug_name("u")).collect()})
    URL_NAMES[None] = None
    return rows


def classify(r):
    from clickmart.functions.titles import extract_title

    pid, status = r["product_id"].strip(), r["status_code"]
    if status is None:
        return dict(product_id=pid, status="failed", product_name=URL_NAMES[r["url"]], url=r["url"], final_url=None,
                    status_code=None, reason=r["error"])
    if status in (200, 201):
        name = extract_title(r["html"]) if r["html"] is not None else None
        name = name or URL_NAMES[r["final_url"] if r["final_url"] is not None else r["url"]]
        return dict(product_id=pid, status="success" if name else "failed", product_name=name, url=r["url"],
                    final_url=r["final_url"], status_code=status, reason=None if name else "title_not_found")
    return dict(product_id=pid, status="failed", product_name=None, url=r["url"], final_url=r["final_url"],
                status_code=status, reason=f"status_{status}")


def retryable(r):
    return r["status_code"] is None or r["status_code"] in (403, 429, 500, 502, 503, 504)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_outcomes_match_rules(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    if not os.path.exists(f"{root}/fetch_responses.parquet"):
        pytest.skip("no fetch_responses")
    rows = name_urls(spark, spark.read.parquet(f"{root}/fetch_responses.parquet").collect())
    cols = ["product_id", "status", "product_name", "url", "final_url", "status_code", "reason"]

    first = sorted(tuple(classify(r)[c] for c in cols) for r in rows if r["attempt"] == 1)
    got = sorted(tuple(r[c] for c in cols) for r in jobs.name_products_first_pass(spark, root).collect())
    assert got == first

    by_product = {}
    for r in rows:
        if 1 <= r["attempt"] <= 3:
            key = (r["product_id"].strip(), r["attempt"])
            best = by_product.get(key)
            rank = (r["url"], -1 if r["status_code"] is None else r["status_code"])
            if best is None or rank < best[0]:
                by_product[key] = (rank, r)
    final = {}
    for pid in sorted({k[0] for k in by_product}):
        attempts = sorted((a, r) for (p, a), (_, r) in by_product.items() if p == pid)
        chosen = None
        for a, r in attempts:
            out = classify(r)
            if out["status"] == "success" or not retryable(r):
                chosen = (a, out)
                break
        if chosen is None:
            a, r = attempts[-1]
            chosen = (a, classify(r))
        a, out = chosen
        if out["status"] == "failed" and out["product_name"] is None:
            out["product_name"] = URL_NAMES[out["url"]]
        final[pid] = tuple(out[c] for c in cols) + (a,)
    got_final = {r["product_id"]: tuple(r[c] for c in cols) + (r["attempts_used"],) for r in jobs.resolve_retry_outcomes(spark, root).collect()}
    assert got_final == final


def test_retry_candidates_and_crawled_products_match_rules(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = name_urls(spark, spark.read.parquet(f"{root}/fetch_responses.parquet").collect())
    expected = sorted((c["product_id"], c["url"], c["status_code"], c["reason"], retryable(r))
                      for r in rows if r["attempt"] == 1 for c in [classify(r)] if c["status"] == "failed")
    got = sorted(tuple(r) for r in jobs.retry_candidates(spark, root).collect())
    assert got == expected
    final = {r["product_id"]: r for r in jobs.resolve_retry_outcomes(spark, root).collect()}
    crawled = jobs.crawled_raw_products(spark, root).collect()
    assert sorted(r["product_id"] for r in crawled) == sorted(p for p, r in final.items() if r["status"] == "success")
    assert all(r["method"] is None and r["status"] == "success" for r in crawled)
