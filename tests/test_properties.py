"""Property tests: column expressions against plain-Python statements of their rules on generated text."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickmart.functions import money, text

PRICE_CHARS = "0123456789.,- $€kr "


def python_price(raw):
    if raw is None:
        return None
    kept = re.sub(r"[^0-9.]", "", raw)
    if not kept or kept == "." or kept.count(".") > 1:
        return None
    try:
        value = Decimal(kept)
    except InvalidOperation:
        return None
    value = value.quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)
    return value if len(str(int(value))) <= 29 else None


ALIASES = {alias: code for code, names in money.CURRENCY_ALIASES.items() for alias in names}


def python_currency(raw):
    if raw is None:
        return "UNKNOWN"
    trimmed = raw.strip()
    if trimmed == "":
        return "UNKNOWN"
    if trimmed.upper() == "LEI":
        return "RON"
    return ALIASES.get(trimmed, trimmed.upper())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet=PRICE_CHARS, max_size=14)), min_size=40, max_size=60))
def test_parse_price_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(money.parse_price(F.col("x"))).collect()]
    assert got == [python_price(v) for v in values]


CURRENCY_SAMPLES = sorted(ALIASES) + ["lei", "LeI", "eur", "xyz", "US$", "", "  ", "\t€\t", " kr ", "د.ك", "Kč "]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.sampled_from(CURRENCY_SAMPLES), st.text(alphabet="abcLEIkr$€ ", max_size=5)),
                min_size=40, max_size=60))
def test_normalize_currency_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(money.normalize_currency(F.col("x"))).collect()]
    assert got == [python_currency(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab@.1 ", max_size=10)), min_size=30, max_size=50),
       st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.:x ", max_size=15)), min_size=30, max_size=50))
def test_masks_match_rule(spark, emails, ips):
    from clickmart.functions.web import mask_email, mask_ip

    # made-up addresses and IPs for the test
    def python_email(e):
        if e is None:
            return None
        if "@" not in e:
            return "****"
        local, domain = e.rsplit("@", 1)
        return local[:2] + "****@" + domain

    def python_ip(ip):
        if ip is None:
            return None
        m = re.fullmatch(r"(\d+)\.(\d+)\.\d+\.\d+", ip)
        return f"{m.group(1)}.{m.group(2)}.*.*" if m else "****"

    n = min(len(emails), len(ips))
    df = spark.createDataFrame(list(zip(emails[:n], ips[:n])), "e string, ip string")
    got = [(r[0], r[1]) for r in df.select(mask_email(F.col("e")), mask_ip(F.col("ip"))).collect()]
    assert got == [(python_email(e), python_ip(i)) for e, i in zip(emails[:n], ips[:n])]


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(alphabet="ab \"\\é", max_size=4),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.text(alphabet="ab", max_size=2), children, max_size=3),
    max_leaves=6,
)
MUTATIONS = st.sampled_from(["none", "truncate", "extra_close", "trailing", "single_quotes", "pad"])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(JSON_VALUES, MUTATIONS), min_size=30, max_size=50))
def test_json_text_check_matches_python(spark, cases):
    import json

    from clickmart.sources.landing import is_json_text

    # made-up JSON lines, some deliberately broken
    def mutate(value, how):
        s = json.dumps(value, ensure_ascii=False)
        return {"none": s, "truncate": s[:-1], "extra_close": s + "}", "trailing": s + " x",
                "single_quotes": s.replace('"', "'"), "pad": "  " + s + "\t"}[how]

    def python_ok(s):
        try:
            json.loads(s)
            return True
        except ValueError:
            return False

    lines = [mutate(v, how) for v, how in cases]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(is_json_text(F.col("line"))).collect()]
    assert got == [python_ok(x) for x in lines]
