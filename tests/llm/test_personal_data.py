"""All addresses and numbers here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from clickmart.llm.personal_data import KINDS, find_personal_data, find_plain, personal_data


def _luhn(digits):
    return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0


PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(re.sub("[^0-9]", "", x)) <= 19 and _luhn(re.sub("[^0-9]", "", x))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(re.sub("[^0-9]", "", x)) <= 15),
]


def test_plain_identifiers_equal_simple_patterns():
    draw = random.Random(1)
    parts = ["a", "b.c", "@", ".", "1", "25", "0012", "4111 1111 1111 1111", "4111-1111", "+", "+1 (717) 555-0202", " ", "-", "x@y.de", "10.0.0.1", "é", "999.1.1.1", "("]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        want = sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(PLAIN) for m in re.finditer(pattern, text) if holds(m[0]))
        assert find_plain(text) == want, text
        assert [span[:3] for span in find_personal_data(text) if not span[3]] == want, text


def _found(text):
    return [(KINDS[kind], text[start:end]) for start, kind, end, disguised in find_personal_data(text) if disguised]


def test_disguised_identifiers_are_found_at_their_source():
    cases = [
        ("é mail john (at) example [dot] com now", "email", "john (at) example [dot] com"),
        ("write to john dot smith at example dot com.", "email", "john dot smith at example dot com"),
        ("call plus one seven one seven five five five zero two zero two now", "phone", "plus one seven one seven five five five zero two zero two"),
        ("ip one nine two dot one six eight dot one dot one ok", "ip", "one nine two dot one six eight dot one dot one"),
        ("card ４１１１ １１１１ １１１１ １１１１!", "card", "４１１１ １１１１ １１１１ １１１１"),
        ("x a​b@exa​mple.com", "email", "a​b@exa​mple.com"),
        ("jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
        ("host 192[.]168[.]1[.]1!", "ip", "192[.]168[.]1[.]1"),
    ]
    for text, kind, part in cases:
        assert (kind, part) in _found(text), text


def test_ordinary_sentences_hold_nothing():
    for text in ("Look at the dot on the map.", "We meet at noon. Then one, two, three, four and go.", "See it at example.com today", "Un, deux, trois, quatre, cinq"):
        assert find_personal_data(text) == []


def test_long_runs_stay_fast():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1.1." * 100_000, "one " * 100_000, "x dot " * 50_000 + " at "):
        find_personal_data(text)


def test_column_keeps_every_row(spark, odd_documents):
    rows = odd_documents.select("doc_id", personal_data(F.col("text")).alias("spans"), "score").collect()
    assert len(rows) == 10 and all(r["spans"] == [] for r in rows)
    mail = spark.createDataFrame([("a@b.de",), ("a@b.de",), (None,)], "text string")
    assert [[tuple(s) for s in r[0]] for r in mail.select(personal_data(F.col("text"))).collect()] == [[("email", 0, 6, False)]] * 2 + [[]]
    assert mail.limit(0).select(personal_data(F.col("text"))).count() == 0
