from clickmart.functions.titles import extract_title
from clickmart.plans import products

RESP = "product_id string, url string, attempt int, final_url string, status_code long, html string, error string"


def test_extract_title_rules():
    assert extract_title('<meta property="og:title" content=" "><h1>A<b>B</b></h1><h1>C</h1><title>T</title>') == "A B C"
    assert extract_title('<meta name="title" content="Meta  Name"><title>T</title>') == "Meta Name"
    assert extract_title('<span itemprop="name">Item</span><title>T</title>') == "Item"
    assert extract_title('<div class="product-name big">P <i>Q</i></div><h1>H</h1>') == "P Q"
    assert extract_title("<title>  Only\n title </title>") == "Only title"
    assert extract_title("<p>nothing</p>") is None
    assert extract_title("<h1>Trunc") == "Trunc"


def test_first_pass_outcomes(spark):
    rows = [
        (" 1 ", "https://s.example/gold-ring.html", 1, "https://s.example/gold-ring.html", 200, "<h1>Gold  Ring</h1>", None),
        ("2", "https://s.example/", 1, "https://s.example/", 200, "<p>x</p>", None),
        ("3", "https://s.example/x", 1, None, 404, "nf", None),
        ("4", "https://s.example/silver_chain", 1, "https://s.example/y", None, None, "Timeout"),
        ("5", "https://s.example/z-ring", 1, None, 200, None, None),
        ("6", "https://s.example/a", 2, None, 200, "<h1>Second</h1>", None),
    ]
    out = {r["product_id"]: r for r in products.first_pass_outcomes(spark.createDataFrame(rows, RESP)).collect()}
    assert set(out) == {"1", "2", "3", "4", "5"}
    assert (out["1"]["status"], out["1"]["product_name"], out["1"]["reason"]) == ("success", "Gold Ring", None)
    assert (out["2"]["status"], out["2"]["reason"], out["2"]["product_name"]) == ("failed", "title_not_found", None)
    assert (out["3"]["reason"], out["3"]["product_name"]) == ("status_404", None)
    assert (out["4"]["reason"], out["4"]["product_name"], out["4"]["final_url"]) == ("Timeout", "Silver Chain", None)
    assert (out["5"]["status"], out["5"]["product_name"]) == ("success", "Z Ring")


def test_resolve_attempts(spark):
    rows = [
        ("a", "https://s.example/a-ring", 1, None, 503, None, None),
        ("a", "https://s.example/a-ring", 2, "https://s.example/a-ring", 200, "<title>A</title>", None),
        ("b", "https://s.example/b-ring", 1, None, 503, None, None),
        ("b", "https://s.example/b-ring", 2, None, 503, None, None),
        ("b", "https://s.example/b-ring", 3, None, 503, None, None),
        ("b", "https://s.example/b-ring", 4, "https://s.example/b-ring", 200, "<title>B</title>", None),
        ("c", "https://s.example/c", 1, None, 404, None, None),
        ("c", "https://s.example/c", 2, "https://s.example/c", 200, "<title>C</title>", None),
        ("d", "https://s.example/d", 5, None, 200, "<title>D</title>", None),
        ("e", "https://s.example/e2", 1, None, 500, None, None),
        ("e", "https://s.example/e1", 1, "https://s.example/e1", 200, "<title>E</title>", None),
    ]
    out = {r["product_id"]: r for r in products.resolve_attempts(spark.createDataFrame(rows, RESP)).collect()}
    assert (out["a"]["status"], out["a"]["attempts_used"], out["a"]["product_name"]) == ("success", 2, "A")
    assert (out["b"]["status"], out["b"]["attempts_used"], out["b"]["product_name"]) == ("failed", 3, "B Ring")
    assert (out["c"]["status"], out["c"]["attempts_used"], out["c"]["reason"]) == ("failed", 1, "status_404")
    assert "d" not in out
    assert out["e"]["status"] == "success"  # repeated attempt number: the smaller URL decides
