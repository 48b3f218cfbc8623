from decimal import Decimal

from pyspark.sql import functions as F

from clickmart.functions import calendar, money, text, web
from clickmart.sources.documents import python_float_text


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_price(spark):
    got = one_col(spark, ["1,095.00", "880,00", "1.095,00", "-5", "1.2.3", "", None, ".", "€ 12.5", "0.0000000005"], money.parse_price)
    assert got == [Decimal("1095"), Decimal("88000"), Decimal("1.095"), Decimal("5"), None, None, None, None,
                   Decimal("12.5"), Decimal("0.000000001")]


def test_normalize_currency(spark):
    raw = [" € ", "kr", "Lei", "lEi", "AU $", "xyz", "", None, "  ", "د.ك.‏", "د.ك‏", "US$", "¥", "￥", "KČ"]
    got = one_col(spark, raw, money.normalize_currency)
    assert got == ["EUR", "SEK", "RON", "RON", "AUD", "XYZ", "UNKNOWN", "UNKNOWN", "UNKNOWN", "KWD", "د.ك‏",
                   "US$", "JPY", "JPY", "CZK"]


def test_currency_labels(spark):
    names = one_col(spark, ["XYZ", "EUR", "UNKNOWN"], money.currency_name)
    symbols = one_col(spark, ["XYZ", "EUR", "BRL"], money.currency_symbol)
    assert names == ["XYZ Currency", "Euro", "Unknown Currency"]
    assert symbols == ["XYZ", "€", "R$"]


def test_decimal_text(spark):
    got = one_col(spark, [" 0.654175970 ", "n/a", "", "1", "-2.5", "1.2.3"], money.parse_decimal_text)
    assert got == [Decimal("0.654175970"), None, None, Decimal("1"), Decimal("-2.5"), None]


def test_slug_name(spark):
    urls = ["https://a.example/gold_ring-14k.HTML?x=1", "https://a.example/", "/p/o'neil-ring.htm#top",
            "https://a.example/a//b/", None, "https://a.example/%C3%A9t%C3%A9-ring"]
    got = one_col(spark, urls, text.slug_name)
    assert got == ["Gold Ring 14K", None, "O'Neil Ring", "B", None, "%C3%A9T%C3%A9 Ring"]


def test_clean_text_unicode_space(spark):
    got = one_col(spark, ["  A \t\n B ", "   ", None], text.clean_text)
    assert got == ["A B", None, None]


def test_url_domain(spark):
    got = one_col(spark, ["https://a.example:8080/x", "file:///x", "x http://b.example", "HTTP://c.example/", None, "https:///p"], web.url_domain)
    assert got == ["a.example:8080", None, "b.example", None, None, None]


def test_store_label(spark):
    df = spark.createDataFrame([("www.gemvaro.co.uk", "7"), ("www.gemvaro.com.mx", "20"), (None, "3"), ("shop.other.fr", "9")],
                               "d string, s string")
    got = [r[0] for r in df.select(web.store_label(F.col("d"), F.col("s"))).collect()]
    assert got == ["Gemvaro UK", "Gemvaro Global", "Gemvaro Store 3", "Gemvaro Store 9"]


def test_masks(spark):
    # made-up addresses for the test
    emails = one_col(spark, ["janedoe@example.com", "a@b.c", "x@y@z.org", "nobody", None, "@d.io"], web.mask_email)
    assert emails == ["ja****@example.com", "a****@b.c", "x@****@z.org", "****", None, "****@d.io"]
    ips = one_col(spark, ["10.1.2.3", " 10.1.2.3", "fd00::1", None, "1.2.3"], web.mask_ip)
    assert ips == ["10.1.*.*", "****", "****", None, "****"]


def test_ipv4(spark):
    got = one_col(spark, ["10.1.2.3", "255.255.255.255", "256.1.1.1", " 10.1.2.3", "1.2.3", "fd00:0::1", "0.0.0.0"], web.ipv4_to_long)
    assert got == [10 * 2**24 + 1 * 2**16 + 2 * 2**8 + 3, 2**32 - 1, None, None, None, None, 0]


def test_local_time(spark):
    got = one_col(spark, ["2020-04-01 09:05:03", "2026-4-5 9:5:3", "junk", "09/04/2026 05:25", "2026-02-30 01:01:01",
                          "2026-04-01 09:05:03 ", None, "2026-04-01 09:05:60"], lambda c: calendar.time_of_day(calendar.parse_local_datetime(c)))
    assert got == ["09:05:03", "09:05:03", None, None, None, None, None, None]


def test_line_key_is_stable_and_non_negative(spark):
    df = spark.createDataFrame([("e1", 0), ("e1", 1), (None, 0)], "e string, i long")
    keys = [r[0] for r in df.select(web.line_key(F.col("e"), F.col("i"))).collect()]
    assert keys[0] != keys[1] and keys[0] >= 0 and keys[1] >= 0 and keys[2] is None


def test_python_float_text(spark):
    got = one_col(spark, ["12.0", "480340.0", "1.0E20", "1.0E-4", "1.2345678E7", "12.5", "1.5E-5", "0.0"], python_float_text)
    assert got == ["12.0", "480340.0", "1e+20", "0.0001", "12345678.0", "12.5", "1.5e-05", "0.0"]


def test_exact_money_product(spark):
    df = spark.createDataFrame([(Decimal("100.123456789"), 2, Decimal("1.071626290"))], "p decimal(38,9), q long, r decimal(13,9)")
    row = df.select(money.times_exact(F.col("p"), F.col("q")).alias("a"),
                    money.times_exact(F.col("p"), F.col("r"), factor_scale=9).alias("u")).first()
    assert row["a"] == Decimal("200.246913578")
    assert row["u"] == (Decimal("100.123456789") * Decimal("1.071626290")).quantize(Decimal("0.000000001"))


def test_parse_price_decimal_comma(spark):
    got = one_col(spark, ["1.095,00", "880,00", "1,095.00"], lambda c: money.parse_price(c, decimal_comma=True))
    assert got == [Decimal("1095"), Decimal("880"), Decimal("1.095")]
