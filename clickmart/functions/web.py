"""URL, store and IP expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions.text import col_

# Store labels by domain: the first suffix that the store's domain contains
# (case-sensitive, after the brand name) gives the label. Stores matching none
# are called "<Brand> Store <store_id>".
STORE_RULES = [
    (".co.uk", "UK"),
    (".fr", "France"),
    (".de", "Germany"),
    (".it", "Italy"),
    (".es", "Spain"),
    (".nl", "Netherlands"),
    (".se", "Sweden"),
    (".com", "Global"),
]

DEFAULT_BRAND = "gemvaro"


def url_domain(c) -> Column:
    """Host (with port) after the first ``http://`` or ``https://``; NULL if none or empty."""
    return F.nullif(F.regexp_extract(col_(c), r"https?://([^/]*)", 1), F.lit(""))


def store_label(domain, store_id, brand: str = DEFAULT_BRAND, rules=STORE_RULES) -> Column:
    """Label a store from its domain with ordered substring rules."""
    display = brand[:1].upper() + brand[1:]
    d = col_(domain)
    expr = None
    for suffix, label in rules:
        cond = d.contains(brand + suffix)
        expr = F.when(cond, F.lit(f"{display} {label}")) if expr is None else expr.when(cond, F.lit(f"{display} {label}"))
    fallback = F.concat(F.lit(f"{display} Store "), col_(store_id))
    return fallback if expr is None else expr.otherwise(fallback)


_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Dotted-quad IPv4 text: four decimal numbers 0-255 and nothing else.
IPV4_SHAPE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_ipv4(c) -> Column:
    return F.coalesce(col_(c).rlike(IPV4_SHAPE), F.lit(False))


def ipv4_to_long(c) -> Column:
    """a.b.c.d as a*2^24 + b*2^16 + c*2^8 + d; NULL unless the text is a valid IPv4."""
    parts = F.split(col_(c), r"\.")
    value = sum(parts.getItem(i).cast("bigint") * (1 << (8 * (3 - i))) for i in range(4))
    return F.when(is_ipv4(c), value)


def mask_ip(c) -> Column:
    """``a.b.c.d`` becomes ``a.b.*.*``; other non-NULL text becomes ``****``."""
    ip = col_(c)
    return F.when(ip.isNull(), F.lit(None).cast("string")).when(
        ip.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"),
        F.regexp_replace(ip, r"^([0-9]+\.[0-9]+)\.[0-9]+\.[0-9]+\z", "$1.*.*"),
    ).otherwise(F.lit("****"))


def mask_email(c) -> Column:
    """Keep two characters before the last '@', then ``****@domain``; no '@' gives ``****``."""
    e = col_(c)
    at = F.length(e) - F.locate("@", F.reverse(e)) + 1
    local = F.substring(e, F.lit(1), at - 1)
    domain = F.substring(e, at + 1, F.length(e))
    return F.when(e.isNull(), F.lit(None).cast("string")).when(
        F.locate("@", e) > 0,
        F.concat(F.substring(local, 1, 2), F.lit("****@"), domain),
    ).otherwise(F.lit("****"))


def line_key(event_id, position) -> Column:
    """Non-negative 63-bit key of a sales line from its event ID and cart position.

    The first 64 bits of MD5 over ``event_id|position``, without the sign; a NULL
    event ID gives a NULL key. Collisions are caught by the key uniqueness check.
    """
    text = F.concat(col_(event_id), F.lit("|"), col_(position).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("bigint").bitwiseAND(F.lit((1 << 63) - 1))
