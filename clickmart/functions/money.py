"""Prices, currencies and exact decimal arithmetic."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions.text import col_, utrim

# Currency aliases written by the shop front ends, and the ISO code each maps
# to. Matching is exact (after trimming) except LEI, which matches in any case
# and gives RON. The first KWD alias ends in an invisible right-to-left mark.
CURRENCY_ALIASES = {
    "USD": ["$", "USD $", "USD"],
    "EUR": ["€", "EUR"],
    "GBP": ["£", "GBP"],
    "CHF": ["CHF"],
    "AUD": ["AU $", "AUD"],
    "CAD": ["CAD $", "CAD"],
    "NZD": ["NZD $", "NZD"],
    "SGD": ["SGD $", "SGD"],
    "HKD": ["HKD $", "HKD"],
    "MXN": ["MXN $", "MXN"],
    "CZK": ["KČ", "Kč"],
    "HUF": ["FT", "Ft"],
    "PLN": ["ZŁ", "zł"],
    "RSD": ["DIN.", "din."],
    "VND": ["₫"],
    "HRK": ["KN", "kn"],
    "BGN": ["ЛВ.", "лв."],
    "BRL": ["R$", "BRL"],
    "INR": ["₹", "INR"],
    "JPY": ["￥", "¥"],
    "TRY": ["₺", "TRY"],
    "PHP": ["₱"],
    "PYG": ["₲"],
    "BOB": ["BOB Bs", "BOB BS"],
    "COP": ["COP $"],
    "CRC": ["CRC ₡"],
    "GTQ": ["GTQ Q"],
    "PEN": ["PEN S/."],
    "DOP": ["DOP $"],
    "CLP": ["CLP"],
    "UYU": ["UYU"],
    "KWD": ["د.ك.\u200f", "د.ك"],
    "SEK": ["KR", "kr"],
}

# Display names of the listed currency codes, plus the code used for blanks.
CURRENCY_NAMES = {
    "AUD": "Australian Dollar",
    "BGN": "Bulgarian Lev",
    "BOB": "Bolivian Boliviano",
    "BRL": "Brazilian Real",
    "CAD": "Canadian Dollar",
    "CHF": "Swiss Franc",
    "CLP": "Chilean Peso",
    "COP": "Colombian Peso",
    "CRC": "Costa Rican Colón",
    "CZK": "Czech Koruna",
    "DOP": "Dominican Peso",
    "EUR": "Euro",
    "GBP": "British Pound",
    "GTQ": "Guatemalan Quetzal",
    "HKD": "Hong Kong Dollar",
    "HRK": "Croatian Kuna",
    "HUF": "Hungarian Forint",
    "INR": "Indian Rupee",
    "JPY": "Japanese Yen",
    "KWD": "Kuwaiti Dinar",
    "MXN": "Mexican Peso",
    "NZD": "New Zealand Dollar",
    "PEN": "Peruvian Sol",
    "PHP": "Philippine Peso",
    "PLN": "Polish Zloty",
    "PYG": "Paraguayan Guaraní",
    "RON": "Romanian Leu",
    "RSD": "Serbian Dinar",
    "SEK": "Swedish Krona",
    "SGD": "Singapore Dollar",
    "TRY": "Turkish Lira",
    "USD": "US Dollar",
    "UYU": "Uruguayan Peso",
    "VND": "Vietnamese Dong",
    "UNKNOWN": "Unknown Currency",
}

# Currency symbols shown in reports; other codes display as the code itself.
CURRENCY_SYMBOLS = {
    "USD": "$",
    "EUR": "€",
    "GBP": "£",
    "JPY": "¥",
    "VND": "₫",
    "INR": "₹",
    "TRY": "₺",
    "BRL": "R$",
}

#: The 34 ISO codes a cart currency can map to (UNKNOWN is not one of them).
LISTED_CODES = sorted(k for k in CURRENCY_NAMES if k != "UNKNOWN")

UNKNOWN_CURRENCY = "UNKNOWN"


def _map_literal(pairs) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])


def normalize_currency(c) -> Column:
    """Map a raw cart currency text to an ISO code; never NULL.

    Trimmed text that is an alias gives its code; LEI in any case gives RON;
    NULL or blank gives UNKNOWN; anything else is upper-cased.
    """
    raw = col_(c)
    trimmed = utrim(raw)
    aliases = _map_literal((alias, code) for code, names in CURRENCY_ALIASES.items() for alias in names)
    return (
        F.when(raw.isNull() | (trimmed == ""), F.lit(UNKNOWN_CURRENCY))
        .when(F.upper(trimmed) == "LEI", F.lit("RON"))
        .otherwise(F.coalesce(F.try_element_at(aliases, trimmed), F.upper(trimmed)))
    )


def currency_name(code) -> Column:
    names = _map_literal(CURRENCY_NAMES.items())
    return F.coalesce(F.try_element_at(names, col_(code)), F.concat(col_(code), F.lit(" Currency")))


def currency_symbol(code) -> Column:
    symbols = _map_literal(CURRENCY_SYMBOLS.items())
    return F.coalesce(F.try_element_at(symbols, col_(code)), col_(code))


def is_listed_currency(code) -> Column:
    return col_(code).isin(LISTED_CODES)


def parse_price(c, decimal_comma: bool = False) -> Column:
    """Parse a raw price text into DECIMAL(38,9).

    Every character except the digits 0-9 and '.' is deleted, so thousands
    separators and signs vanish (``1,095.00`` is 1095, ``-5`` is 5). What
    remains is read as a decimal rounded to 9 places; an empty rest, a lone
    '.', or two or more dots give NULL. With ``decimal_comma`` the roles of
    ',' and '.' are swapped first, for shops that write ``1.095,00``.
    """
    raw = col_(c)
    if decimal_comma:
        raw = F.translate(raw, ",.", ".,")
    kept = F.regexp_replace(raw, r"[^0-9.]", "")
    dots = F.length(kept) - F.length(F.regexp_replace(kept, r"\.", ""))
    return F.when(
        (F.length(kept) > 0) & (kept != ".") & (dots <= 1),
        kept.try_cast("decimal(38,9)"),
    )


def parse_decimal_text(c) -> Column:
    """Read text with optional surrounding white space and sign as DECIMAL(38,9)."""
    trimmed = utrim(c)
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), trimmed.try_cast("decimal(38,9)"))


#: Ways to share 37 digits between an amount and its factor, as digits of the amount.
_AMOUNT_DIGITS = (27, 24, 33, 18)


def times_exact(amount, factor, factor_scale: int = 0) -> Column:
    """Multiply two decimals and round to 9 places, without losing digits on the way.

    Spark keeps at most 38 digits and drops fraction digits when a product
    could need more. Operands that fit types whose precisions add up to 37
    digits keep the exact product. Larger ones are multiplied as they are, with
    at least six fraction digits; a product that needs over 38 digits is NULL.
    """
    left, right = col_(amount), col_(factor)
    exact = [
        F.round(left.try_cast(f"decimal({digits},9)") * right.try_cast(f"decimal({37 - digits},{factor_scale})"), 9).try_cast("decimal(38,9)")
        for digits in _AMOUNT_DIGITS if 37 - digits > factor_scale]
    whole = F.try_multiply(left.try_cast("decimal(38,9)"), right.try_cast(f"decimal({19 + factor_scale},{factor_scale})"))
    return F.coalesce(*exact, whole.try_cast("decimal(38,9)"))
