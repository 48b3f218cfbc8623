"""Find email addresses, IP addresses, card and phone numbers in texts, also in disguise.

Plain identifiers are found as written. For the others a text passes through
transducers: one turns look-alike letters, digits and signs into the ASCII ones
they imitate, one rewrites disguises such as "(at)", " dot " and spelled digits
and drops invisible characters. Each keeps track of where every piece came from,
so what is found in the plain text is reported at its place in the source.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Kinds in the order in which spans of one start are listed.
KINDS = ("email", "ip", "card", "phone")

# Every pattern starts where no earlier start can match, which keeps long runs of one character linear.
_LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_SIGNS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(x), 10)) for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of identifiers as written; per kind leftmost first and without overlaps, failing matches dropped."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(x.isdigit() for x in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


#: Cyrillic and Greek letters and the Latin ones they look like.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅοινκρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTYXIJSoivkpuABEZHIKMNOPTYX", strict=True))
DASHES = "‐‑‒–—−"
INVISIBLE = "­​‌‍⁠﻿"


def _plain_signs() -> dict[int, str]:
    """Characters whose compatibility form or digit value is one ASCII character, look-alikes and dashes."""
    table = {}
    for code in (*range(0x80, 0xD800), *range(0xF900, 0x10000), *range(0x1D400, 0x1D800)):
        sign = chr(code)
        plain = unicodedata.normalize("NFKC", sign)
        if unicodedata.category(sign) == "Nd":
            plain = str(unicodedata.digit(sign))
        if len(plain) == 1 and plain.isascii():
            table[code] = plain
    return table | {ord(x): y for x, y in LOOK_ALIKES.items()} | {ord(x): "-" for x in DASHES} | {ord("。"): "."}


_SIGNS = _plain_signs()

#: Words for the digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = {word: str(value) for value, words in enumerate((
    "zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres", "four vier quatre cuatro",
    "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve")) for word in words.split()}
#: Words for the sign before a domain, for the dot, and for the plus of a phone number.
AT_WORDS, DOT_WORDS, PLUS_WORDS = "at|arroba|arobase", "dot|punkt|point|punto", "plus|más"
#: Last labels that end an address written with bare words, so that ordinary sentences are left alone.
LAST_LABELS = "com|net|org|edu|gov|info|biz|io|uk|de|fr|es|eu|ca|au|ch|nl|pl|br|jp|example|test"

_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
_BRACKETED = re.compile(rf"[ \t]?[\[({{<][ \t]?(?:(?P<at>{AT_WORDS}|@)|(?P<dot>{DOT_WORDS}|\.))[ \t]?[\])}}>][ \t]?", re.IGNORECASE)
_BARE = re.compile(rf"(?<![\w.%+-])(?:[\w.%+-]{{1,64}}[ ](?:{DOT_WORDS})[ ]){{0,4}}[\w.%+-]{{1,64}}(?:[ ](?:{AT_WORDS})[ ]|[ ]?@[ ]?)(?:[\w-]{{1,63}}[ ](?:{DOT_WORDS})[ ]){{1,6}}"
                   rf"(?:{LAST_LABELS})(?!\w)", re.IGNORECASE)
_BARE_SIGN = re.compile(rf"[ ](?:(?P<at>{AT_WORDS})|(?P<dot>{DOT_WORDS}))[ ]|[ ]?@[ ]?", re.IGNORECASE)
_SPELLED = re.compile(rf"(?<!\w)(?:(?:{PLUS_WORDS})[ ])?{_DIGIT}(?:[ ,-]{{1,2}}(?:(?:{DOT_WORDS})[ ])?(?:{_DIGIT}|[0-9]+)){{3,}}(?!\w)", re.IGNORECASE)
_SPELLED_PART = re.compile(rf"(?P<plus>(?:{PLUS_WORDS})[ ])|(?P<dot>[ ,-]{{1,2}}(?:{DOT_WORDS})[ ])|(?P<digit>{_DIGIT})|(?P<gap>[ ,-]{{1,2}})", re.IGNORECASE)
_HIDDEN = re.compile(f"[{INVISIBLE}]+")
_SIGN_SET, _AT_SET, _DOT_SET = frozenset(map(chr, _SIGNS)), frozenset(AT_WORDS.split("|")), frozenset(DOT_WORDS.split("|"))


@dataclass
class Rewritten:
    """A text after replacements; ``pieces`` are (start here, start before, end before, whether replaced)."""

    text: str
    pieces: list[tuple[int, int, int, bool]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Where a span of this text lies in the text before."""
        first = self.pieces[bisect_right(self.pieces, start, key=lambda piece: piece[0]) - 1]
        last = self.pieces[bisect_right(self.pieces, end - 1, key=lambda piece: piece[0]) - 1]
        return (first[1] if first[3] else first[1] + start - first[0]), (last[2] if last[3] else last[1] + end - last[0])


def rewrite(text: str, edits: list[tuple[int, int, str]]) -> Rewritten:
    """Apply replacements (start, end, new text); of overlapping ones the first counts."""
    parts, pieces, size, at = [], [], 0, 0
    for start, end, new in sorted(edits):
        if start < at:
            continue
        if start > at:
            pieces.append((size, at, start, False))
            parts.append(text[at:start])
            size += start - at
        if new:
            pieces.append((size, start, end, True))
            parts.append(new)
            size += len(new)
        at = end
    pieces.append((size, at, len(text), False))
    return Rewritten("".join([*parts, text[at:]]), pieces)


def _undisguise(text: str) -> list[tuple[int, int, str]]:
    """Replacements for signs in brackets, addresses in bare words and runs of spelled digits."""
    edits = [(m.start(), m.end(), "@" if m["at"] else ".") for m in _BRACKETED.finditer(text)]
    words = set(text.lower().replace(",", " ").replace("-", " ").split())
    if not words.isdisjoint(_DOT_SET) and ("@" in text or not words.isdisjoint(_AT_SET)):
        for address in _BARE.finditer(text):
            edits += [(m.start(), m.end(), "." if m["dot"] else "@") for m in _BARE_SIGN.finditer(text, *address.span())]
    if not words.isdisjoint(DIGIT_WORDS):
        for run in _SPELLED.finditer(text):
            for m in _SPELLED_PART.finditer(text, *run.span()):
                new = "+" if m["plus"] else "." if m["dot"] else DIGIT_WORDS[m["digit"].lower()] if m["digit"] else ""
                edits.append((m.start(), m.end(), new))
    return edits


def find_personal_data(text: str | None) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, whether disguised) of every identifier in a text, in order.

    Identifiers as written are always there. A disguised one is added unless
    one of its kind that covers it was found as written.
    """
    text = text or ""
    written = find_plain(text)
    # Most texts hold none of the signs that the first transducer turns into others.
    plain = text if text.isascii() or _SIGN_SET.isdisjoint(text) else text.translate(_SIGNS)
    shown = rewrite(plain, [] if text.isascii() else [(m.start(), m.end(), "") for m in _HIDDEN.finditer(plain)])
    clear = rewrite(shown.text, _undisguise(shown.text))
    added = []
    if clear.text != text:
        for start, kind, end in find_plain(clear.text):
            begin, stop = shown.source_span(*clear.source_span(start, end))
            if text[begin:stop] != clear.text[start:end] and not any(k == kind and a <= begin and stop <= b for a, k, b in written):
                added.append((begin, kind, stop, True))
    return sorted([(*span, False) for span in written] + added)


def personal_data(text: Column) -> Column:
    """Column of spans (kind, start, end, disguised) of personal data, in code points with the end exclusive.

    ``kind`` is email, ip, card or phone. Spans come by start, then in that
    order. Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,disguised:boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
        for texts in batches:
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b, "disguised": hidden} for a, k, b, hidden in find_personal_data(text)]
                            for text in texts.to_pylist()], kind)

    return find(text)
