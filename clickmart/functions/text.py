"""Text clean-up expressions.

Spark's ``trim`` removes only the space character and Java's ``\\s`` is
ASCII-only, so the helpers here use ``(?U)`` regexes to treat every Unicode
white-space character as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def clean_text(c) -> Column:
    """Collapse runs of white space to one space and trim; empty gives NULL."""
    collapsed = F.regexp_replace(col_(c), _SPACE_RUN, " ")
    return F.nullif(utrim(collapsed), F.lit(""))


def normalize_email(c) -> Column:
    """Trim Unicode white space and lower-case an email address."""
    return F.lower(utrim(c))


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    A letter that follows a non-letter starts a new word, so ``14k`` becomes
    ``14K`` and ``o'neil`` becomes ``O'Neil``.
    """
    pieces = F.split(col_(c), r"(?<=\P{L})(?=\p{L})")
    titled = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(titled, "")


def url_path(c) -> Column:
    """Path part of a URL: scheme and authority removed, query and fragment cut off."""
    no_authority = F.regexp_replace(col_(c), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "")
    no_scheme = F.regexp_replace(no_authority, r"^[A-Za-z][A-Za-z0-9+.\-]*:", "")
    return F.regexp_extract(no_scheme, r"^([^?#]*)", 1)


def slug_name(c) -> Column:
    """Readable name from the last path segment of a URL.

    The last non-empty segment loses a final ``.htm``/``.html`` (any case),
    ``-`` and ``_`` become spaces, white space is collapsed and the words are
    title-cased. The segment is not URL-decoded. An empty result is NULL.
    """
    segment = F.regexp_extract(url_path(c), r"([^/]*)/*$", 1)
    stem = F.regexp_replace(segment, r"(?i)\.html?$", "")
    spaced = F.translate(stem, "-_", "  ")
    return title_case(clean_text(spaced))
