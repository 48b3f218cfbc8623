"""Product titles from fetched HTML pages.

This is the one step that needs Python: Spark has no lenient HTML parser
(``xpath`` fails on ordinary HTML). A vectorised pandas UDF runs the standard
library's ``html.parser`` once per page and evaluates every title rule in
that single pass.

Rules, in order; the first non-empty value wins:

1. ``content`` of ``<meta property="og:title">``
2. ``content`` of ``<meta name="title">``
3. text inside elements whose ``class`` contains ``page-title``
4. text inside elements whose ``class`` contains ``product-name``
5. text inside ``<h1>``
6. text inside elements with ``itemprop="name"``
7. direct text of ``<title>``

A rule joins all its values with single spaces in document order, then
collapses white space and trims.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_RULES = 7
_SPACE = re.compile(r"\s+")


def _element_rules(tag: str, attrs: dict) -> tuple:
    """Indexes of the element rules (2..6, 0-based) an element satisfies."""
    hits = []
    cls = attrs.get("class")
    if cls is not None and "page-title" in cls:
        hits.append(2)
    if cls is not None and "product-name" in cls:
        hits.append(3)
    if tag == "h1":
        hits.append(4)
    if attrs.get("itemprop") == "name":
        hits.append(5)
    return tuple(hits)


class _TitleParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.values = [[] for _ in range(_RULES)]
        self.stack = []  # (tag, rule indexes) of open elements
        self.active = [0] * _RULES  # open elements per rule

    def handle_starttag(self, tag, attrs):
        amap = {}
        for k, v in attrs:
            amap.setdefault(k, v if v is not None else "")
        if tag == "meta":
            content = amap.get("content")
            if content is not None:
                if amap.get("property") == "og:title":
                    self.values[0].append(content)
                if amap.get("name") == "title":
                    self.values[1].append(content)
        rules = _element_rules(tag, amap)
        if tag in _VOID:
            return
        self.stack.append((tag, rules))
        for r in rules:
            self.active[r] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                for _, rules in self.stack[i:]:
                    for r in rules:
                        self.active[r] -= 1
                del self.stack[i:]
                return

    def handle_data(self, data):
        for r in range(2, 6):
            if self.active[r]:
                self.values[r].append(data)
        if self.stack and self.stack[-1][0] == "title":
            self.values[6].append(data)


def _clean(values) -> str | None:
    text = _SPACE.sub(" ", " ".join(values)).strip()
    return text or None


def extract_title(html: str | None) -> str | None:
    """Title of one page by the ordered rules; NULL when none or unparsable."""
    if html is None:
        return None
    try:
        parser = _TitleParser()
        parser.feed(html)
        parser.close()
    except Exception:
        return None
    for values in parser.values:
        if values:
            text = _clean(values)
            if text:
                return text
    return None


@F.pandas_udf(T.StringType())
def _title_udf(pages: pd.Series) -> pd.Series:
    return pages.map(extract_title, na_action="ignore").astype(object)


def page_title(html_col) -> Column:
    """Column expression: the product title of an HTML page."""
    return _title_udf(F.col(html_col) if isinstance(html_col, str) else html_col)
