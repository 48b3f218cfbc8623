"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass judges each
block by its density of stop words, its length and the share of its text that
is linked, and by the kind of container around it (menus, footers, adverts,
comments). Long blocks in a language without known stop words count as prose if
they hold sentences. Short blocks stay open. In the second pass they take the
label of the nearest decided block in the same part of the page; a part without
a decided block is kept.

A container that only looks like a menu or sidebar by its name, but holds the
page's title and most of its prose while none stands elsewhere, is a wrapper
around the article and does not count.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about all an and are as at be been but by can for from had has have he her his i if in is it its more my no not of on one or
our she so that the their them there they this to was we were what when which who will with would you your
aber als am an auch auf aus bei das dass dem den der des die durch ein eine einen einer es für hat ich im in ist man mit nach
nicht noch nur oder sein sich sie sind so über um und von vor war werden wie wird wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que qui
sa se ses son sont sur un une vous
al como con cuando de del desde donde el ella en entre era es esta este fue ha hay la las lo los más muy ni no o para pero por
porque que se ser si sin sobre son su sus también un una y ya
""".split())

#: Elements whose content is never text of the page, if they are closed; ``RAW`` ones hide the rest of the page if not.
UNSEEN = frozenset("title script style noscript template svg math iframe object select textarea button audio video canvas".split())
RAW = frozenset(("script", "style"))
#: Elements around a page's furniture, and those around its content.
FURNITURE = frozenset("nav footer aside header form menu dialog fieldset".split())
CONTENT = frozenset(("article", "main"))
#: Words in a class, id or role that mark furniture; the first group may also name a layout that wraps the article.
LAYOUT_NAMES = frozenset("""
alert banner breadcrumb breadcrumbs header login masthead menu nav navbar navigation search share sharing sidebar skip social toolbar
widget widgets aside form fieldset
""".split())
FURNITURE_NAMES = LAYOUT_NAMES - {"aside", "form", "fieldset"} | frozenset("""
ad ads advert adverts advertisement advertising comment comments consent contentinfo cookie cookies copyright disclaimer disqus footer
modal newsletter notice notification pagination popup promo promotion related reply replies respond signup sponsor sponsored subscribe
subscription
""".split())
#: Words that may follow such a word in one name ("comment-list"); after others it means something else ("share-price").
PARTS = frozenset("""
area bar block body box button buttons column container content form group icons inner item items left links list main message outer
panel primary right row secondary section text top bottom wrap wrapper
""".split())
CONTAINERS = FURNITURE | CONTENT | frozenset("div section ul ol dl table figure blockquote details span".split())
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup
time tt u var wbr
""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_LETTERS = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?…](?:\s|$)|[。！？।۔]")
_WIDE = re.compile(r"[\u2e80-\ud7ff\uf900-\ufaff]")

SHORT, LONG = 70, 200
LINKED, SPOKEN = 0.5, 0.15
#: Furniture containers around a block that are told apart; further ones inside them change nothing.
DEEPEST = 20


@dataclass
class Block:
    """Text between two block-level tags, with the container it stands in."""

    text: str
    linked: int
    heading: str
    part: int
    in_content: bool
    #: Numbers of the furniture containers around it.
    furniture: tuple[int, ...]
    good: bool | None = None

    def size(self) -> int:
        """Length of the text, where a Chinese, Japanese or Korean sign counts as three letters."""
        return len(self.text) + 2 * len(_WIDE.findall(self.text))

    def is_prose(self) -> bool:
        return not self.heading and self.linked <= LINKED * len(self.text) and self.size() >= SHORT


def _furniture_name(name: str, rest: str, in_content: bool) -> str:
    """The word that makes an element furniture, or an empty text."""
    if name in FURNITURE and not (name == "header" and in_content):
        return name
    if name in CONTENT or not rest:
        return ""
    for values in _NAMES.findall(rest):
        for value in "".join(values).lower().split():
            words = _LETTERS.findall(value)
            while len(words) > 1 and words[-1] in PARTS:
                words.pop()
            if words and words[-1] in FURNITURE_NAMES and not (len(words) > 1 and words[0] in ("has", "no", "with", "without")):
                if words[-1] != "header" or not in_content:
                    return words[-1]
    return ""


def find_blocks(page: str) -> tuple[list[Block], dict[int, str]]:
    """Non-empty blocks of a page in order, and the word that marks each furniture container; unclosed tags and cut-off pages are fine."""
    blocks: list[Block] = []
    names: dict[int, str] = {}
    open_tags: list[tuple[str, int, bool, tuple[int, ...]]] = [("", 0, False, ())]
    parts, text, links, in_link, heading = 0, [], [], False, ""

    def finish() -> None:
        found = " ".join(html.unescape("".join(text)).split())
        if found:
            _, part, content, furniture = open_tags[-1]
            blocks.append(Block(found, len(" ".join(html.unescape("".join(links)).split())), heading, part, content, furniture))
        text.clear()
        links.clear()

    lowered, unclosed = page.lower(), set()
    if len(lowered) != len(page):  # a few letters change length
        lowered = "".join(x.lower() if x.isascii() else x for x in page)
    at = 0
    while tag := _TAG.search(page, at):
        if tag.start() > at:
            text.append(page[at:tag.start()])
            if in_link:
                links.append(text[-1])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            text.append(" ")
        if not name:
            continue
        if name in UNSEEN and not tag["close"] and not tag["rest"].endswith("/") and name not in unclosed:
            end = lowered.find(f"</{name}", at)
            if end >= 0:
                at = end
                continue
            unclosed.add(name)
            if name in RAW:
                at = len(page)
                break
        if name == "a":
            in_link = not tag["close"]
        if name not in INLINE:
            finish()
            in_link = in_link and name == "a"
            heading = name if name in HEADINGS and not tag["close"] else ""
        if name not in CONTAINERS:
            continue
        _, part, content, furniture = open_tags[-1]
        if not tag["close"]:
            marked = _furniture_name(name, tag["rest"], content)
            if name == "span" and marked:
                finish()
            if (marked and not furniture) or (name in CONTENT and not content):
                parts += 1
                part = parts
            if marked and len(furniture) < DEEPEST:
                names[len(names)] = marked
                furniture = (*furniture, len(names) - 1)
            if not tag["rest"].endswith("/"):
                open_tags.append((name, part, content or name in CONTENT, furniture))
        elif any(x[0] == name for x in open_tags):
            if name == "span" and furniture:
                finish()
            while open_tags.pop()[0] != name:
                pass
    text.append(page[at:])
    finish()
    return blocks, names


def _free_wrappers(blocks: list[Block], names: dict[int, str]) -> None:
    """Forget containers named like furniture that wrap the page's title and most of its prose, if no prose stands outside furniture."""
    prose = [b for b in blocks if b.is_prose() and all(names[f] in LAYOUT_NAMES for f in b.furniture)]
    if not prose or not all(b.furniture for b in prose):
        return
    total = sum(b.size() for b in prose)
    held: dict[int, int] = {}
    for block in prose:
        for number in block.furniture:
            held[number] = held.get(number, 0) + block.size()
    titled = {number for b in blocks if b.in_content or b.heading == "h1" for number in b.furniture}
    wrappers = {number for number, size in held.items() if 2 * size > total and number in titled}
    for block in blocks:
        block.furniture = tuple(number for number in block.furniture if number not in wrappers)


def judge_blocks(blocks: list[Block], names: dict[int, str]) -> None:
    """Set ``good`` on every block."""
    _free_wrappers(blocks, names)
    has_content = any(b.in_content and not b.furniture for b in blocks)
    for block in blocks:
        if block.furniture or (has_content and not block.in_content):
            block.good = False
        elif block.linked > LINKED * len(block.text) and not block.heading:
            block.good = False
        elif block.is_prose():
            words = _LETTERS.findall(block.text.lower())
            spoken = sum(w in STOP_WORDS for w in words) >= SPOKEN * max(len(words), 1)
            if block.in_content or spoken:
                block.good = True
            elif block.size() >= LONG:
                block.good = bool(_SENTENCE_END.search(block.text))
    place = {id(b): i for i, b in enumerate(blocks)}
    before, after = {}, {}
    for seen, order in ((before, blocks), (after, reversed(blocks))):
        last: dict[int, Block] = {}
        for block in order:
            if block.good is not None:
                last[block.part] = block
            seen[id(block)] = last.get(block.part)
    for i, block in enumerate(blocks):
        if block.good is None:
            near = sorted((abs(place[id(b)] - i), not b.good, b.good) for b in (before[id(block)], after[id(block)]) if b)
            block.good = near[0][2] if near else True


def main_text(page: str | None) -> str:
    """Good blocks of a page joined by line breaks; empty for a null or empty page or one without content."""
    blocks, names = find_blocks(page or "")
    judge_blocks(blocks, names)
    return "\n".join(b.text for b in blocks if b.good)


def extract_text(page: Column) -> Column:
    """Text column with the main text of each HTML page.

    A null or empty page gives an empty text; pages of any length are read
    whole, and every row is judged on its own, repeated or not.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(x) for x in pages.to_pylist()], pa.string())

    return extract(page)
