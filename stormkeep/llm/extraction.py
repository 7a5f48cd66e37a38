"""Main text of web pages by composite text density.

For every element the density is its characters per tag, raised where little of
the text is in links and lowered where much is. An element whose children have
a large sum of densities holds running text. The element with the largest sum is
the core of the page. From it the search climbs towards the body as long as the
density stays at or above the body's, since a longer article has parts around
its core; an enclosing ``article`` or ``main`` element ends the climb.

Elements that are never part of the text (scripts, menus, forms, adverts,
reader comments) are left out before, by tag and by the words of their class,
id and role. Headings and paragraphs of an article are its text whatever they are
called (``related-work``), and within it a name counts only if all its words do.
Such a word may also stand on a frame around the whole page. So an
element stays if it holds the longest ``article`` or ``main`` element or most of
the text; pages where that is so are read once more.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split())
NO_TEXT = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input menu nav noscript object "
    "option script search select style svg template textarea title video".split())
# Elements whose text nobody reads as part of a page.
UNREAD = frozenset("button canvas datalist head iframe object option script select style svg template textarea title".split())
# Words of class, id or role that mark what is around an article.
AROUND = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted promotion related search share sharing sidebar skip social sponsor "
    "sponsored subscribe subscription tags toolbar widget".split())
ALWAYS_AROUND = frozenset("comment comments disqus respond replies".split())
# Words that say nothing about the other words of a name.
NEUTRAL = frozenset("area bar block box buttons container form icons inner items links list outer section signup top wrap".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WITHIN = frozenset("article body content entry main page post story text wrapper".split())
# An element that starts ends an open one of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
_NAME = re.compile(r"[a-z]+")


def _names(attributes: list[tuple[str, str | None]]) -> set[str]:
    values = dict(attributes)
    return set(_NAME.findall(" ".join(values.get(k) or "" for k in ("class", "id", "role")).lower()))


def _wholly_around(attributes: list[tuple[str, str | None]]) -> bool:
    """Whether all words of one name mark what is around an article."""
    values = dict(attributes)
    for name in " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower().split():
        words = {w for w in _NAME.findall(name) if len(w) > 1} - NEUTRAL
        if words and words <= AROUND | ALWAYS_AROUND:
            return True
    return False


def _is_around(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in NO_TEXT or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    values = dict(attributes)
    if "hidden" in values or (values.get("aria-hidden") or "").lower() == "true":
        return True
    if tag in HEADINGS or tag == "p" and in_article:
        return False
    if (tag == "p" or in_article) and not _wholly_around(attributes):
        return False
    names = _names(attributes)
    return bool(names & ALWAYS_AROUND or names & AROUND and not names & WITHIN and tag != "article")


class _Element:
    __slots__ = ("tag", "parent", "first", "last", "chars", "tags", "link_chars", "link_tags", "total",
                 "number", "read", "is_around", "in_comments")

    def __init__(self, tag: str, parent: _Element | None, first: int):
        self.tag, self.parent, self.first, self.last = tag, parent, first, None
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.total = 0.0  # sum of the children's densities
        self.number = self.read = 0  # place among all start tags; characters in it, also where it is left out
        self.is_around, self.in_comments = False, parent is not None and parent.in_comments


class _Page(HTMLParser):
    """Elements of a page with their text counts, and its text in blocks."""

    def __init__(self, html: str, stay: frozenset[int] = frozenset()):
        """Read ``html``; elements whose numbers are in ``stay`` are not left out."""
        super().__init__(convert_charrefs=True)
        self.stay, self.started = stay, 0
        self.left_out: list[_Element] = []
        self.framed: list[_Element] = []  # article and main elements within what is left out
        self.longest = 0  # characters of the longest article or main element that is not
        self.root = _Element("", None, 0)
        self.elements, self.open = [self.root], [self.root]
        self.blocks: list[list[str]] = [[]]
        self.around = 0  # number of open elements from the outermost one that is left out
        self.links = self.articles = 0
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._close()
        self.root.last = len(self.blocks)

    def wrongly_left_out(self) -> frozenset[int]:
        """Numbers of the elements left out that hold the longest article or most of the text.

        Comments can be longer than what they are about, so they count only on pages
        without other text.
        """
        alone = not any(e.chars for e in self.elements)
        found = {e.number for e in self.left_out if 2 * e.read > self.root.read and (alone or not e.in_comments)}
        framed = [e for e in self.framed if alone or not e.in_comments]
        e = max(framed, key=lambda e: e.read, default=None)
        if e is not None and e.read > self.longest:
            while e is not None:
                if e.is_around:
                    found.add(e.number)
                e = e.parent
        return frozenset(found)

    def _break(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._break()
            if self.open[-1].tag == "p" or any(e.tag == "p" for e in self.open[-4:]):
                self.handle_endtag("p")
        if tag in ENDS and self.open[-1].tag in ENDS[tag]:
            self._close()
        if tag in VOID:
            self.open[-1].tags += 1
            self.handle_data(" ")
            return
        element = _Element(tag, self.open[-1], len(self.blocks) - 1)
        self.open.append(element)
        self.started += 1
        element.number = self.started
        if self.started not in self.stay and _is_around(tag, attributes, self.articles > 0):
            element.is_around = True
            element.in_comments |= bool(attributes and _names(attributes) & ALWAYS_AROUND)
            if tag not in UNREAD:
                self.left_out.append(element)
        if self.around or element.is_around:
            self.around += 1
            if tag in ("article", "main"):
                self.framed.append(element)
            return
        self.elements.append(element)
        element.tags = 1
        element.link_tags = tag == "a"
        self.links += tag == "a"
        self.articles += tag == "article"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._break()
        if any(e.tag == tag for e in self.open[:0:-1]):
            while self._close() != tag:
                pass

    def _close(self) -> str:
        element = self.open.pop()
        if self.around:
            self.around -= 1
        else:
            self.links -= element.tag == "a"
            self.articles -= element.tag == "article"
            if element.tag in ("article", "main"):
                self.longest = max(self.longest, element.read)
        element.parent.read += element.read
        element.last = len(self.blocks) - (not self.blocks[-1])  # an empty block belongs to what follows
        return element.tag

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in UNREAD:
            self.open[-1].read += len(data.strip())
        if self.around or not data.strip():
            if not self.around and self.blocks[-1]:
                self.blocks[-1].append(" ")
            return
        self.blocks[-1].append(data)
        size = len(data.strip())
        self.open[-1].chars += size
        self.open[-1].link_chars += size if self.links else 0


def _density(e: _Element, page_links: float) -> float:
    """Characters per tag, adjusted by how much of the text and of the tags is links."""
    if not e.chars:
        return 0.0
    plain = max(1, e.chars - e.link_chars)
    share = e.chars / max(1, e.link_chars) * max(1, e.tags) / max(1, e.link_tags)
    base = math.log(e.chars / plain * e.link_chars + page_links * e.chars + math.e)
    return e.chars / max(1, e.tags) * math.log(max(share, 1.0)) / math.log(base + 1)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one to a line, each with single spaces.

    Null, empty and textless pages give an empty text.
    """
    page = _Page(html or "")
    stay = page.wrongly_left_out()
    if stay:
        page = _Page(html or "", stay)
    for e in reversed(page.elements[1:]):  # children come after their parents
        up = e.parent
        up.chars, up.tags = up.chars + e.chars, up.tags + e.tags
        up.link_chars, up.link_tags = up.link_chars + e.link_chars, up.link_tags + e.link_tags
    page_links = page.root.link_chars / max(1, page.root.chars)
    density = {id(e): _density(e, page_links) for e in page.elements}
    for e in page.elements[1:]:
        if e.tag in BLOCKS:
            e.parent.total += density[id(e)]
    core = max(page.elements, key=lambda e: e.total or density[id(e)] * (e.tag in BLOCKS))
    body = next((e for e in page.elements if e.tag == "body"), page.root)
    above, path = core, []
    while above is not None and above is not body:
        path.append(above)
        above = above.parent
    whole = next((e for e in reversed(path) if e.tag in ("article", "main")), None)
    if whole is None:
        whole, threshold = core, density[id(body)]
        for e in path[1:]:
            if density[id(e)] < threshold:
                break
            whole = e
    lines = (" ".join("".join(block).split()) for block in page.blocks[whole.first:whole.last])
    return "\n".join(line for line in lines if line)


def text_column(html: Column) -> Column:
    @F.pandas_udf("string")
    def of(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(h) for h in batch], dtype=object)

    return of.asNondeterministic()(html)  # so that the optimizer never runs it twice


def extract(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page with its main ``text`` and the text's length ``n_chars``."""
    found = pages.select(*keep, text_column(F.col(html_column)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
