"""Main text of web pages, chosen by how much prose the tag paths of a page carry."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import carried, ship_package

# Elements whose content is never text of the page.  Those in RAW have no tags inside and run to the end of the page without
# their end tag; title and style may be empty elements of a drawing.  Of the others only closed ones have content.
RAW = "script|style|title|textarea"
UNSEEN = set("noscript template svg math iframe object canvas select".split())
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:title|style)(?:\s[^>]*)?/>|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")

# Elements that run within a line and so neither end a block of text nor belong to its path.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr output q rp rt ruby "
             "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when one of the named elements begins.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Elements, and words in their class, id or role, that mark what surrounds an article.
SURROUNDINGS = set("head nav header footer aside form button dialog menu".split())
SURROUNDING_NAMES = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments commentlist consent "
    "contentinfo cookie cookies discussion disqus footer form gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notification popup promo promoted promotion reactions related replies reply respond responses search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe toolbar topbar widget widgets".split())
# Elements of a text itself: headings are never surroundings, whatever their names; others only by a whole listed name.
HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup caption figcaption".split())
TEXT_PARTS = set("p pre blockquote figure table tr td th dl dt dd".split())
# These words mark a longer name inside an article, as in share-buttons, only if it has no others than listed ones and these.
PLAIN_WORDS = set("area bar block body box button buttons container content field group inner item items label line links list outer panel "
                  "post posts section text title wrap wrapper".split())
# A header with one of these words is that of the site; an entry-header or post-header has the title of the text.
SITE_WORDS = set("site top global main masthead".split())
# A name with one of these words tells the state of a page or text, as in has-sidebar and comments-open.
STATES = set("has no not with without open closed enabled disabled".split())
# What is marked by these elements or whole names never holds the article, however much text it has.
NEVER_ARTICLE = set("head nav footer aside".split())
READERS = set("comment comments commentlist disqus".split())
ARTICLE = {"article", "main"}
# Elements that hold a text with its headings, lists and tables, not just one part of it.
HOLDERS = {"", "html", "body", "div", "section", "form", "td", *ARTICLE}
WHOLE_PAGE = {"html", "body", *ARTICLE}
PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")

# Elements nested deeper than this count as part of the last level, as in browsers.
DEEPEST = 512

# Share of the best path's weight that a path needs to be kept for itself, and the reach of smoothing in steps between paths.
LEAST_SHARE = 0.05
REACH = 1.0


@dataclass(eq=False, slots=True)
class Element:
    """An element of a page; the page itself is one without name and parent."""

    name: str = ""
    parent: Element | None = None
    in_article: bool = False
    marked: bool = False  # as surroundings, by its kind or names
    firmly: bool = False  # so that no amount of text can make it the article
    by_readers: bool = False  # in what readers wrote


@dataclass
class Block:
    """Text of one element without its child blocks; the path leads from the root to that element."""

    path: tuple[str, ...]
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def seen_markup(html: str) -> Iterator[tuple[re.Match, int]]:
    """The markup of a page outside unseen elements, each with its end; an unseen element with its end tag is one piece."""
    markup = list(MARKUP.finditer(html))
    waiting: dict[str, list[int]] = defaultdict(list)
    last: dict[int, int] = {}  # place of an unseen element's end tag by that of its start tag
    for i, found in enumerate(markup):
        name = (found[3] or found[6] or "").lower()
        if name not in UNSEEN:
            continue
        if not (found[2] or found[5]):
            if name not in ("svg", "math") or not (found[4] or found[7] or "").endswith("/"):
                waiting[name].append(i)
        elif waiting[name]:
            last[waiting[name].pop()] = i
    i = 0
    while i < len(markup):
        end = last.get(i, i)
        yield markup[i], markup[end].end()
        i = end + 1


def marking_words(element: str, names: set[str], in_article: bool) -> set[str]:
    """The words in an element's class, id and role that mark it as surroundings.

    Outside articles one listed word is enough.  In an article, and on parts of a text, the
    whole name must say so: an article on share prices may well have a ``share-price``.
    """
    if element in HEADINGS:
        return set()
    found = set()
    for name in names:
        words = set(WORDS.findall(name))
        known = words & SURROUNDING_NAMES
        whole = words <= SURROUNDING_NAMES if element in TEXT_PARTS else words <= SURROUNDING_NAMES | PLAIN_WORDS
        if known == {"header"} and words != known and words.isdisjoint(SITE_WORDS):
            continue
        if STATES.isdisjoint(words) and (whole or not in_article and element not in TEXT_PARTS):
            found |= known
    return found


def blocks_of(html: str) -> Iterator[Block]:
    """The blocks of text of a page in order; unclosed and stray tags are taken as browsers take them."""
    page = Element()
    opened: list[Element] = []
    links, block, at = 0, Block((), page), 0

    def new_block() -> Block:
        return Block(tuple(element.name for element in opened[:DEEPEST]), opened[-1] if opened else page)

    def close(name: str, within: int = 0) -> None:
        for i in range(len(opened) - 1, within - 1, -1):
            if opened[i].name == name:
                del opened[i:]
                return

    for found, end in seen_markup(html):
        if found.start() > at:
            block.parts.append(html[at:found.start()])
            block.linked += links and found.start() - at
        at = end
        name = (found[3] or found[6] or "").lower()
        ends = found[2] or found[5]
        if name == "a":
            links = 0 if ends else 1
        if name == "br":
            block.parts.append(" ")
        if not name or name in INLINE or name in UNSEEN or name in VOID and name != "hr":
            continue
        yield block
        links = 0
        if ends:
            close(name)
        elif name not in VOID:
            close("p", max((i for i, x in enumerate(opened) if x.name in ("button", "td", "th", "table")), default=0))
            if name == "body":
                close("head")
            if opened and opened[-1].name in CLOSED_BY_NEXT.get(name, ()):
                opened.pop()
            parent = opened[-1] if opened else page
            names = {x for values in NAMES.findall(found[4] or found[7] or "") for x in "".join(values).lower().split()}
            marks = {name} & SURROUNDINGS | marking_words(name, names, parent.in_article)
            marks -= {"header"} if parent.in_article else set()
            readers = name not in WHOLE_PAGE and bool(names & READERS)
            opened.append(Element(name, parent, parent.in_article or name in ARTICLE, name not in {"html", "body"} and bool(marks),
                                  name in NEVER_ARTICLE or readers, parent.by_readers or readers))
        block = new_block()
    block.parts.append(html[at:])
    yield block


def steps_between(left: tuple[str, ...], right: tuple[str, ...]) -> int:
    """Steps from one path's element up to the common ancestor and down to the other's."""
    common = 0
    for a, b in zip(left, right):
        if a != b:
            break
        common += 1
    return len(left) + len(right) - 2 * common


def lineage(element: Element | None) -> Iterator[Element]:
    """The element and all that it lies in, from the inside out."""
    while element:
        yield element
        element = element.parent


def holder_of(first: Element, last: Element) -> Element:
    """The lowest element that holds both elements and what belongs to their text, such as lists and tables."""
    # Text directly in a table cell belongs to its table; a cell with paragraphs is part of a page's layout.
    first, last = (element.parent if element.name == "td" else element for element in (first, last))
    around = set(lineage(first))
    return next(element for element in lineage(last) if element in around and element.name in HOLDERS)


def with_parents(elements: Iterable[Element]) -> list[Element]:
    """The elements and all that they lie in, each after its parent."""
    found: dict[Element, None] = {}
    for element in elements:
        new = list(takewhile(lambda x: x not in found, lineage(element)))
        found.update(dict.fromkeys(reversed(new)))
    return list(found)


def elements_within(holder: Element, elements: Iterable[Element]) -> set[Element]:
    """Those of the elements, and of what they lie in, that are the holder or lie in it."""
    within = {holder}
    for element in with_parents(elements):
        if element.parent in within:
            within.add(element)
    return within


def surroundings(texts: list[tuple[Block, str]]) -> set[Element]:
    """The elements that surround the article: the marked ones and what lies in them.

    A marked element that has more than half of the page's unlinked text wraps the article
    and does not count, unless an article stands beside it.  ``main`` never counts, nor do
    unmarked articles in marked elements if they have more text than all that is left
    without them; comments of readers stay surroundings.
    """
    elements = with_parents(block.element for block, _ in texts)
    prose = dict.fromkeys(elements, 0)
    for block, text in texts:
        prose[block.element] += max(0, len(text) - block.linked)
    for element in reversed(elements[1:]):
        prose[element.parent] += prose[element]

    # Elements with more than half of the text lie in each other, so each has a place in one row.
    row = {element: i for i, element in enumerate(x for x in elements if 2 * prose[x] > prose[elements[0]])}
    mark: dict[Element, Element | None] = {}  # the innermost marked element around each
    for element in elements:
        mark[element] = element if element.marked and element.name not in ARTICLE else mark.get(element.parent)
    beside = min((row.get(mark[x], len(row)) if mark[x] else -1 for x in elements
                  if x.name in ARTICLE and x not in row and prose[x]), default=len(row))
    wrapping = {element for element, i in row.items() if i <= beside and not element.firmly}

    def found(kept: set[Element]) -> set[Element]:
        out: set[Element] = set()
        for element in elements:
            if element not in kept and (element.parent in out or element.marked and element.name not in ARTICLE and element not in wrapping):
                out.add(element)
        return out

    kept = {element for element in elements if element.name == "main" and not element.by_readers}
    out = found(kept)
    articles = {x for x in out if x.name == "article" and not x.marked and not x.by_readers}
    left = sum(max(0, len(text) - block.linked) for block, text in texts if block.element not in out)
    return found(kept | articles) if sum(prose[x] for x in articles if x.parent not in articles) > left else out


def main_text(html: str) -> str:
    """The article of a page: all that lies where its tag paths carry much unlinked, punctuated text for each element.

    Text length and punctuation are added up per path and divided by its blocks.  Articles
    that the page names as such are kept whole if they have at least half of its unlinked
    text; otherwise the lowest element that holds all paths of some weight is.  So lists,
    tables and captions stay, however short.  Elsewhere a path stays if it has
    ``LEAST_SHARE`` of the best weight after taking part of the weight of near paths, as
    headings next to paragraphs do.  What marks itself as surroundings of an article is
    left out everywhere.
    """
    texts = [(block, text) for block in blocks_of(html) if (text := block.text)]
    around = surroundings(texts) if texts else set()
    texts = [(block, text) for block, text in texts if block.element not in around]
    if not texts:
        return ""
    sums: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    unlinked = {True: 0, False: 0}
    for block, text in texts:
        chars = max(0, len(text) - block.linked)
        unlinked[block.element.in_article] += chars
        for i, n in enumerate((chars, len(PUNCTUATION.findall(text)), 1)):
            sums[block.path][i] += n
    own = {path: chars / n * (1 + marks / n) for path, (chars, marks, n) in sums.items()}
    smooth = {}
    for path in own:
        near = [(math.exp(-steps_between(path, other) ** 2 / (2 * REACH ** 2)), weight) for other, weight in own.items()]
        smooth[path] = sum(share * weight for share, weight in near) / sum(share for share, _ in near)
    least = LEAST_SHARE * max(smooth.values())
    if unlinked[True] and unlinked[True] >= unlinked[False]:
        content = {block.element for block, _ in texts if block.element.in_article}
    else:
        least_own = LEAST_SHARE * max(own.values())
        strong = [block.element for block, _ in texts if own[block.path] >= least_own]
        content = elements_within(holder_of(strong[0], strong[-1]), (block.element for block, _ in texts))
    return " ".join(text for block, text in texts if block.element in content or smooth[block.path] >= least)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Extract the main text of every page from its whole HTML.

    Returns ``row`` (the input row) and ``main_text``: character references decoded, white
    space within a block as one space, blocks in page order joined by one space.  Null and
    empty pages, and pages without an article, give an empty text.  An empty table gives an
    empty result.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([main_text(page) for page in html], dtype=object)

    return carried(pages, main_text=extract(F.coalesce(F.col(f"`{html_col}`"), F.lit(""))))
