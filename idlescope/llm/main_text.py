"""The main text of web pages, by composite text density.

Every block of a page gets a density: its characters for each tag, weighed by how few of them are
links. The block whose children have the highest sum of densities holds the article. The densities
on the way from there up to the page's body then decide what beside that block belongs to it too.
What its markup names as a menu, an advert, a form, comments and the like is left out beforehand.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody tfoot thead tr ul caption".split()
)
#: Elements that end where they begin.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
#: Elements that are never part of an article. A header is one inside an article, and may hold its title.
OUTSIDE = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog "
    "menu search noembed noframes audio video map datalist".split()
)
#: Blocks that run on from one another, as those of an article do.
FLOW = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
#: What closes an open element of the same kind, and what shields it.
ITEMS = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
LISTS = frozenset("ul ol dl table menu".split())

#: Words in classes and ids that name what is no part of an article.
NAMED = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice notices alert popup modal overlay sidebar widget widgets menu nav navbar navigation breadcrumb breadcrumbs "
    "pagination pager toolbar masthead footer comment comments commentlist disqus respond replies share sharing social "
    "subscribe subscription newsletter signup login related recommended teaser teasers".split()
)
#: Words that make such a name one of layout, as in "with-sidebar" or "sidebar-left".
LAYOUT = frozenset("with has no without left right content main page article post entry wrap wrapper layout container body".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s"'/]|$)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Page(NamedTuple):
    """The blocks of a page in order, the first its root, without those that are no part of an article."""

    names: list[str]
    parents: list[int]
    pieces: list[tuple[int, int, bool, str]]  #: text: its block, the line it belongs to, whether it is a link, the text


def is_outside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name or attributes say that it is no part of an article."""
    if name in OUTSIDE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or (key == "aria-hidden" and value.lower() == "true") or (key == "style" and _HIDDEN.search(value)):
            return True
        if key == "role" and value.lower() in ROLES:
            return True
        if key in ("class", "id") and any(_names_outside(x, name == "article" or in_article) for x in value.split()):
            return name != "article" or value.lower() in NAMED
    return False


def _names_outside(label: str, in_article: bool) -> bool:
    words = [word.lower() for word in _WORDS.findall(label)]
    if not words or words[0] in ("with", "has", "no", "without"):
        return False
    if words[-1] == "header" and not in_article:
        return words[0] in ("header", "site", "page", "main", "top", "global")
    return words[-1] in NAMED or (words[0] in NAMED and not LAYOUT.intersection(words))


def parse(html: str) -> Page:
    """The blocks and texts of a page, with missing end tags filled in as browsers do.

    A tag, comment or script that never ends takes the rest of the page."""
    names, parents, pieces = ["html"], [-1], []
    stack = [("html", 0, False, False)]  # name, block or -1 where left out, in a link, in an article
    places: dict[str, list[int]] = {}
    shields, blocks = [-1], [0]  # places on the stack of lists, and of blocks
    line = at = 0

    def close(depth: int) -> None:
        nonlocal line
        while len(stack) > depth:
            name = stack.pop()[0]
            places[name].pop()
            if name in BLOCKS:
                line += 1
                blocks.pop()
            if name in LISTS:
                shields.pop()

    def say(text: str) -> None:
        _, block, link, _ = stack[-1]
        if block >= 0 and text:
            pieces.append((block, line, link, unescape(text) if "&" in text else text))

    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            say(html[at:])
            break
        following = html[start + 1 : start + 2]
        if not (following.isascii() and following.isalpha()) and following not in ("/", "!", "?"):
            say(html[at : start + 1])
            at = start + 1
            continue
        say(html[at:start])
        if html.startswith("<!--", start):
            end = html.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(html)
            continue
        tag = _TAG.match(html, start)
        if tag is None:
            if following.isalpha() or (following == "/" and html[start + 2 : start + 3].isalpha()):
                break
            end = html.find(">", start)
            at = end + 1 if end >= 0 else len(html)
            continue
        at = tag.end()
        ends, name, attributes = tag[1], tag[2].lower(), tag[3]
        if ends:
            open_at = places.get(name)
            if open_at and (name in BLOCKS or open_at[-1] > blocks[-1]) and (name in LISTS or name not in ITEMS or open_at[-1] > shields[-1]):
                close(open_at[-1])
            continue
        if name in VOID:
            if name in ("br", "hr"):
                say("\n")
                line += name == "hr"
            continue
        if name in BLOCKS and (held := places.get("p")) and held[-1] > shields[-1]:
            close(held[-1])
        for item in ITEMS.get(name, "").split():
            if (held := places.get(item)) and held[-1] > shields[-1]:
                close(held[-1])
        _, block, link, in_article = stack[-1]
        if block >= 0 and is_outside(name, attributes, in_article):
            block = -1
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(html, at)
            if name in ("xmp",) and block >= 0:
                stack.append((name, block, link, in_article))
                say(html[at : end.start() if end else len(html)].replace("&", "&amp;"))
                stack.pop()
            closing = html.find(">", end.end()) if end else -1
            at = closing + 1 if closing >= 0 else len(html)
            continue
        if name in BLOCKS:
            line += 1
            blocks.append(len(stack))
            if block >= 0:
                names.append(name)
                parents.append(block)
                block = len(names) - 1
        if name in LISTS:
            shields.append(len(stack))
        elif name in ("td", "th"):
            say(" ")
        places.setdefault(name, []).append(len(stack))
        stack.append((name, block, link or name == "a", in_article or name in ("article", "main")))
    return Page(names, parents, pieces)


class Measure(NamedTuple):
    density: list[float]
    total: list[float]  #: sum of the densities of a block's children, its own texts included
    links: list[float]  #: share of its characters that are links


def densities(page: Page) -> Measure:
    """Link-adjusted characters for each tag, of every block."""
    size = len(page.names)
    chars, linked, tags, link_tags = [0] * size, [0] * size, [1] * size, [0] * size
    texts = []
    for block, _, link, text in page.pieces:
        if n := len(text) - text.count(" ") * text.isspace():
            if text.isspace():
                continue
            chars[block] += n
            linked[block] += n * link
            link_tags[block] += link
            texts.append((block, n, link))
    for block in range(size - 1, 0, -1):
        parent = page.parents[block]
        chars[parent] += chars[block]
        linked[parent] += linked[block]
        tags[parent] += tags[block]
        link_tags[parent] += link_tags[block]
    usual = linked[0] / max(1, chars[0])

    def density(c: int, l: int, t: int, lt: int) -> float:
        # The base of the logarithm grows with the share of links; one is added, so that it is never 1.
        base = 1 + log(l * c / max(1, c - l) + usual * c + e)
        return c / t * log(1 + c * t / (max(1, l) * max(1, lt))) / log(base) if c else 0.0

    own = [density(*x) for x in zip(chars, linked, tags, link_tags)]
    total = [0.0] * size
    for block in range(1, size):
        total[page.parents[block]] += own[block]
    for block, n, link in texts:
        total[block] += density(n, n * link, 1, int(link))
    return Measure(own, total, [l / max(1, c) for l, c in zip(linked, chars)])


def select(page: Page) -> list[bool]:
    """For each block, whether its own texts belong to the article.

    Where a page has an article element, or else a main one, only blocks inside it compete, and all
    of it is taken. Elsewhere the path from the winner to the body decides: what lies beside it
    stays if it is no list of links and runs on like an article, or is dense by the path's measure."""
    size = len(page.names)
    measure = densities(page)
    holders = {name: _inside(page, name) for name in ("article", "main")}
    said = {block for block, _, _, text in page.pieces if not text.isspace()}
    holder = next((outer for outer in holders.values() if any(outer[block] for block in said)), None)
    rivals = [block for block in range(size) if holder is None or holder[block]]
    best = max(rivals, key=lambda block: (measure.total[block], -block))
    kept = [False] * size
    if holder is not None:
        kept[holder[best]] = True
        return _spread(page, kept, set())
    path = {best}
    least, block = measure.density[best], best
    while block:
        block = page.parents[block]
        path.add(block)
        least = min(least, measure.density[block])
    for block in range(1, size):
        if page.parents[block] in path:
            dense = page.names[block] in FLOW or measure.density[block] >= least / 3
            kept[block] = dense and measure.links[block] < 0.5
    for block in path:
        kept[block] = True
    return _spread(page, kept, path - {best})


def _inside(page: Page, name: str) -> list[int]:
    """For each block, the outermost element of that name around it; 0 if there is none."""
    outer = [0] * len(page.names)
    for block in range(1, len(outer)):
        outer[block] = outer[page.parents[block]] or (block if page.names[block] == name else 0)
    return outer


def _spread(page: Page, kept: list[bool], stop: set[int]) -> list[bool]:
    """Pass the choice of a block on to all blocks inside it, but for those in `stop`."""
    for block in range(1, len(kept)):
        parent = page.parents[block]
        kept[block] = kept[block] or (kept[parent] and parent not in stop)
    return kept


def article(html: str | None) -> str:
    """The main text of a page: one line for each block, white space inside it made single spaces."""
    page = parse(html or "")
    if not page.pieces:
        return ""
    kept = select(page)
    lines: dict[int, list[str]] = {}
    for block, line, _, text in page.pieces:
        if kept[block]:
            lines.setdefault(line, []).append(text)
    return "\n".join(text for parts in lines.values() if (text := " ".join("".join(parts).split())))


def main_text(html: Column) -> Column:
    """The main text of each whole page; empty for a null page and for one without an article."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([article(page.as_py()) for page in pages], pa.string())

    return extracted(html)
