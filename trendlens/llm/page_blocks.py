"""Text blocks of a web page and the elements they lie in."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

#: One piece of markup: an element whose content is no text, a comment, or a tag with its name and attributes.
#: A tag ends at the first > outside quotes. Where there is none within usual lengths, it ends at the first >.
MARKUP = re.compile(
    r"<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|select|audio|video)\b[^>]*(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<!--.*?(?:-->|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>[^>"']*+(?:(?:"[^"]{0,2000}"|'[^']{0,2000}')[^>"']*+){0,100}+|[^>]*)>"""
    r"|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/]|\Z)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that run within a line of text. All others begin and end a block, but for table cells.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
CELLS = frozenset(("td", "th"))
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same group.
CLOSES = {name: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for name in group}
#: Elements in which such a group can start anew.
LISTS = frozenset("ul ol dl table".split())

#: Elements that by their name, role or class aren't the article.
ASIDE_TAGS = frozenset("head nav header footer aside form button dialog menu".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
COMMENT_WORDS = frozenset("comment comments disqus respond replies".split())
ASIDE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead notice notices cookie cookies consent gdpr popup modal newsletter "
    "subscribe subscription signup login share sharing social related recommended pagination pager toolbar".split())
#: Elements that hold the article where a page has them.
ARTICLE_TAGS = frozenset(("article", "main"))
#: Levels of elements that are told apart; deeper ones count as part of the last level.
DEPTH = 32


@dataclass(slots=True, eq=False)
class Element:
    name: str
    path: str
    depth: int
    parent: Element | None
    #: The page itself says that this is no part of the article.
    aside: bool = False
    article: bool = False
    #: An article lies inside, so whatever the page says of this element doesn't hold for all of it.
    holds_article: bool = False
    children: list[str] = field(default_factory=list)


@dataclass(slots=True, eq=False)
class Block:
    element: Element
    text: str
    #: All of the text is in links.
    links: bool


def _element(name: str, attributes: str, parent: Element | None) -> Element:
    """An element below `parent`, judged by its tag and attributes."""
    found = {}
    if attributes:
        found = {key.lower(): a or b or c for key, a, b, c in ATTRIBUTE.findall(attributes)}
    words = {w.lower() for w in WORD.findall(f"{found.get('class', '')} {found.get('id', '')}")}
    article = (name in ARTICLE_TAGS or found.get("role") == "main") and not words & COMMENT_WORDS
    hidden = "hidden" in found or found.get("aria-hidden") == "true"
    aside = not article and name not in ("html", "body") and bool(
        name in ASIDE_TAGS or hidden or words & ASIDE_WORDS or found.get("role") in ASIDE_ROLES)
    if aside and name == "header" and parent and parent.article and not words & ASIDE_WORDS:
        aside = False  # an article's own header holds its title
    depth = parent.depth + 1 if parent else 0
    if parent and depth > DEPTH:
        path = parent.path
    else:
        label = re.sub(r"\d+", "0", found.get("class", "").strip()[:60])
        path = f"{parent.path if parent else ''}/{name}{'.' if label else ''}{re.sub(r'[\s/]+', '.', label)}"
    return Element(name, path, depth, parent, aside, article)


def page_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """The page's block elements, outer ones first, and its blocks of text in page order.

    White space within a block is one space. Character references are decoded.
    """
    root = Element("", "", 0, None)
    elements, blocks, stack = [root], [], [root]
    is_open: Counter[str] = Counter()
    pieces: list[str] = []
    linked = plain = False
    in_link = False

    def flush() -> None:
        nonlocal linked, plain
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(stack[-1], text, linked and not plain))
        pieces.clear()
        linked = plain = False

    def close(names: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these names, and what is open inside it."""
        if not any(is_open[name] for name in names):
            return
        for at in range(len(stack) - 1, 0, -1):
            if stack[at].name in names:
                flush()
                is_open.subtract(e.name for e in stack[at:])
                del stack[at:]
                return
            if stack[at].name in within:
                return

    at = 0
    for found in MARKUP.finditer(html, 0, html.rfind(">") + 1):
        if found.start() > at:
            text = html[at:found.start()]
            pieces.append(text)
            if not text.isspace():
                linked, plain = linked or in_link, plain or not in_link
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not found["end"]
            elif name == "br":
                pieces.append(" ")
            continue
        if name in CELLS:
            pieces.append(" ")
            continue
        if found["end"]:
            close((name,))
            continue
        if stack[-1].name == "p":
            close(("p",))
        if name in CLOSES:
            close(CLOSES[name], LISTS)
        flush()
        stack[-1].children.append(name)
        if name in EMPTY:
            continue
        element = _element(name, found["attributes"], stack[-1])
        if element.article:
            outer = stack[-1]
            while outer and not outer.holds_article:
                outer.holds_article, outer = True, outer.parent
        elements.append(element)
        stack.append(element)
        is_open[name] += 1
    rest = html[at:].partition("<!--")[0]
    pieces.append(rest)
    plain = plain or bool(rest.strip())
    flush()
    return elements, blocks


def candidate_blocks(html: str | None) -> tuple[list[Element], list[Block]]:
    """The elements and blocks that may belong to the article, by what the page itself says of them.

    Where the page marks an article, these are the ones inside it. Otherwise blocks made of links are left
    out, as they are menus.
    """
    elements, blocks = page_blocks(html or "")
    outside, inside = set(), set()
    for element in elements:
        if element.parent in outside or (element.aside and not element.holds_article):
            outside.add(element)
        elif element.article or element.parent in inside:
            inside.add(element)
    kept = [b for b in blocks if b.element in inside]
    if kept:
        return [e for e in elements if e in inside], kept
    return [e for e in elements if e not in outside], [b for b in blocks if b.element not in outside and not b.links]


def branches(path: str) -> Iterator[str]:
    """A path and those of all elements around it."""
    while path:
        yield path
        path = path[:path.rfind("/")]
