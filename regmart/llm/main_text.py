"""Main text of web pages by tree scoring.

A page is read into a tree of elements without menus, scripts and other parts that
never hold the article.  Each block earns points for the length and commas of its own
text.  Only then are forms and elements named as adverts, comments, notices and the
like removed: one that holds most of the points is a wrapper with a misleading name and
stays.  Blocks pass their points to their ancestors, less with every level; an element's
points are discounted by the share of its text that lies in links.  An article element
around the best container is kept with those of its siblings that read like text.
On pages without one, everything around the best container is kept, too, but for
blocks that are mostly links.  Blocks are joined in page order.

Defined cases: a NULL or empty page has an empty text; unclosed and stray tags
are tolerated; a page without any scoring paragraph keeps all that is left
after the removal; repeated rows each give a row; an empty table gives no rows;
very long and deeply nested pages are read whole, in time that grows with their
length; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.llm.common import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^<>]*+>""", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements that end an open paragraph or an open element of their own kind.
OWN_KIND = frozenset("p li dt dd tr td th option".split())
LEFT_OUT = frozenset("nav footer aside button select dialog menu head".split())
# Names such as has-sidebar or no-comments tell how a page is laid out, not what an element holds.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:has|have|no|not|with|without|hide|show|is)[_-]\S*", re.I)
UNLIKELY = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|disclaimer|"
    r"footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|outbrain|pagination|popup|promo|"
    r"related|replies|responses|share|sharing|sidebar|signup|social|sponsored|sponsor|subscribe|taboola|toolbar|"
    r"widget|complementary|contentinfo|search|alert)(?:$|[\s_-])", re.I)
SPACE = re.compile(r"\s+")
SIBLING_SHARE = 0.2  # of an article's points that a sibling needs
WRAPPER_SHARE = 0.7  # of the points around it, from which a doubtful element is kept
LINK_SHARE = 0.25    # of a block's text, from which it counts as links


class Element:
    __slots__ = ("tag", "parent", "parts", "doubtful", "own", "points", "length", "linked")

    def __init__(self, tag: str, parent: Element | None, doubtful: bool = False):
        self.tag, self.parent, self.doubtful = tag, parent, doubtful
        self.parts: list[Element | str] = []
        self.own, self.points, self.length, self.linked = 0.0, 0.0, 0, 0


def _hidden_or_doubtful(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is not shown, and whether its tag, role or name speaks against an article."""
    doubtful = tag == "form"
    if attributes and tag not in ("html", "body", "article", "main"):
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True, True
            doubtful |= UNLIKELY.search(LAYOUT.sub("", value)) is not None
    return False, doubtful


def read_tree(html: str) -> Element:
    """The page's elements and texts without the subtrees that never hold the article."""
    root = here = Element("root", None)
    inside = Counter()  # open elements by tag
    skipped: list[str] = []  # open elements below and including one that is left out
    skipped_tags = Counter()
    end = 0

    def close(tag: str) -> Element:
        """Close the nearest open element of a tag, and all within it."""
        element = here
        while True:
            inside[element.tag] -= 1
            element, closed = element.parent, element.tag
            if closed == tag:
                return element

    for token in TOKEN.finditer(html):
        if not skipped and token.start() > end:
            here.parts.append(html[end:token.start()])
        end = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if skipped:
            if token[2]:
                while skipped_tags[tag]:
                    last = skipped.pop()
                    skipped_tags[last] -= 1
                    if last == tag:
                        break
            elif tag not in VOID and not token[4].endswith("/"):
                if not (tag in OWN_KIND and skipped[-1] == tag):
                    skipped.append(tag)
                    skipped_tags[tag] += 1
        elif token[2]:
            if inside[tag]:
                here = close(tag)
        else:
            if tag not in INLINE and inside["p"]:
                here = close("p")
            elif tag in OWN_KIND and here.tag == tag:
                here = close(tag)
            hidden, doubtful = _hidden_or_doubtful(tag, token[4])
            if hidden or tag in LEFT_OUT or tag == "header" and not inside["article"]:  # an article's own header holds its headline
                if tag not in VOID:
                    skipped.append(tag)
                    skipped_tags[tag] += 1
            else:
                element = Element(tag, here, doubtful)
                here.parts.append(element)
                if tag not in VOID:
                    here = element
                    inside[tag] += 1
    if not skipped:
        here.parts.append(html[end:])
    return root


def _walk(element: Element) -> Iterator[tuple[Element, bool]]:
    """Every element before and after its parts, without recursion: pages can be nested deeply."""
    stack = [(element, False)]
    while stack:
        node, done = stack.pop()
        yield node, done
        if not done:
            stack.append((node, True))
            stack.extend((p, False) for p in reversed(node.parts) if isinstance(p, Element))


def _measure(root: Element) -> None:
    """Text and link lengths of every element, and the points of the blocks in it."""
    for node, done in _walk(root):
        if not done:
            continue
        own = "".join(p for p in node.parts if isinstance(p, str))
        inner = [p for p in node.parts if isinstance(p, Element)]
        node.length = len(own.strip()) + sum(p.length for p in inner)
        node.linked = node.length if node.tag == "a" else sum(p.linked for p in inner)
        text = own + "".join(q for p in inner if p.tag in INLINE for q in p.parts if isinstance(q, str))
        node.own = 1 + text.count(",") + min(len(text) / 100, 3) if node.tag not in INLINE and text.strip() else 0.0
        node.points = node.own + sum(p.points for p in inner)


def _drop_doubtful(root: Element) -> None:
    """Remove doubtful elements, unless they hold most points of the article or page they are in."""
    around = {id(root): root.points}
    for node, done in _walk(root):
        if not done:
            whole = node.points if node.tag in ("article", "main") else around[id(node)]
            node.parts = [p for p in node.parts if isinstance(p, str) or not p.doubtful or p.points >= max(WRAPPER_SHARE * whole, 1)]
            around.update((id(p), whole) for p in node.parts if isinstance(p, Element))


def _pass_points_on(root: Element) -> None:
    """Give every element its own points and those of the blocks below it, less with every level."""
    nodes = [node for node, done in _walk(root) if not done]
    for node in nodes:
        node.points = node.own
    for node in nodes:
        ancestor, level = node.parent, 1
        while node.own and ancestor is not None and level < 1 << 30:  # beyond that, nothing of the points is left
            ancestor.points += node.own / level
            ancestor, level = ancestor.parent, level + 1 if level < 3 else level * 2


def _kept(root: Element) -> list[Element]:
    """The article with those siblings that read like text, or the page without its blocks of links."""
    score = lambda e: e.points * (1 - e.linked / e.length) if e.length else 0.0
    best = max((n for n, done in _walk(root) if not done), key=score)
    outer = best
    while outer is not None:  # an article is kept whole, whichever of its sections scored best
        if outer.tag in ("article", "main"):
            best = outer
        outer = outer.parent
    if best.tag not in ("article", "main"):
        _drop_links_around(best)
        return [root]
    wanted = SIBLING_SHARE * score(best)
    text_like = lambda e: e.tag in ("p", "h1", "h2") and e.length and e.linked < LINK_SHARE * e.length
    return [p for p in best.parent.parts if isinstance(p, Element) and (p is best or score(p) >= wanted or text_like(p))]


def _drop_links_around(best: Element) -> None:
    """Remove blocks that are mostly links beside an element and beside its ancestors; texts count with their inline elements."""
    here = best
    while here.parent is not None:
        parts = []
        for inline, group in groupby(here.parent.parts, lambda p: isinstance(p, str) or p.tag in INLINE):
            group = list(group)
            for block in [group] if inline else [[p] for p in group]:
                length = sum(len(p.strip()) if isinstance(p, str) else p.length for p in block)
                linked = sum(p.linked for p in block if isinstance(p, Element))
                if not linked or linked < LINK_SHARE * length or any(p is here for p in block):
                    parts += block
        here.parent.parts = parts
        here = here.parent


def _blocks(element: Element) -> Iterator[str]:
    text: list[str] = []
    for node, done in _walk_parts(element):
        if isinstance(node, str):
            text.append(node)
        elif node.tag in ("br", "img", "wbr"):
            text.append(" " if node.tag == "br" else "")
        elif node.tag not in INLINE:
            yield "".join(text)
            text = []
    yield "".join(text)


def _walk_parts(element: Element) -> Iterator[tuple[Element | str, bool]]:
    stack: list[tuple[Element | str, bool]] = [(element, False)]
    while stack:
        part, done = stack.pop()
        yield part, done
        if not done and isinstance(part, Element):
            stack.append((part, True))
            stack.extend((p, False) for p in reversed(part.parts))


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line."""
    root = read_tree(html)
    _measure(root)
    _drop_doubtful(root)
    _measure(root)
    _pass_points_on(root)
    blocks = (SPACE.sub(" ", unescape(b)).strip() for e in _kept(root) for b in _blocks(e))
    return "\n".join(b for b in blocks if b)


def main_text_column(html: Column) -> Column:
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extracted(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
