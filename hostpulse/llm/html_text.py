"""Main text of web pages by minimum-cut labelling of their blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.llm.common import map_texts
from hostpulse.sources.tables import read_table

# Elements without readable text, skipped with all that they hold. The first ones run to the end of the page if they are never closed.
RAW_TEXT = frozenset("script style title textarea iframe".split())
UNREAD = RAW_TEXT | frozenset("noscript template svg math object select".split())
CLOSED = {name: re.compile(rf"</{name}\s*>", re.I) for name in UNREAD}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^\"'>]|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that end an open one of the same group.
ENDS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
# Elements that speak for the article or against it, and the same for words in classes, ids and roles.
ARTICLE = frozenset("article main".split())
ASIDE = frozenset("nav aside footer form button dialog menu fieldset".split())
ARTICLE_WORDS = frozenset("article main content post entry story".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disclaimer discussion "
    "footer form header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion related replies "
    "reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription tags toolbar widget".split()
)
# Class names such as content-sidebar-wrap or has-sidebar describe a layout, not what the element is.
LAYOUT_ENDS = frozenset("wrap wrapper container layout grid row inner".split())
LAYOUT_STARTS = frozenset("has with no without".split())
# Weights of the block classifier, in natural log-odds, and of the smoothness edges. A name alone is weak enough
# for a block's length and neighbours to outweigh it.
BIAS, PER_DOUBLING, LINKS, IN_ARTICLE, IN_ASIDE, NAMED_ASIDE = -1.0, 0.5, -4.0, 4.0, -12.0, -4.0
# Log-odds from which a block counts as running text, and what they add to short blocks in the same container.
RUNNING_TEXT, BESIDE_TEXT = 0.5, 2.0
NEIGHBOURS, SIBLINGS = 1.0, 0.5


@dataclass(slots=True)
class Element:
    """An open element, with what its ancestors and itself say: in an article, in an aside, in a link.

    ``named`` tells whether a class, id or role calls it an aside: 0 for no, 1
    if that was said before the page's first article, 2 if after.
    """

    name: str
    parent: Element | None
    depth: int
    article: bool
    aside: bool
    named: int
    link: bool


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, in the element ``parent``."""

    text: str
    linked: int
    parent: Element


def _names_aside(label: str, in_article: bool) -> bool:
    """Whether a class, id or role says that its element is no part of the main text."""
    words = [w for w in re.split(r"[^a-z]+", label) if w]
    against = ASIDE_WORDS.intersection(words)
    if in_article:
        # A header inside an article holds its headline.
        against = against - {"header"}
    if not against or words[0] in LAYOUT_STARTS:
        return False
    return words[-1] not in LAYOUT_ENDS or ARTICLE_WORDS.isdisjoint(words)


def _opened(name: str, attributes: str, parent: Element, begun: bool) -> Element:
    """A new element in ``parent``; ``begun`` tells whether the page has had an article or main element."""
    labels = [label for found in ATTRIBUTE.findall(attributes) for label in "".join(found).lower().split()] if attributes else []
    # The classes of a body tell what kind of page it is, not what it holds.
    article = name in ARTICLE or name not in ("html", "body") and any(not ARTICLE_WORDS.isdisjoint(re.split(r"[^a-z]+", label)) for label in labels)
    # A header inside an article holds its headline; elsewhere it is the site's.
    aside = parent.aside or name in ASIDE or (name == "header" and not parent.article)
    named = parent.named
    if name == "main" or (name == "article" and named == 1):
        # What holds the page's first article is a frame around it, whatever its name.
        named = 0
    elif name not in ("html", "body", "article") and any(_names_aside(label, parent.article) for label in labels):
        named = max(named, 1 + begun)
    return Element(name, parent, parent.depth + 1, parent.article or article, aside, named, parent.link or name == "a")


def blocks_of(html: str) -> list[Block]:
    """The blocks of text in a page, in order, with references decoded and white space joined."""
    at = root = Element("", None, 0, False, False, 0, False)
    blocks: list[Block] = []
    run: list[tuple[str, bool]] = []
    place = root
    begun = False

    def flush() -> None:
        text = " ".join("".join(t for t, _ in run).split())
        if text:
            blocks.append(Block(text, sum(len(t.strip()) for t, linked in run if linked), place))
        run.clear()

    # Open elements by name, so that a closing tag without an opening one is passed over at once.
    opened: Counter[str] = Counter()
    never_closed: set[str] = set()

    def climb(to: Element) -> Element:
        element = at
        while element is not to:
            opened[element.name] -= 1
            element = element.parent
        return to

    end = 0
    while token := TOKEN.search(html, end):
        if token.start() > end:
            if not run:
                place = at
            run.append((unescape(html[end : token.start()]), at.link))
        end = token.end()
        closing, name, attributes = token.groups()
        if name is None:
            continue
        name = name.lower()
        if name in UNREAD:
            if not closing and name not in never_closed and not (name in ("svg", "math") and attributes.endswith("/")):
                close = CLOSED[name].search(html, end)
                if close:
                    end = close.end()
                elif name in RAW_TEXT:
                    end = len(html)
                else:
                    never_closed.add(name)
            continue
        if name == "br":
            run.append((" ", False))
        if name not in INLINE and name != "br":
            flush()
        if closing:
            if opened[name]:
                open_element = at
                while open_element.name != name:
                    open_element = open_element.parent
                at = climb(open_element.parent)
        elif name not in VOID:
            ended = ENDS.get(name)
            if ended:
                open_element = at
                while open_element.name in INLINE:
                    open_element = open_element.parent
                if open_element.name in ended.split():
                    at = climb(open_element.parent)
            at = _opened(name, attributes, at, begun)
            opened[name] += 1
            begun = begun or (name in ARTICLE and not at.aside)
    if end < len(html):
        if not run:
            place = at
        run.append((unescape(html[end:]), at.link))
    flush()
    return blocks


def log_odds(block: Block) -> float:
    """The classifier's log-odds that a block belongs to the main text."""
    place = block.parent
    odds = BIAS + PER_DOUBLING * log2(1 + block.text.count(" ")) + LINKS * min(1.0, block.linked / len(block.text))
    if place.aside:
        return odds + IN_ARTICLE * place.article + IN_ASIDE
    # An aside inside an article is no longer a part of it.
    return odds + (NAMED_ASIDE if place.named else IN_ARTICLE * place.article)


def _container(element: Element) -> Element:
    """The element that holds a block's own one, past inline elements."""
    while element.parent is not None and element.name in INLINE:
        element = element.parent
    return element.parent or element


def _beside_text(blocks: list[Block], odds: list[float]) -> list[float]:
    """``odds``, higher for short blocks in an element that holds running text: the headline and lists of an article without an article tag."""
    textual = {id(_container(b.parent)) for b, o in zip(blocks, odds) if o >= RUNNING_TEXT and _container(b.parent).name not in ("", "html", "body")}
    raised = []
    for block, o in zip(blocks, odds):
        # Lists and headings lie at most a few elements below the text's container.
        element = block.parent
        for _ in range(4):
            if element is None or id(element) in textual:
                break
            element = element.parent
        plain = not (block.parent.aside or block.parent.named or block.linked or element is None or id(element) not in textual)
        raised.append(o + BESIDE_TEXT if plain and o < RUNNING_TEXT else o)
    return raised


def _steps_apart(a: Element, b: Element) -> int:
    """Elements between two places in the page's tree, by way of their nearest common ancestor."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def source_side(capacities: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A positive capacity ties a node to the source and a negative one to the
    sink; ``edges`` are undirected. The maximum flow is found by Dinic's method.
    """
    n = len(capacities)
    source, sink = n, n + 1
    to: list[int] = []
    left: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, forth: float, back: float) -> None:
        for x, y, capacity in ((a, b, forth), (b, a, back)):
            out[x].append(len(to))
            to.append(y)
            left.append(capacity)

    for i, c in enumerate(capacities):
        connect(*((source, i) if c >= 0 else (i, sink)), abs(c), 0.0)
    for a, b, c in edges:
        connect(a, b, c, c)

    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = [source]
        for a in queue:
            for e in out[a]:
                if left[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried = [0] * (n + 2)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(left[e] for e in path)
                for e in path:
                    left[e] -= flow
                    left[e ^ 1] += flow
                at, path = source, []
            elif tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if left[e] > 1e-9 and level[to[e]] == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    tried[at] += 1
            elif path:
                at = to[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(html: str) -> str:
    """The main text of a page, one line per block; empty if there is none.

    Blocks are nodes of a graph. The classifier's odds tie each to the article
    or to the rest, and edges tie it to the next block, the more tightly the
    closer they are in the page's tree, and to the next one in the same
    container. The cheapest cut labels all blocks at once.
    """
    blocks = blocks_of(html)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOURS / (1 + _steps_apart(blocks[i - 1].parent, block.parent))))
        container = id(_container(block.parent))
        if container in last:
            edges.append((last[container], i, SIBLINGS))
        last[container] = i
    kept = source_side(_beside_text(blocks, [log_odds(b) for b in blocks]), edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(id, text)`` for every row of ``pages``: the main text of its whole HTML.

    Null and empty pages have an empty text. Repeated rows and null ids are
    treated like any others; an empty table gives an empty result.
    """
    return map_texts(pages, id_col, html_col, lambda pages: [[main_text(p) for p in pages]], "text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    found = extract_text(pages, "page")
    return found.select("id.page_id", "id.url", "text", F.char_length("text").cast("long").alias("n_chars"))
