"""Main text of web pages by composite text density.

A page is read into a light element tree.  Reader comments, menus, footers and other parts that
name themselves are left out, but for parts that hold the article or most of the text; among the
rest, the subtree with the largest sum of text densities is the article.  The lowest density on its path to the body is the threshold from which
other parts of the page count as text too.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import map_slices, read_table, replace_column

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([A-Za-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes noscript".split())
# Elements that never hold an article's text.
DROPPED = RAW | frozenset("head nav footer aside button select option dialog menu template svg canvas object audio video "
                          "math datalist fieldset input".split())
# Names of such parts in class, id and role.  The last word says what a part is: "cookie-notice" is a
# notice, "notice-period" is not.
PART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification overlay pager pagination popup promo promotion recommended related search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription toolbar topbar widget".split())
REPLY_NAMES = frozenset("comment comments disqus replies".split())
# Words after the name that only say where or how it is shown, or what it lists.
FRAMES = frozenset("area articles bar block body bottom box buttons container content desktop global inner item items left line link links list main "
                   "mobile news page posts primary right row secondary section site slot stories text thread top unit wrap wrapper".split())
# A class with one of these is about the page's layout, not about the element: "has-sidebar", "comments-open".
STATES = frozenset("closed disabled enabled has is no open with without".split())
# Their ids, and those of an article's sections, are made from the words of the heading.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag ends an open element of these kinds, unless one of the stoppers lies between.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_STOPS = frozenset("ul ol dl table article section main body div blockquote aside nav header footer form".split())


@dataclass
class Element:
    tag: str
    parent: Element | None = None
    dropped: bool = False
    needs: float = 0.0  # if not 0, the element is dropped unless it holds more than this share of the text around it
    by_id: bool = False  # only its id says that it is no part of the article
    header: bool = False  # it is named a header
    reply: bool = False  # it is named after reader comments
    parts: list[Element | str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    best: Element | None = None


def _part_names(value: str) -> set[str]:
    """What the words of a class, id or role name the element."""
    found = set()
    for name in value.split():
        words = [w.lower() for w in _NAME_PART.findall(name)]
        while words and words[-1] in FRAMES:
            words.pop()
        if words and not STATES.intersection(words):
            found.add(words[-1])
    return found


def _read_attributes(node: Element, attributes: str) -> None:
    """Note whether the element's attributes say that it is hidden or no part of the article."""
    if not attributes.strip() or node.tag in ("html", "body", "main"):
        return
    sources = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values)
        name = name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display:\s*none", value):
            node.dropped = node.dropped or node.tag != "article"
        elif name in ("class", "id", "role") and node.tag not in INLINE:
            names = _part_names(value)
            node.reply = node.reply or bool(names & REPLY_NAMES)
            if names & PART_NAMES and node.tag != "article":
                node.needs, node.header = 0.5, names & PART_NAMES == {"header"}
            if names & (PART_NAMES | REPLY_NAMES):
                sources.add(name)
    node.by_id = sources == {"id"}


def parse(page: str) -> tuple[Element, list[Element]]:
    """The page's root, and all elements with each before its descendants."""
    root = Element("body")
    order, now, at = [root], root, 0
    while tag := _TAG.search(page, at):
        if tag.start() > at:
            now.parts.append(html.unescape(page[at:tag.start()]))
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            open_one = now
            while open_one is not root and open_one.tag != name:
                open_one = open_one.parent
            if open_one is not root:
                now = open_one.parent
            elif name == "p" or name == "br":
                now.parts.append(" ")
            continue
        if name not in INLINE:
            now = _close_implied(now, root, name)
        new = Element(name, now, name in DROPPED, 0.5 if name == "form" else 0.0)
        _read_attributes(new, tag[3])
        if name == "header":
            inside = now
            while inside is not root and inside.tag not in ("article", "main"):
                inside = inside.parent
            new.dropped, new.needs = inside is root, 0.0
        now.parts.append(new)
        order.append(new)
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            now = new
    now.parts.append(html.unescape(page[at:]))
    return root, order


def _close_implied(now: Element, root: Element, name: str) -> Element:
    """The element that the new block belongs to, after ending what it implies."""
    ended = _ENDS.get(name, ()) or ("p",)
    found = None
    up = now
    while up is not root and up.tag not in _STOPS:
        if up.tag in ended or up.tag == "p":
            found = up
        up = up.parent
    return found.parent if found else now


def _settle_parts(root: Element, order: list[Element]) -> None:
    """Drop reader comments, and forms and named parts, but not those around the article or most of its text."""
    outer: dict[int, Element | None] = {id(root): None}  # the outermost article or main around an element
    kind = "article" if any(node.tag == "article" for node in order) else "main"
    within = {id(root): False}
    for node in order[1:]:
        up = node.parent
        inside = outer[id(up)]
        within[id(node)] = within[id(up)] or node.tag == kind
        if node.by_id and (node.tag in HEADINGS or node.tag == "section" and within[id(up)]):
            node.needs, node.reply = 0.0, False
        node.reply = node.reply or up.reply
        node.dropped = node.dropped or node.reply
        outer[id(node)] = inside or (node if node.tag in ("article", "main") and not node.reply else None)
    found = {tag: [n for n in order if n.tag == tag and not n.reply] for tag in ("article", "main")}
    top = next((tag for tag in ("article", "main") if found[tag]), "body")
    for node in (n for tag in found for n in found[tag] if outer[id(n.parent)] in (None, *found["main"])):
        up = node.parent
        while up is not root:
            up.dropped, up.needs = up.dropped and up.tag in DROPPED, 0.0
            up = up.parent
    if not any(node.needs for node in order):
        return
    around: dict[int, Element] = {id(root): root}  # the nearest article, or what stands for it
    for node in order[1:]:
        around[id(node)] = node if node.tag == top else around[id(node.parent)]
        if node.header and around[id(node)].tag == top != "body":
            node.needs = 0.0
    held = dict.fromkeys(around, 0)  # characters outside links
    for node in reversed(order):
        if not node.dropped and node.tag != "a":
            held[id(node)] += sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str))
            if node.parent:
                held[id(node.parent)] += held[id(node)]
    for node in order:
        if node.needs:
            whole = around[id(node)]
            node.dropped = node.dropped or whole.tag != top or held[id(node)] <= node.needs * held[id(whole)]


def _measure(root: Element, order: list[Element]) -> None:
    """Composite text density of every element, its children's sum, and the best one below it."""
    for node in order:
        if node.parent and node.parent.dropped:
            node.dropped = True
    for node in reversed(order):  # children come before their parents
        if node.dropped:
            continue
        node.chars += sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.link_chars += node.link_chars
            up.tags += node.tags + 1
            up.link_tags += node.link_tags
    page_links = root.link_chars / max(1, root.chars)
    for node in reversed(order):
        if node.dropped:
            continue
        c, links = node.chars, node.link_chars
        if c:
            base = math.log(c / max(1, c - links) * links + page_links * c + math.e)
            node.density = max(0.0, c / max(1, node.tags) * math.log(c / max(1, links) * max(1, node.tags) / max(1, node.link_tags) + 1) / base)
        below = [p for p in node.parts if isinstance(p, Element) and not p.dropped]
        node.density_sum = sum(p.density for p in below) or node.density
        node.best = max([node, *(p.best for p in below)], key=lambda p: p.density_sum)


def _text(top: Element, chosen: set[int]) -> str:
    """Text of the chosen elements in page order; blocks are set apart by one space."""
    pieces: list[str] = []
    stack: list[tuple[Element | str, bool]] = [(top, False)]
    while stack:
        part, inside = stack.pop()
        if isinstance(part, str):
            if inside:
                pieces.append(part)
        elif not part.dropped:
            inside = inside or id(part) in chosen
            if part.tag not in INLINE:
                pieces.append(" ")
                stack.append((" ", True))
            stack += [(p, inside) for p in reversed(part.parts)]
        elif part.tag not in INLINE:
            pieces.append(" ")
    return " ".join("".join(pieces).split())


def main_text(page: str) -> str:
    """The article's text; empty if the page has none."""
    root, order = parse(page)
    _settle_parts(root, order)
    _measure(root, order)
    if not root.chars:
        return ""
    best, threshold = root.best, math.inf
    article, up = None, best
    while up:
        threshold = min(threshold, up.density)
        if up.tag in ("article", "main") and (article is None or up.tag == "article"):
            article = up
        up = up.parent
    if article:
        return _text(root, {id(article)})
    return _text(root, {id(best)} | {id(n.best) for n in order if not n.dropped and n.density >= threshold})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url and text.

    Null and empty pages, and pages without text, give an empty text.  Each input row gives
    one row; other columns are left out.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text"))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            return replace_column(batch, "text", [main_text(page) for page in batch["text"].to_pylist()])

        return apply

    return map_slices(rows, make, rows.schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text and its length in code points for every page."""
    return extract_main_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
