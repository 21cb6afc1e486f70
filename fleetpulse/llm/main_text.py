"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that never hold article text.
UNREAD = {"button", "canvas", "head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea"}
# Elements that surround an article, unless the page has its article in them.
ASIDE = {"aside", "dialog", "footer", "form", "menu", "nav"}
# Words in class, id or role that mark what surrounds an article ...
SURROUNDING = set(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored sponsors promo promos promotion banner banners cookie cookies consent"
    " gdpr notice notices popup modal newsletter subscribe subscription signup nav navbar navigation menu menus breadcrumb breadcrumbs sidebar side footer"
    " masthead comment comments disqus replies related share sharing social widget widgets complementary contentinfo search".split()
)
# ... and words that do not change what such a name says. In other company, as in "side-effects", a word means something else.
NEUTRAL = set("area bar block bottom box button buttons container form global group inner item items left link links list main page post posts primary right secondary section site slot top unit wrap wrapper".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that lay out a text without parting it; they do not make it less dense.
ITEMS = {"dd", "dl", "dt", "li", "ol", "ul"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
UNPARTED = INLINE | ITEMS
# A new element of these kinds ends an open one of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"article", "blockquote", "body", "div", "dl", "main", "ol", "section", "table", "td", "th", "ul"}


def _surrounds(names: str) -> bool:
    """Whether one of these names, taken as a whole, marks surroundings."""
    for name in names.lower().split():
        words = {word for word in re.split(r"[-_\d]+", name) if word}
        if words & SURROUNDING and words <= SURROUNDING | NEUTRAL:
            return True
    return False


class Node:
    """An element with the figures of its subtree: characters, tags, and both again for links."""

    __slots__ = ("articles", "children", "density", "dropped", "headed", "link_chars", "link_tags", "parent", "plain_chars", "sum", "tag", "tags", "text_chars", "unread")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, unread: bool = False):
        self.tag, self.parent, self.dropped, self.unread = tag, parent, dropped or unread, unread
        self.children: list[Node | str] = []

    def survey(self) -> None:
        """Count the characters outside links and the article elements, those of surroundings included; children first."""
        self.plain_chars, self.articles = 0, int(self.tag in {"article", "main"})
        for child in self.children:
            if isinstance(child, str):
                self.plain_chars += len(child.strip())
            elif not child.unread:
                self.plain_chars += child.plain_chars
                self.articles += child.articles
        if self.tag == "a":
            self.plain_chars = 0

    def measure(self) -> None:
        """Fill in the figures, children first. A link's characters do not count towards density."""
        self.text_chars = self.link_chars = self.link_tags = 0
        self.tags, self.sum, self.headed = int(self.tag not in UNPARTED), 0.0, self.tag in HEADINGS
        for child in self.children:
            if isinstance(child, str):
                self.text_chars += len(child.strip())
            elif not child.dropped:
                self.text_chars += child.text_chars
                self.link_chars += child.link_chars
                self.tags += child.tags
                self.link_tags += child.link_tags
                self.sum += child.density
                self.headed |= child.headed
        if self.tag == "a":
            self.link_chars, self.link_tags = self.text_chars, self.tags
        self.density = (self.text_chars - self.link_chars) / max(1, self.tags - self.link_tags)


class PageTree(HTMLParser):
    """The elements of a page, nested as browsers do it for unclosed paragraphs, list items and cells."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html", None, False)
        self.order: list[Node] = [self.root]

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the nearest open element of these kinds, unless one of ``within`` lies between."""
        node = self.node
        while node.parent is not None and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent is not None:
            self.node = node.parent

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in {"html", "body"}:
            return
        if tag not in INLINE:
            self._close({"p"}, CONTAINERS)
        if tag in ENDS:
            self._close(ENDS[tag], CONTAINERS - ENDS[tag])
        names = " ".join(value or "" for name, value in attributes if name in {"class", "id", "role"})
        hidden = any(name == "hidden" for name, _ in attributes)
        within_article = any(node.tag in {"article", "main"} for node in self._open())
        dropped = tag in ASIDE or (tag == "header" and not within_article) or (tag not in {"article", "main"} and _surrounds(names))
        node = Node(tag, self.node, dropped, tag in UNREAD or hidden)
        self.node.children.append(node)
        self.order.append(node)
        if tag not in VOID:
            self.node = node

    def _open(self) -> Iterator[Node]:
        node: Node | None = self.node
        while node is not None:
            yield node
            node = node.parent

    def handle_endtag(self, tag: str) -> None:
        if tag not in {"html", "body"} and tag not in VOID and any(node.tag == tag for node in self._open()):
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        self.node.children.append(data)


def _keep_wrappers(root: Node) -> None:
    """Keep elements that look like surroundings but hold the article: page-wide forms, or wrappers named after a sidebar.

    As long as what is left has neither an article element nor half of the page's text outside links (a tenth, if the
    main heading is there), the largest dropped element with an article element, or with most of that text, is taken back.
    """
    rest, share, marked, stack = 0, 2, [], [root]
    while True:
        while stack:
            node = stack.pop()
            if node.tag in {"article", "main"} and node.plain_chars:
                return
            if node.tag == "h1":
                share = 10
            for child in node.children:
                if isinstance(child, str):
                    rest += len(child.strip())
                elif child.dropped:
                    marked += [] if child.unread else [child]
                elif child.tag != "a":
                    stack.append(child)
        holders = [node for node in marked if node.articles or 2 * node.plain_chars > root.plain_chars]
        if not holders or share * rest >= root.plain_chars:
            return
        wrapper = max(holders, key=lambda node: node.plain_chars)
        wrapper.dropped = False
        marked.remove(wrapper)
        stack.append(wrapper)


def _chosen(root: Node) -> set[int]:
    """The subtree with the largest sum of child densities, and what lies beside its path at no less than the path's density.

    Headings beside the path belong to the text too, and later sections with a heading that are not mostly links. An
    article element on the path is taken as a whole.
    """
    best, stack = root, [root]
    while stack:
        node = stack.pop()
        if node.sum > best.sum:
            best = node
        stack += [child for child in node.children if isinstance(child, Node) and not child.dropped]
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    chosen = {id(best)}
    for below, above in pairwise(path):
        later = False
        for x in above.children:
            if isinstance(x, Node) and not x.dropped:
                section = later and x.headed and 2 * x.link_chars < x.text_chars
                if x.density >= (1 if section or x.tag in HEADINGS else max(threshold, 1)):
                    chosen.add(id(x))
                later |= x is below
    return chosen | {id(node) for node in path if node.tag in {"article", "main"}}


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, each with single spaces, joined by an empty line."""
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    for node in reversed(tree.order):
        node.survey()
    _keep_wrappers(tree.root)
    for node in reversed(tree.order):
        node.measure()
    chosen = _chosen(tree.root)

    blocks: list[list[str]] = [[]]
    stack: list[tuple[Node | str | None, bool]] = [(tree.root, False)]
    while stack:
        node, inside = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            if inside:
                blocks[-1].append(node)
        elif node.tag == "br":
            blocks[-1].append(" ")
        elif not node.dropped:
            inside = inside or id(node) in chosen
            border = [] if node.tag in INLINE else [(None, False)]
            stack += [*border, *((child, inside) for child in reversed(node.children)), *border]
    texts = (" ".join("".join(block).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html) for html in batch.column("html").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of every page and its length ``n_chars``.

    Surroundings that name themselves (navigation, footers, forms, adverts, comments ...) are left out, unless the page
    has its article in them; among the rest the subtree with the largest sum of child text densities is the article, a density being the characters
    outside links per tag. Null and empty pages, and pages without text, give an empty text. Broken markup is
    read as browsers do. Repeated rows each get a result; other columns are ignored.
    """
    texts = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    schema = f"page_id {texts.schema['page_id'].dataType.simpleString()}, url string, text string"
    return texts.mapInArrow(_extract, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
