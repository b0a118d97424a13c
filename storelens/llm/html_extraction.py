"""Main text of web pages by scoring the page's element tree.

Every paragraph earns points for its length and its commas and hands them to
its ancestors, less with each step up. Points count for less where much of the
text is links, and for a tenth where class names speak of menus, adverts or
comments. The container with the most points holds the article; its siblings
stay if they score nearly as well.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
                  "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary "
                  "table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NOT_TEXT = frozenset("head script style noscript template nav footer aside form button select textarea dialog menu "
                     "iframe object svg canvas audio video".split())
#: Names in class, id and role that mark what is not the article, as whole words.
NOT_ARTICLE = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisements?|advertising|sponsor(ed)?|promo(tion)?s?|banner|cookies?|consent|notices?|"
    r"alert|popup|modal|overlay|sidebar|side-bar|complementary|nav(bar|igation)?|menu|breadcrumbs?|toolbar|pagination|"
    r"pager|footer|contentinfo|masthead|site-header|page-header|comments?|comment-list|disqus|respond|reply|replies|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|subscription|signup|login|search)(?![a-z])")
#: Class names of articles; beside them, others only say what the article is about.
ARTICLE = frozenset("article content entry entry-content hentry main main-content post post-content story".split())
MARKED = 0.1  # what a point is worth outside an element whose names speak against it
MIN_MARKED = 1.0  # points that such an element needs to be taken for the article
WHOLE = frozenset(("html", "body", "main", "article"))
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SCOPE = frozenset("ul ol dl table html body article section div main aside nav header footer form td th".split())


class Node:
    """An element; ``parts`` holds its texts and child elements in page order."""

    __slots__ = ("tag", "parent", "parts", "drop", "marked", "score", "chars", "linked")

    def __init__(self, tag: str, parent: Node | None, drop: bool = False, marked: bool = False):
        self.tag, self.parent, self.drop, self.marked = tag, parent, drop, marked
        self.parts: list[str | Node] = []
        self.score, self.chars, self.linked = 0.0, 0, 0


class Tree(HTMLParser):
    """Builds the tree; unclosed and misnested tags end where browsers end them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.marked: list[Node] = []
        last = html.rfind("<")
        if last > html.rfind(">") and re.match(r"<[a-zA-Z/!?]", html[last:]):
            html = html[:last]  # the page ends inside a tag
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCK:
            self._end("p", SCOPE)
        for other in CLOSED_BY.get(tag, ()):
            self._end(other, SCOPE - {"td", "th"} if tag == "tr" else SCOPE - {tag})
        given = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")}
        names = f"{given.get('class', '')} {given.get('id', '')} {given.get('role', '')}".replace("_", "-")
        drop = (tag in NOT_TEXT or "hidden" in given or given.get("aria-hidden") == "true"
                or tag == "header" and not self._inside("article", "main"))
        marked = tag not in WHOLE and NOT_ARTICLE.search(names) is not None and ARTICLE.isdisjoint(names.split())
        node = Node(tag, self.at, drop, marked)
        if marked:
            self.marked.append(node)
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash of <div/> means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end(tag, frozenset() if tag in BLOCK else BLOCK - {"p"})

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)

    def _inside(self, *tags: str) -> bool:
        node = self.at
        while node and node.tag not in tags:
            node = node.parent
        return node is not None

    def _end(self, tag: str, within: frozenset[str]) -> None:
        node = self.at
        while node.parent and node.tag != tag and node.tag not in within:
            node = node.parent
        if node.tag == tag and node.parent:
            self.at = node.parent


def _walk(top: Node):
    """Texts under ``top`` with their element, in page order; None where a block begins or ends.

    Keeps its own stack, as pages may nest deeper than Python calls can.
    """
    stack: list = [(top, iter(top.parts))]
    while stack:
        node, rest = stack[-1]
        for part in rest:
            if isinstance(part, str):
                yield node, part
            elif part.tag == "br":
                yield node, " "
            elif not part.drop:
                if part.tag in BLOCK:
                    yield part, None
                stack.append((part, iter(part.parts)))
                break
        else:
            stack.pop()
            if node.tag in BLOCK:
                yield node, None


def _score(root: Node) -> Node:
    """Pass every paragraph's points to its ancestors; return the best container."""
    seen: list[Node] = []

    def give(block: Node, text: str, linked: int) -> None:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        node, share, weight = block, 1.0, 1.0
        if block.tag in ("p", "pre", *HEADINGS) and block.parent:
            node, weight = block.parent, MARKED if block.marked else 1.0
        while node:
            weight *= MARKED if node.marked else 1.0
            if not node.chars:
                seen.append(node)
            node.score += points * share * weight
            node.chars += len(text) * weight
            node.linked += linked * weight
            node, share = node.parent, share * 0.5

    block, texts, linked = root, [], 0
    for node, text in _walk(root):
        if text is None:
            if joined := " ".join("".join(texts).split()):
                give(block, joined, min(linked, len(joined)))
            block, texts, linked = node, [], 0
        else:
            at = node
            while at and at.tag != "a" and at.tag not in BLOCK:
                at = at.parent
            linked += len(text) if at and at.tag == "a" else 0
            texts.append(text)
            block = at if at and at.tag in BLOCK else block
    for node in seen:
        node.score *= 1 - node.linked / node.chars
    return max(seen, key=lambda n: n.score, default=root)


def _loose(parent: Node) -> list[Node]:
    """The elements in ``parent``; text between them, unless most of it is links, as paragraphs."""
    found: list[Node] = []
    for inline, parts in groupby(parent.parts, lambda x: isinstance(x, str) or x.tag not in BLOCK):
        if not inline:
            found += parts
            continue
        run = Node("p", parent)
        run.parts = list(parts)
        texts = [(len(text.strip()), node) for node, text in _walk(run) if text]
        linked = sum(size for size, node in texts if node.tag == "a")
        if 2 * linked <= sum(size for size, _ in texts):
            found.append(run)
    return found


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    if not html:
        return ""
    tree = Tree(html)
    best = _score(tree.root)
    around, node = set(), best
    while node:
        around.add(node)
        node = node.parent
    if best.score < MIN_MARKED and any(n.marked for n in around):
        return ""
    for node in tree.marked:
        node.drop |= node not in around
    # A part of an article stands for the whole article.
    node = best
    while node:
        if node.tag in ("article", "main"):
            best = node
        node = node.parent
    kept = [best]
    if best.parent and best.tag not in ("article", "main"):
        kept = [n for n in _loose(best.parent) if not n.drop
                and (n is best or n.score >= max(3, 0.2 * best.score) or n.tag in HEADINGS
                     or n.tag == "p" and n.parent.score >= 0.2 * best.score)]
    lines, texts = [], []
    for top in kept:
        for node, text in [*_walk(top), (top, None)]:
            if text is not None:
                texts.append(text)
            elif joined := " ".join("".join(texts).split()):
                lines.append(joined)
                texts = []
            else:
                texts = []
    return "\n".join(lines)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page, and ``n_chars``, its length.

    Null and empty pages give an empty text. Columns of ``pages`` with these
    names are replaced; all others stay, and so do repeated rows.
    """
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn("text", extract(html_col)).withColumn("n_chars", F.length("text").cast("long"))
