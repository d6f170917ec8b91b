"""Main text of web pages by scoring the containers of their element tree.

Each paragraph earns points for its length and its commas and passes them to its
ancestors, less with every level.  A container's points are discounted by the
share of its text that stands in links.  The best container and those of its
siblings that look like part of the article are kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup or never shown as text.
OPAQUE = set("script style title textarea noscript template iframe svg math object canvas audio video select".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr del".split()
)
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("ul ol dl table tbody thead tfoot article section div body html main blockquote".split())
ASIDE = set("nav footer aside form menu dialog button".split())
ASIDE_ROLES = set("navigation banner complementary contentinfo search form alert alertdialog dialog menu menubar".split())
#: Words in class or id that mark page furniture, adverts and reader comments.
ASIDE_WORDS = set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar
    navigation breadcrumb breadcrumbs masthead footer comment comments disqus cookie cookies consent gdpr notice notices
    popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended
    widget toolbar pagination pager search hidden""".split()
)
#: Those of them that mark running text of its own, which can outweigh a short article.
OTHER_TEXT = set("comment comments disqus cookie cookies consent gdpr popup modal overlay newsletter subscribe subscription signup login hidden".split())
ARTICLE = {"article", "main"}
#: A block longer than this is running text.
PROSE_CHARS = 80


class Node:
    __slots__ = ("tag", "parent", "aside", "inside", "points", "passed", "chars", "linked", "longest", "mark", "held", "titled", "chosen")

    def __init__(self, tag: str, parent: Node | None, mark: str = "", inside: bool = False):
        self.tag, self.parent, self.mark, self.inside = tag, parent, mark, inside
        self.aside = mark == "aside" or parent is not None and parent.aside
        self.points, self.passed, self.chars, self.linked, self.longest, self.held = 0.0, 0.0, 0, 0, 0, 0.0
        self.titled = self.chosen = False

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def _mark(tag: str, attributes: str, inside: bool) -> str:
    """"aside" for page furniture, "wrapper" or "other text" for what is furniture unless it holds the article, or "".

    ``inside``: the element stands in an article, whose own header counts as text.
    """
    if tag in ASIDE - {"form"} or tag == "header" and not inside:
        return "aside"
    plain = "wrapper" if tag == "form" else ""
    if not attributes or tag in ("html", "body", "main"):
        return plain
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    words = re.findall(r"[a-z]+", f"{found.get('class', '')} {found.get('id', '')}".lower())
    hidden = found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")) or re.search(r"(?:^|\s)hidden(?:\s|/|$)", ATTRIBUTE.sub("", attributes))
    if hidden or found.get("role", "").lower() in ASIDE_ROLES - {"form"}:
        return "aside"
    if not OTHER_TEXT.isdisjoint(words):
        return "other text"
    return "wrapper" if found.get("role", "").lower() == "form" or not ASIDE_WORDS.isdisjoint(words) else plain


def _article_blocks(blocks: list[tuple[Node, str, int]], nodes: list[Node]) -> list[tuple[Node, str]]:
    """The blocks outside page furniture, with their points given to the elements around them.

    A form or a marked wrapper that holds most of the page's points is no furniture;
    one marked as other text must also hold the page's title or main element.
    ``nodes`` has parents before their children, so one pass over it carries sums up or
    marks down, however deep the page is nested.
    """
    earned = [1 + text.count(",") + min(len(text) / 100, 3) for _, text, _ in blocks]
    for (node, text, linked), points in zip(blocks, earned):
        node.held += points * (1 - min(linked, len(text)) / len(text))
    for node in reversed(nodes[1:]):
        node.parent.held += node.held
    total = nodes[0].held
    for node in nodes:
        furniture = node.mark and not (2 * node.held > total and (node.mark == "wrapper" or node.titled))
        node.aside = bool(furniture) or node.parent is not None and node.parent.aside
    out = []
    for (node, text, linked), points in zip(blocks, earned):
        if node.aside:
            continue
        out.append((node, text))
        node.chars += len(text)
        node.linked += min(linked, len(text))
        node.longest = max(node.longest, len(text))
        node.passed += points
        if node.tag not in ("p", "pre", "li", "td", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote"):
            node.points += points  # loose text is a paragraph of its container
    for node in reversed(nodes[1:]):
        up = node.parent
        up.chars += node.chars
        up.linked += node.linked
        up.longest = max(up.longest, node.longest)
        up.points += node.passed
        up.passed += node.passed / 2  # the next level gets half
    return out


def text_blocks(page: str) -> tuple[list[tuple[Node, str]], list[Node]]:
    """The page's blocks of text in order, each with the element that holds it, and all elements; page furniture is left out."""
    at = root = Node("html", None)
    nodes, opened = [root], Counter()
    blocks, parts, linked, links, pos = [], [], 0, 0, 0

    def flush():
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((at, text, linked))
        parts, linked = [], 0

    def leave(node: Node):
        """Close the open elements up to and with ``node``."""
        nonlocal at
        while at is not root:
            opened[at.tag] -= 1
            last, at = at, at.parent
            if last is node:
                break

    while pos < len(page):
        m = MARKUP.search(page, pos)
        text = page[pos : m.start() if m else len(page)]
        if text and not at.aside:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if links else 0
        if not m:
            break
        pos = m.end()
        tag = (m[2] or m[5] or "").lower()
        closing, attributes = m[1] or m[4], m[3] or m[6] or ""
        if not tag:
            continue
        if not closing and tag in OPAQUE:
            if tag in ("svg", "math") and attributes.endswith("/"):
                continue
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, pos)
            pos = end.end() if end else len(page)
            continue
        if tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            if tag == "br" or tag == "img":
                parts.append(" ")
            continue
        flush()
        if closing:
            if opened[tag]:
                node = at
                while node.tag != tag:
                    node = node.parent
                leave(node)
        elif tag not in VOID:
            shut, node, last = CLOSES_ITSELF.get(tag, set()), at, None
            while node and any(opened[t] for t in ("p", *shut)) and node.tag not in SCOPES - shut:
                last = node if node.tag == "p" or node.tag in shut else last
                node = node.parent
            if last:
                leave(last)
            inside = at.inside or tag in ARTICLE
            if not attributes.endswith("/"):
                at = node = Node(tag, at, _mark(tag, attributes, inside), inside)
                nodes.append(node)
                opened[tag] += 1
                while node and tag in ("h1", "main") and not node.titled:
                    node.titled, node = True, node.parent
            links = 0
    flush()
    return _article_blocks(blocks, nodes), nodes


def main_text(page: str | None) -> str:
    """The article's blocks joined by line breaks; empty where the page has no text."""
    blocks, nodes = text_blocks(page or "")
    if not blocks:
        return ""
    best = max((n for n in nodes if n.chars), key=lambda n: n.score() * (1.5 if n.tag in ARTICLE else 1))
    node = best
    while node:  # an article's title and lead may stand beside the container of its body
        best = node if node.tag in ARTICLE else best
        node = node.parent

    def goes_along(node: Node) -> bool:
        """Whether a sibling of the best container is part of the article: its title, or running text with few links."""
        if node.linked >= 0.25 * node.chars:
            return False
        return node.tag in ("h1", "h2") or node.longest > PROSE_CHARS or node.tag != "p" and node.score() >= best.score() / 5

    for node in nodes:
        beside = best.tag not in ARTICLE and node.parent is best.parent and goes_along(node)
        menu = best.tag not in ARTICLE and node.parent is best and node.tag in ("div", "ul", "section") and node.linked == node.chars
        node.chosen = node is best or beside or node.parent is not None and node.parent.chosen and not menu
    return "\n".join(text for node, text in blocks if node.chosen)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) for every row.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one line break in page order.  ``text`` is
    empty where the html is null or holds no text; nothing is cut short.
    """

    @arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    found = pages.select(F.col(id_col), F.col(url_col), run(F.col(html_col).cast("string")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
