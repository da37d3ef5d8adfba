"""Main text of web pages by composite text density.

Running text has many characters per tag and few of them in links.  Every node
of a page gets that density, adjusted for links; the densities of a node's
children add up to its density sum, and the node with the largest sum holds the
article.  The threshold taken from the densities on its path to the body decides how much of
its surroundings belongs to it.

Scripts and the like take no part.  Neither do menus, forms, comments and other surroundings, known
by their element or by their class and id names, unless the article itself lies inside.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that never hold article text.
_SKIP = frozenset("head script style noscript template button select textarea iframe object svg canvas".split())
# Of these, elements whose content is not markup.
_RAW = frozenset("script style textarea title iframe noscript".split())
# Elements that surround articles, or, on some pages, hold one.
_ASIDE = frozenset("nav header footer aside form dialog menu".split())
# Class, id and role names of parts that are not the article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements sponsored promo banner cookie cookies consent notice gdpr "
    "newsletter subscribe popup modal sidebar menu navbar nav navigation breadcrumb breadcrumbs footer comment comments "
    "disqus respond replies share sharing social related recommended widget contentinfo complementary search".split()
)
# Those of them that an article element has when it is a reader's comment.
_COMMENT_WORDS = frozenset("comment comments respond replies".split())
# Words that may stand beside one of these in a name, as in "site-footer"; any other word changes its meaning.
_PLAIN_WORDS = frozenset(
    "site page global main primary secondary left right top bottom box bar list area section block container wrapper "
    "wrap inner body text form links link buttons item items posts thread slot unit overlay message".split()
)
_MOST = 0.9  # share of a page's text that makes a part the page itself
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Start tags that end an open element of the listed names.
_CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",),
}

# A tag ends at the page's end at the latest, so that no part of a page is read twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")


class Node:
    """An element with what its subtree holds: characters, tags, and those of links."""

    __slots__ = ("name", "parent", "children", "chars", "tags", "link_chars", "link_tags", "skip", "density", "aside", "has_article")

    def __init__(self, name: str, parent: Node | None, skip: bool):
        self.name, self.parent, self.skip = name, parent, skip
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.aside = self.has_article = False


def _is_aside(name: str, attributes: str) -> bool:
    """Whether an element's own name, class, id or role says that it is not the article."""
    if name in _ASIDE:
        return True
    if name in ("html", "body", "main") or not attributes:
        return False
    marks = _COMMENT_WORDS if name == "article" else _ASIDE_WORDS
    names = (_WORDS.findall(x) for values in _NAMES.findall(attributes) for x in "".join(values).lower().split())
    return any(not marks.isdisjoint(words) and (marks | _PLAIN_WORDS).issuperset(words) for words in names)


def parse(page: str) -> Node:
    """The page's elements as a tree.  Open elements end where HTML lets their end tag be left out."""
    root = Node("body", None, False)
    at, place = root, 0
    is_open: Counter = Counter()  # open elements by name

    def close_to(node: Node) -> Node:
        up = at
        while up is not node:
            is_open[up.name] -= 1
            up = up.parent
        return node

    while m := _MARKUP.search(page, place):
        if m.start() > place and not at.skip:
            at.children.append(html.unescape(page[place : m.start()]))
        place = m.end()
        name = (m[2] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if m[1]:
            if is_open[name] > 0:
                up = at
                while up.name != name:
                    up = up.parent
                at = close_to(up.parent)
            continue
        ends = _CLOSES.get(name, ()) or (("p",) if name in _BLOCKS else ())
        if any(is_open[x] > 0 for x in ends):
            up = at
            while up and up.name not in ends and (up.name == "p" or up.name not in _BLOCKS) and not up.skip:
                up = up.parent
            if up and up.parent and up.name in ends:
                at = close_to(up.parent)
        node = Node(name, at, at.skip or name in _SKIP)
        node.aside = _is_aside(name, m[3])
        at.children.append(node)
        if name in _RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, place)
            place = end.end() if end else len(page)
        elif name not in _VOID and not m[3].endswith("/"):
            at = node
            is_open[name] += 1
    if not at.skip:
        at.children.append(html.unescape(page[place:]))
    _leave_out_asides(root)
    return root


def _leave_out_asides(root: Node) -> None:
    """Skips what is marked as no article, unless it holds one or nearly all of the page's text."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        inner = [x for x in node.children if isinstance(x, Node) and not x.skip]
        node.chars = sum(len(x) - x.count(" ") for x in node.children if isinstance(x, str)) + sum(x.chars for x in inner)
        node.has_article = any(x.has_article or (x.name in ("article", "main") and not x.aside) for x in inner)
    for node in nodes:
        whole_page = node.chars >= _MOST * root.chars and not root.has_article
        node.skip = node.skip or node.parent is not None and (
            node.parent.skip or (node.aside and not node.has_article and not whole_page)
        )


def _in_order(root: Node) -> list[Node]:
    """Nodes that may hold article text, parents first."""
    nodes, todo = [], [root]
    while todo:
        node = todo.pop()
        nodes.append(node)
        todo.extend(x for x in node.children if isinstance(x, Node) and not x.skip)
    return nodes


def _densities(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        own = sum(len("".join(x.split())) for x in node.children if isinstance(x, str))
        inner = [x for x in node.children if isinstance(x, Node) and not x.skip]
        node.chars = own + sum(x.chars for x in inner)
        node.tags = len(inner) + sum(x.tags for x in inner)
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        else:
            node.link_chars = sum(x.link_chars for x in inner)
            node.link_tags = sum(x.link_tags for x in inner)
    body = nodes[0]
    for node in nodes:
        if node.chars:
            free = max(node.chars - node.link_chars, 1)
            links, tags = max(node.link_chars, 1), max(node.tags, 1)
            base = math.log(
                node.chars / free * node.link_chars + body.link_chars / body.chars * node.chars + math.e
            )
            ratio = node.chars / links * tags / max(node.link_tags, 1)
            node.density = node.chars / tags * math.log(max(ratio, 1.0) + 1e-9) / max(math.log(base + 1e-9), 1.0)


def article(root: Node) -> Node:
    """The subtree with the largest density sum, widened while the next level up is as dense as the threshold."""
    nodes = _in_order(root)
    _densities(nodes)
    total = lambda n: sum(x.density for x in n.children if isinstance(x, Node) and not x.skip) or n.density
    best = max(nodes, key=total)
    path, up = [], best
    while up:
        path.append(up)
        up = up.parent
    threshold = min(n.density for n in path)
    while best.parent and best.name not in ("article", "main") and best.parent.density > threshold:
        best = best.parent
    return best


def blocks(node: Node) -> list[str]:
    """Texts of a subtree's blocks in page order, white space made single; parts that are no article text left out."""
    out, run = [], []

    def close() -> None:
        if text := " ".join("".join(run).split()):
            out.append(text)
        run.clear()

    todo: list[Node | str | None] = [node]
    while todo:
        x = todo.pop()
        if x is None:
            close()
        elif isinstance(x, str):
            run.append(x)
        elif x.name == "br":
            run.append(" ")
        elif not x.skip:
            if x.name in _BLOCKS:
                close()
                todo.append(None)
            todo.extend(reversed(x.children))
    close()
    return out


def main_text(page: str | None) -> str:
    """The article of a page, one block per line; empty for a page without text."""
    if not page:
        return ""
    return "\n".join(blocks(article(parse(page))))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page's main text.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    A NULL or empty page gives the empty text.  One row per input row.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(x.as_py()) for x in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(texts, "page_id bigint, url string, text string, n_chars bigint")
