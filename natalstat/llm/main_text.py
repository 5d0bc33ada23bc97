"""The main text of web pages, by boosted trees over the nodes of their document tree.

Each block of a page (a paragraph, list, section and so on) is described by the density of text,
links and tags below it, by the words in its attributes and those around it, by its depth and by how
it compares with its siblings. Boosted trees, trained here on invented pages, say how likely it is
part of the article. Decoding chooses the likeliest set of blocks in which a block is kept only if
all blocks around it are, so no choice contradicts another.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.llm.batches import slices
from natalstat.llm.boosting import BoostedTrees

_tags = lambda text: frozenset(text.split())
VOID = _tags("area base br col embed hr img input link meta param source track wbr")
BLOCKS = _tags(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address details summary header footer nav aside center hr"
)
# What never is text to read. A head needs no place here: all that may stand in it does.
SILENT = _tags("title script style noscript template iframe object svg annotation annotation-xml canvas audio video form button select option textarea input label fieldset dialog")
CLOSES_PARAGRAPH = BLOCKS - _tags("td th tr tbody thead tfoot caption html body summary")
SAME_CLOSES = {"li": _tags("ul ol"), "dt": _tags("dl"), "dd": _tags("dl"), "tr": _tags("table"), "td": _tags("tr"), "th": _tags("tr")}
ASIDE = _tags(
    "nav menu navbar navigation breadcrumb breadcrumbs header masthead banner footer foot copyright sidebar side aside widget ad ads advert "
    "advertisement adsense sponsor sponsored promo promotion cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup "
    "login share sharing social related recommended more comment comments disqus respond reply replies reader pagination pager toolbar tags meta "
    "search legal disclaimer skip complementary contentinfo dialog"
)
INSIDE = _tags("article content main post entry body text story page blog prose markdown section chapter paragraph")
_WORD = re.compile(r"[a-z]+")
TRAINING_PAGES = 500


class Node:
    """A block with its own runs of text and its child blocks, in page order."""

    __slots__ = ("tag", "parent", "parts", "children", "aside", "inside", "text", "linked", "count", "sentences", "label", "depth", "place")

    def __init__(self, tag: str, parent: Node | None, attributes: str = "", label: bool | None = None) -> None:
        words = _WORD.findall(attributes.lower()) if attributes else []
        self.tag, self.parent, self.label = tag, parent, label
        self.aside, self.inside = sum(w in ASIDE for w in words), sum(w in INSIDE for w in words)
        self.parts: list[str | Node] = []
        self.children: list[Node] = []
        self.text = self.linked = self.sentences = 0
        self.count = 1
        self.depth = parent.depth + 1 if parent else 0
        self.place = len(parent.children) if parent else 0
        if parent:
            parent.parts.append(self)
            parent.children.append(self)


class TreeBuilder(HTMLParser):
    """Builds the tree of blocks; tags within a line only matter for what is linked.

    What a silent element holds is set aside and forgotten at its end tag. If that is missing when a
    block around it or the page ends, the element is taken to end before the first block in it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html", None)
        self.links = 0
        self.opened: Counter[str] = Counter()  # blocks around what comes next, by name
        self._forget()

    def _forget(self) -> None:
        self.aside: list[tuple] = []  # start tags, end tags and text since the silent element began
        self.open: list[tuple[str, int]] = []  # elements without an end tag so far, by their place there
        self.names: Counter[str] = Counter()
        self.after: dict[int, int] = {}  # where the page goes on after an element with an end tag
        self.cut: dict[int, int] = {}  # where an element without one ends at the latest

    def _resume(self) -> None:
        """Reads again what was set aside, without the silent elements in it."""
        aside, after, cut = self.aside, self.after, self.cut
        self._forget()
        silent = [call == "start" and tag in SILENT and tag not in VOID for call, tag, _ in aside]
        block = [len(aside)] * (len(aside) + 1)  # the next block that no silent element holds
        for k in range(len(aside) - 1, -1, -1):
            call, tag, _ = aside[k]
            block[k] = k if call == "start" and tag in BLOCKS else block[after[k] if silent[k] and k in after else k + 1]
        k = 0
        while k < len(aside):
            call, value, attrs = aside[k]
            if silent[k]:
                k = after[k] if k in after else min(block[k + 1], cut.get(k, len(aside)))
                continue
            if call == "start":
                self.handle_starttag(value, attrs)
            elif call == "end":
                self.handle_endtag(value)
            else:
                self.handle_data(value)
            k += 1

    def close(self) -> None:
        super().close()
        if self.aside:
            self._resume()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        silent = tag in SILENT
        if self.aside or silent:
            if tag in VOID and not self.aside:
                return
            if tag not in VOID and (silent or tag in BLOCKS):
                self.open.append((tag, len(self.aside)))
                self.names[tag] += 1
            self.aside.append(("start", tag, attrs))
            return
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.node.parts.append(" ")
        if tag not in BLOCKS:
            return
        if tag in CLOSES_PARAGRAPH:
            self._close("p", BLOCKS - {"p"})
        if tag in SAME_CLOSES:
            for other in {"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}.get(tag, (tag,)):
                self._close(other, SAME_CLOSES[tag])
        values = dict(attrs)
        if tag in ("html", "body") and self.node is self.root:
            return
        label = values.get("data-main")
        node = Node(tag, self.node, " ".join(values.get(k) or "" for k in ("class", "id", "role", "aria-label", "itemprop")) if values else "", None if label is None else label == "1")
        self.links = 0
        if tag not in VOID:
            self.node = node
            self.opened[tag] += 1

    def _close(self, tag: str, within: frozenset[str]) -> None:
        """Ends the nearest open ``tag``, unless one of ``within`` stands between."""
        if not self.opened[tag]:
            return
        node, ended = self.node, [tag]
        while node.tag != tag:
            if node.tag in within:
                return
            ended.append(node.tag)
            node = node.parent
        self.node = node.parent
        self.opened.subtract(ended)

    def handle_endtag(self, tag: str) -> None:
        if self.aside:
            if self.names[tag]:
                name = ""
                while name != tag:
                    name, at = self.open.pop()
                    self.names[name] -= 1
                    (self.after if name == tag else self.cut)[at] = len(self.aside) + (name == tag)
                self.aside.append(("end", tag, None))
                if not self.open:
                    self._forget()
                return
            if tag not in BLOCKS or not self.opened[tag]:
                self.aside.append(("end", tag, None))
                return
            self._resume()
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self._close(tag, frozenset())

    def handle_data(self, data: str) -> None:
        if self.aside:
            self.aside.append(("text", data, None))
            return
        node = self.node
        node.parts.append(data)
        size = len(data) if not data.isspace() else 0
        node.text += size
        node.linked += size * self.links
        node.sentences += data.count(". ") + data.count(", ") + data.endswith(".")


def tree(html: str) -> list[Node]:
    """The page's blocks, each after the one around it, with sums over what they hold."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    nodes, open_nodes = [], [builder.root]
    while open_nodes:
        node = open_nodes.pop()
        nodes.append(node)
        open_nodes.extend(reversed(node.children))
    for node in reversed(nodes[1:]):
        up = node.parent
        up.text += node.text
        up.linked += node.linked
        up.count += node.count
        up.sentences += node.sentences
    return nodes


GROUPS = [_tags(g) for g in ("p blockquote pre", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tr td th tbody thead", "article main", "nav footer aside header", "div section")]


def described(nodes: list[Node]) -> np.ndarray:
    """Features of each block."""
    total = max(1, nodes[0].text)
    around: dict[int, tuple[int, int]] = {}
    rows = []
    for n in nodes:
        up = n.parent or n
        aside, inside = around.get(id(up), (0, 0)) if n.parent else (0, 0)
        own_aside = n.aside + (n.tag in GROUPS[6])
        own_inside = n.inside + (n.tag in GROUPS[5])
        around[id(n)] = (aside + own_aside, inside + own_inside)
        size = max(1, n.text)
        rows.append((
            *(n.tag in g for g in GROUPS), own_aside, own_inside, aside, inside, min(n.depth, 20), len(n.children), n.place,
            n.place / max(1, len(up.children)), np.log1p(n.text), n.text / total, n.text / max(1, up.text), n.linked / size,
            n.text / n.count, n.sentences / size * 100, n.count, up.linked / max(1, up.text),
        ))
    return np.array(rows, float)


def decode(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The likeliest choice in which no block is kept inside one that is not.

    A block's log-odds are what keeping it gains over dropping it; dropping a block drops all it holds.
    """
    place = {id(n): k for k, n in enumerate(nodes)}
    gain = odds.copy()
    for k in range(len(nodes) - 1, 0, -1):
        if gain[k] > 0:
            gain[place[id(nodes[k].parent)]] += gain[k]
    kept = [True] * len(nodes)
    for k, n in enumerate(nodes[1:], 1):
        kept[k] = kept[place[id(n.parent)]] and gain[k] > 0
    return kept


def assembled(nodes: list[Node], kept: list[bool]) -> str:
    """The kept blocks' text: white space as one space, blocks apart by an empty line."""
    keep = {id(n) for n, k in zip(nodes, kept, strict=True) if k}
    blocks: list[str] = []
    line: list[str] = []
    todo: list[str | Node | None] = [nodes[0]]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line = []
        if part is not None and id(part) in keep:
            todo.append(None)
            todo.extend(reversed(part.parts))
    return "\n\n".join(blocks)


def training_pages(count: int, seed: int = 21) -> list[str]:
    """Invented pages in which ``data-main`` says whether a block belongs to the article."""
    rng = np.random.default_rng(seed)
    pick = lambda *options: options[rng.integers(len(options))]
    chance = lambda p: rng.random() < p
    known = ["".join(rng.choice(list("abcdeghilmnorstu"), rng.integers(2, 9))) for _ in range(2000)]
    words = lambda a, b: " ".join(known[k] for k in rng.integers(0, len(known), rng.integers(a, b)))
    sentence = lambda: words(4, 18).capitalize() + pick(".", ".", "?", ", " + words(3, 8) + ".")
    prose = lambda: " ".join(sentence() for _ in range(rng.integers(1, 6)))
    link = lambda: f'<a href="/x">{words(1, 5)}</a>'
    tagged = lambda tag, main, inside, name="": f'<{tag} data-main="{main}"' + (f' class="{name}"' if name else "") + f">{inside}</{tag}>"

    def listing(main: int) -> str:
        item = (lambda: words(2, 14)) if main else link
        return tagged("ul", main, "".join(tagged("li", main, item()) for _ in range(rng.integers(2, 8))))

    def article() -> str:
        out = [tagged(pick("h1", "h1", "h2"), 1, words(1, 12))] if chance(0.9) else []
        for _ in range(rng.integers(1, 14)):
            kind = rng.random()
            text = prose() if kind < 0.75 else words(1, 4) + "."
            out.append(
                tagged("p", 1, text + (f" {link()} {sentence()}" if chance(0.15) else "")) if kind < 0.82
                else tagged("h2", 1, words(1, 8)) if kind < 0.88 else listing(1) if kind < 0.93
                else tagged("blockquote", 1, tagged("p", 1, prose())) if kind < 0.97
                else tagged("table", 1, "".join(tagged("tr", 1, tagged("td", 1, words(1, 4)) * 2) for _ in range(3)))
            )
        return "".join(out)

    def boiler() -> str:
        kind = rng.integers(0, 7)
        if kind == 0:
            return tagged(pick("nav", "div", "header"), 0, listing(0), pick("", "menu", "navbar", "site-header"))
        if kind == 1:
            return tagged("div", 0, prose(), pick("ad", "ads", "advert", "sponsored", "promo-box"))
        if kind == 2:
            return tagged(pick("aside", "div"), 0, tagged("h3", 0, words(1, 4)) + listing(0), pick("sidebar", "related-posts", "widget"))
        if kind == 3:
            return tagged("div", 0, tagged("p", 0, prose()) + link(), pick("cookie-notice", "newsletter", "alert", "consent-banner"))
        if kind == 4:
            inside = "".join(tagged("div", 0, tagged("p", 0, prose()), pick("comment", "reply")) for _ in range(rng.integers(1, 6)))
            return tagged(pick("section", "div"), 0, tagged("h3", 0, "Comments") + inside, pick("comments", "reader-comments"))
        if kind == 5:
            return tagged("div", 0, " ".join(link() for _ in range(5)), pick("share", "social", "breadcrumbs", "tags"))
        return tagged(pick("footer", "div"), 0, "&copy; " + words(1, 5) + pick(". ", " ") + prose(), pick("footer", "copyright", "site-footer"))

    pages = []
    for _ in range(count):
        inner = article()
        if chance(0.3):
            inner += boiler()
        body = tagged(pick("article", "article", "main", "div", "section"), 1, inner, pick("", "", "content", "post-body", "entry", "story"))
        if chance(0.3):
            body = tagged("div", 1, body + (boiler() if chance(0.5) else ""), pick("", "wrapper", "page", "container"))
        pages.append("".join(boiler() for _ in range(rng.integers(0, 4))) + body + "".join(boiler() for _ in range(rng.integers(0, 4))))
    return pages


@cache
def trained_trees() -> BoostedTrees:
    """The trees as trained on :func:`training_pages`; the same on every run."""
    pages = [tree(p) for p in training_pages(TRAINING_PAGES)]
    x = np.concatenate([described(p)[1:] for p in pages])
    y = np.array([n.label for p in pages for n in p[1:]], float)
    return BoostedTrees().fit(x, y)


def extract(pages: list[str], trees: BoostedTrees) -> list[str]:
    """The main text of each page."""
    parsed = [tree(p) for p in pages]
    odds = trees.log_odds(np.concatenate([described(p) for p in parsed])) if parsed else np.zeros(0)
    ends = np.cumsum([len(p) for p in parsed])
    return [assembled(p, decode(p, odds[e - len(p) : e])) for p, e in zip(parsed, ends, strict=True)]


def main_text(html: Column) -> Column:
    """The article in a page without menus, notices, adverts, comments and the like; null gives an empty string."""
    trees = trained_trees()

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([t for part in slices(pages) for t in extract([p.decode("utf-8", "replace") for p in part], trees)], pa.string())

    return texts(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
