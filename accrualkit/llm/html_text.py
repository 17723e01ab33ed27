"""Main text of web pages, by boosted trees over the nodes of the page.

A page is parsed into a tree of block elements. Gradient-boosted trees give each node the log-odds
of holding main text, from its text and link density, attribute tokens, tag, depth and siblings.
Decoding then picks the most likely set of nodes in which every kept node has a kept parent, so a
paragraph can't be kept in a dropped sidebar, nor a container be kept for nothing.

The trees are trained in numpy on pages composed from random words and markup of common kinds.

The text has one line for each block, white space within a block is one space, and character
references are decoded. Defined results: null, empty and text-free pages give an empty text; broken
markup is closed as browsers do for heads, paragraphs, list items and comments; repeated rows give
equal texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from accrualkit.llm.texts import map_texts

#: Elements that do not start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text of the page.
UNSEEN = frozenset("head script style noscript template iframe object svg canvas button select textarea title".split())
#: Elements that can stand in a page's head; any other one ends it, as does text.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Which open elements a new one of the same group closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
GROUPS = (
    "p blockquote pre", "h1 h2 h3 h4 h5 h6", "li dd dt", "ul ol dl", "article main", "div section",
    "nav menu", "header", "footer", "aside", "form fieldset", "table tbody tr td th", "figure figcaption", "html body",
)
GROUP = {tag: i for i, tags in enumerate(GROUPS) for tag in tags.split()}
#: Elements that stand for main text and for what is beside it.
MAIN = frozenset("article main".split())
BESIDE = frozenset("aside footer form header menu nav".split())
#: Words in class, id and role that speak for and against main text.
GOOD = frozenset("article body content entry main post story text".split())
BAD = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer footer form header login masthead menu nav navbar navigation newsletter notice pager popup promo "
    "related replies reply respond share sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    tokens: frozenset[str]
    place: int
    children: int = 0
    inner: int = 0
    letters: int = 0
    linked: int = 0
    stops: int = 0


@dataclass
class Page:
    """Block elements in page order, and (node, text) for each block of text."""

    nodes: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


class PageParser(HTMLParser):
    """Builds a Page; text of unseen elements is left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([Node("html", -1, 0, frozenset(), 0)])
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.times_open: dict[str, int] = defaultdict(int)
        self.text: list[str] = []
        self.unseen = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.page.blocks.append((self.open[-1][1], text))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self.end_head(tag == "body")
        if tag == "br":
            self.text.append(" ")
        if tag in EMPTY and tag != "hr":
            return
        if tag not in INLINE:
            self.close_before(tag)
            self.end_block()
        if tag == "hr":
            return
        node = self.open[-1][1]
        if tag not in INLINE:
            parent = self.page.nodes[node]
            words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            tokens = frozenset(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", words).lower()))
            self.page.nodes.append(Node(tag, node, parent.depth + 1, tokens, parent.children))
            parent.children += 1
            node = len(self.page.nodes) - 1
        self.open.append((tag, node))
        self.times_open[tag] += 1
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def end_head(self, inner: bool = False) -> None:
        """Ends an open head, whose end tag can be left out; with ``inner`` also if elements in it are open."""
        if not self.times_open["head"]:
            return
        for at in range(1, len(self.open)) if inner else [len(self.open) - 1]:
            if self.open[at][0] == "head":
                self.cut(at)
                return

    def close_before(self, tag: str) -> None:
        """Ends what a new block ends by itself: a paragraph, or an item of the same list."""
        closes = CLOSES.get(tag)
        if not self.times_open["p"] and not (closes and any(self.times_open[name] for name in closes)):
            return
        ends = closes | {"p"} if closes else {"p"}
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in ends:
                self.cut(at)
                return
            if name not in INLINE and name not in ("p", "h1", "h2", "h3"):
                return

    def cut(self, at: int) -> None:
        self.end_block()
        for tag, _ in self.open[at:]:
            self.closed(tag)
        del self.open[at:]

    def closed(self, tag: str) -> None:
        self.times_open[tag] -= 1
        self.unseen -= tag in UNSEEN
        self.links -= tag == "a"

    def goahead(self, end: bool) -> None:
        self.last_end = self.rawdata.rfind(">")
        super().goahead(end)

    def parse_starttag(self, i: int) -> int:
        """The tag's end, or -1 at once if none can follow."""
        return super().parse_starttag(i) if i < self.last_end else -1

    def parse_comment(self, i: int, report: bool = True) -> int:
        """The comment's end; one that is never closed reaches to the end of the page, as in browsers."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """The section's end; one without a known name ends at the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, False)

    def handle_endtag(self, tag: str) -> None:
        if not self.times_open[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == tag:
                if tag in INLINE:
                    self.closed(tag)
                    del self.open[at]
                else:
                    self.cut(at)
                return
            if tag in INLINE and name not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if self.unseen:
            return
        self.text.append(data)
        size = len(data.strip())
        node = self.page.nodes[self.open[-1][1]]
        node.letters += size
        node.linked += size if self.links else 0
        node.stops += sum(map(data.count, ".!?,"))


def parse(html: str) -> Page:
    """The page's tree; sums of letters, links and nodes cover each node's whole subtree."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    for node in reversed(parser.page.nodes):
        if node.parent >= 0:
            above = parser.page.nodes[node.parent]
            above.inner += node.inner + 1
            above.letters += node.letters
            above.linked += node.linked
            above.stops += node.stops
    return parser.page


def features(page: Page) -> np.ndarray:
    """A row for each node."""
    whole = max(1, page.nodes[0].letters)
    rows = []
    signs = [(0, 0)]  # above and at each node: elements and attribute words for and against main text
    for n in page.nodes:
        above = page.nodes[max(n.parent, 0)]
        good, bad = signs[n.parent + 1]
        signs.append((good + (n.tag in MAIN) + len(n.tokens & GOOD), bad + (n.tag in BESIDE) + len(n.tokens & BAD)))
        rows.append((
            GROUP.get(n.tag, -1), n.depth, np.log1p(n.letters), n.letters / (n.inner + 1), n.linked / max(1, n.letters),
            n.stops / max(1, n.letters), len(n.tokens & GOOD), len(n.tokens & BAD), n.children, above.children,
            n.place / max(1, above.children - 1), n.letters / max(1, above.letters), n.letters / whole,
            good, bad,
            *(GROUP.get(n.tag, -1) == g for g in range(len(GROUPS))),
        ))
    return np.array(rows, np.float64)


@dataclass
class BoostedTrees:
    """Trees of equal depth, each with a feature and a limit per inner node and a value per leaf."""

    start: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        every = np.arange(len(x))
        for which, limit, value in self.trees:
            at = np.zeros(len(x), np.int64)
            while at[0] < len(which):
                at = 2 * at + 1 + (x[every, which[at]] > limit[at])
            out += value[at - len(which)]
        return out


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Fit trees to the gradient of the logistic loss, with up to 32 limits per feature."""
    limits = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(edges, c) for edges, c in zip(limits, x.T, strict=True)], axis=1)
    start = float(np.log(y.mean() / (1 - y.mean())))
    model, odds = BoostedTrees(start, []), np.full(len(y), start)
    inner = 2**depth - 1
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = y - p, p * (1 - p)
        which, limit, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            best = 1e-6
            for f, edges in enumerate(limits if len(rows) > 10 else []):
                g = np.bincount(bins[rows, f], slope[rows], len(edges) + 1)
                h = np.bincount(bins[rows, f], curve[rows], len(edges) + 1)
                left, weight = g.cumsum()[:-1], h.cumsum()[:-1]
                gain = left**2 / (weight + 1) + (g.sum() - left) ** 2 / (h.sum() - weight + 1) - g.sum() ** 2 / (h.sum() + 1)
                if len(gain) and gain.max() > best:
                    best, which[node], limit[node] = gain.max(), f, edges[gain.argmax()]
            at[rows] = 2 * node + 1 + (x[rows, which[node]] > limit[node])
        leaf = at - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        model.trees.append((which, limit, value))
        odds += value[leaf]
    return model


def compose(rng: np.random.Generator) -> tuple[str, set[str]]:
    """A page of random words, and the blocks of text that are its main text."""
    syllables = "an be con da el for gra hi in jo ka lu mo ne or pa qui ra sto te un ver wo".split()
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    words = lambda low, high: " ".join(word() for _ in range(rng.integers(low, high)))
    pick = lambda options: options[rng.integers(len(options))]
    main: set[str] = set()

    def real(tag: str, text: str) -> str:
        main.add(text)
        return f"<{tag}>{text}</{tag}>"

    def aside() -> str:
        name = pick(sorted(BAD))
        inner = pick([lambda: words(3, 30) + ".", lambda: f"<a href=#>{words(1, 4)}</a> " * 3, lambda: f"<p>{words(5, 40)}.</p>"])()
        # A paragraph would end where the inner one starts, which would then lie outside.
        tag = pick(["div", "div", "aside", "section", "div" if inner.startswith("<p>") else "p"])
        return f'<{tag} class="{name}">{inner}</{tag}>'

    def menu() -> str:
        items = "".join(f"<li><a href=#>{word()}</a></li>" for _ in range(rng.integers(3, 12)))
        return pick(["<nav><ul>{}</ul></nav>", "<ul class=menu>{}</ul>", "<div id=nav><ul>{}</ul></div>", "<div><ul>{}</ul></div>"]).format(items)

    article = [real("h1", words(3, 9))] if rng.random() < 0.8 else []
    for _ in range(rng.integers(1, 12)):
        text = pick([
            lambda: ". ".join(words(2, 25) for _ in range(rng.integers(1, 6))) + ".",
            lambda: ". ".join(words(2, 12) for _ in range(rng.integers(5, 40))) + ".",
            lambda: words(1, 5),
            lambda: words(20, 300),
            lambda: f"{word()} " * int(rng.integers(5, 90)) + word(),
            lambda: " ".join(f"{word()}{pick(['!!', '###', ' |', ',', '.'])}" for _ in range(rng.integers(9, 90))),
        ])
        kind = rng.random()
        if kind < 0.75:
            article.append(real("p", text()))
        elif kind < 0.83:
            article.append(real("h2", words(2, 6)))
        elif kind < 0.92:
            article.append("<ul>" + "".join(real("li", words(2, 15)) for _ in range(3)) + "</ul>")
        else:
            article.append(aside())
    box = pick(["<article>{}</article>", "<main>{}</main>", "<div class=content>{}</div>", "<div id=post><div>{}</div></div>", "<div>{}</div>"])
    top = [menu()] + [aside() for _ in range(rng.integers(0, 3))] + [f"<header><p>{words(2, 9)}</p></header>"] * int(rng.integers(2))
    end = [aside() for _ in range(rng.integers(0, 3))] + [f"<footer>{words(3, 12)}</footer>"]
    if rng.random() < 0.4:
        end.insert(0, f"<div class=comments>{''.join(f'<div class=comment><p>{words(4, 30)}.</p></div>' for _ in range(3))}</div>")
    return f"<html><body>{''.join(top)}{box.format(''.join(article))}{''.join(end)}</body></html>", main


def train(pages: int = 500, seed: int = 5) -> BoostedTrees:
    """Trees fitted to composed pages; a node counts as main text if any of its blocks does."""
    rng = np.random.default_rng(seed)
    rows, marks = [], []
    for _ in range(pages):
        html, main = compose(rng)
        page = parse(html)
        good = np.zeros(len(page.nodes))
        for node, text in page.blocks:
            while text in main and node >= 0 and not good[node]:
                good[node] = 1
                node = page.nodes[node].parent
        rows.append(features(page))
        marks.append(good)
    return boost(np.concatenate(rows), np.concatenate(marks))


def kept_nodes(page: Page, odds: np.ndarray) -> np.ndarray:
    """The most likely set of nodes in which each has its parent, the root always."""
    gain = odds.copy()
    for i in range(len(page.nodes) - 1, 0, -1):
        gain[page.nodes[i].parent] += max(0.0, gain[i])
    keep = np.ones(len(page.nodes), bool)
    for i, node in enumerate(page.nodes[1:], 1):
        keep[i] = keep[node.parent] and (gain[i] > 0 or node.tag == "body")
    return keep


def main_text(html: str, model: BoostedTrees) -> str:
    """A page's main text, one line for each block."""
    page = parse(html)
    if not page.blocks:
        return ""
    keep = kept_nodes(page, model.log_odds(features(page)))
    return "\n".join(text for node, text in page.blocks if keep[node])


def page_texts(
    pages: DataFrame, model: BoostedTrees, keep: Sequence[str] = ("page_id", "url"), html: str = "html"
) -> DataFrame:
    """The ``keep`` columns with the main ``text`` of each page and its length ``n_chars``."""

    def make() -> Callable[[list[str]], Sequence[Sequence]]:
        def work(sources: list[str]) -> Sequence[Sequence]:
            texts = [main_text(s, model) for s in sources]
            return texts, list(map(len, texts))

        return work

    return map_texts(pages, keep, html, make, "text string, n_chars long")
