"""Main text of web pages by a tree-structured graphical model.

Every block element and every run of text of a page is a node that is main text
or not. Parent and child depend on each other, and each node explains its tag,
its class and id, and how much of it is links. Messages passed up and down the
tree give each node's exact probability of being main text. The model is
counted from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
      | <(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no text of the page. Without an end tag, the first ones take in the rest of the page.
_SKIPPED = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in "script style title textarea iframe noscript template select svg".split()}
_TO_THE_END = frozenset("script style title textarea iframe".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out, with the open elements that a new one of them closes.
_CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",), "body": ("head",),
}
_KEEPS_IN = frozenset("ul ol dl table".split())


@dataclass
class Node:
    """A block element, or a run of text (tag ``#text``), with its place in the tree."""

    tag: str
    parent: int
    names: str = ""
    text: list[str] = field(default_factory=list)
    linked: int = 0

    def words(self) -> str:
        return " ".join("".join(self.text).split())


def parse(page: str) -> list[Node]:
    """The nodes of a page in page order, each after its parent; markup, scripts and styles are left out."""
    nodes = [Node("#page", 0)]
    open_blocks, links, run = [0], 0, None
    # Where the open blocks of each tag lie in ``open_blocks``, and those that shield the ones around them.
    places: dict[str, list[int]] = defaultdict(list)
    shields: list[int] = []
    unended: set[str] = set()
    at = 0

    def close(depth: int) -> None:
        while len(open_blocks) > depth:
            tag = nodes[open_blocks.pop()].tag
            places[tag].pop()
            if tag in _KEEPS_IN:
                shields.pop()

    def close_any(names: tuple[str, ...]) -> None:
        depth = max((places[name][-1] for name in names if places[name]), default=0)
        if depth > (shields[-1] if shields else 0):
            close(depth)

    def add(text: str) -> None:
        nonlocal run
        if run is None:
            if not text.strip():
                return
            run = len(nodes)
            nodes.append(Node("#text", open_blocks[-1]))
        text = html.unescape(text)
        nodes[run].text.append(text)
        nodes[run].linked += len(text) if links else 0

    while found := _TAG.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        name = found[2] or found[5]
        if name is None:
            continue
        tag, ends, about = name.lower(), bool(found[1] or found[4]), found[3] or found[6] or ""
        if tag in _SKIPPED:
            if ends or tag == "svg" and about.endswith("/"):
                continue
            end = None if tag in unended else _SKIPPED[tag].search(page, at)
            if end:
                at = end.end()
            elif tag in _TO_THE_END:
                at = len(page)
            else:
                unended.add(tag)
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if ends else 1
            elif tag == "br":
                add(" ")
            continue
        run = None
        if ends:
            if places[tag]:
                close(places[tag][-1])
            continue
        close_any(("p",))
        close_any(_CLOSES.get(tag, ()))
        names = " ".join(filter(None, (a or b or c for a, b, c in _NAMES.findall(about)))).lower()
        nodes.append(Node(tag, open_blocks[-1], names))
        if tag not in _VOID:
            places[tag].append(len(open_blocks))
            if tag in _KEEPS_IN:
                shields.append(len(open_blocks))
            open_blocks.append(len(nodes) - 1)
            links = 0
    if at < len(page):
        add(page[at:])
    return nodes


@lru_cache(maxsize=10_000)
def _parts(names: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(re.findall(r"[a-z]{2,}", names)))


def _observed(node: Node, parent: Node) -> list[tuple[str, str, str]]:
    """What is seen of a node, each as its kind, its value, and the parent's tag where the value depends on that."""
    length = sum(map(len, node.text))
    seen = [("tag", node.tag, parent.tag), *(("name", part, "") for part in _parts(node.names))]
    if node.tag == "#text":
        seen.append(("links", "none" if not node.linked else "some" if 2 * node.linked < length else "most", parent.tag))
    return seen


def _either(a: float, b: float) -> float:
    """log(exp(a) + exp(b))."""
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(low - high))


@dataclass(frozen=True)
class PageModel:
    """Log-probabilities of a child's state by its parent's tag and state, and counts of what was seen by the node's state.

    ``counts`` are by kind, value and parent's tag; an empty value stands for any, and an empty tag too.
    """

    child: dict[str, tuple[tuple[float, float], tuple[float, float]]]
    counts: dict[tuple[str, str, str], tuple[int, int]]
    _known: dict[tuple[str, str, str], tuple[float, float]] = field(default_factory=dict)

    def evidence(self, node: Node, parent: Node) -> tuple[float, float]:
        """Log-probability of what is seen of a node, if it is not main text and if it is."""
        seen = [self._known.get(o) or self._learn(o) for o in _observed(node, parent)]
        return sum(s[0] for s in seen), sum(s[1] for s in seen)

    def _learn(self, observed: tuple[str, str, str]) -> tuple[float, float]:
        kind, value, parent = observed
        found = []
        for state in (0, 1):
            of = lambda *key: self.counts.get(key, (0, 0))[state]
            usual = (of(kind, value, "") + 0.1) / (of(kind, "", "") + 1)
            found.append(log((of(*observed) + 2 * usual) / (of(kind, "", parent) + 2)) if parent else log(usual))
        if (kind, value, "") not in self.counts:
            found = [0.0, 0.0]  # never seen in training, so it tells nothing
        if len(self._known) < 100_000:
            self._known[observed] = tuple(found)
        return tuple(found)

    def _moves(self, parent: Node) -> tuple[tuple[float, float], tuple[float, float]]:
        return self.child.get(parent.tag) or self.child["*"]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being main text, by messages from the leaves to the root and back."""
        own = [list(self.evidence(node, nodes[node.parent])) for node in nodes]
        up: list[tuple[float, float]] = [(0.0, 0.0)] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):
            no, yes = own[k]
            child = self._moves(nodes[nodes[k].parent])
            up[k] = tuple(_either(child[s][0] + no, child[s][1] + yes) for s in (0, 1))
            above = own[nodes[k].parent]
            above[0] += up[k][0]
            above[1] += up[k][1]
        belief = [(own[0][0], own[0][1])] + [(0.0, 0.0)] * (len(nodes) - 1)
        for k in range(1, len(nodes)):
            above = belief[nodes[k].parent]
            rest = above[0] - up[k][0], above[1] - up[k][1]
            child = self._moves(nodes[nodes[k].parent])
            down = [_either(rest[0] + child[0][s], rest[1] + child[1][s]) for s in (0, 1)]
            no, yes = own[k][0] + down[0], own[k][1] + down[1]
            both = _either(no, yes)
            belief[k] = (no - both, yes - both)
        return [exp(yes - _either(no, yes)) for no, yes in belief]

    def main_text(self, page: str | None) -> str:
        """The blocks of main text in page order, one to a line, with white space reduced to single spaces."""
        nodes = parse(page or "")
        chosen = (n.words() for n, p in zip(nodes, self.marginals(nodes)) if n.tag == "#text" and p > 0.5)
        return "\n".join(filter(None, chosen))


def fit(pages: Iterable[tuple[str, set[str]]]) -> PageModel:
    """Learn from pages given with the set of their blocks of main text.

    The innermost element that holds all main text is main text too, and so
    are the elements in it that hold any.
    """
    moves: dict[str, Counter] = defaultdict(Counter)
    counts: dict[tuple[str, str, str], list[int]] = defaultdict(lambda: [0, 0])
    for page, blocks in pages:
        nodes = parse(page)
        held = [int(n.tag == "#text" and n.words() in blocks) for n in nodes]
        total = sum(held)
        main = [n.tag == "#text" and h > 0 for n, h in zip(nodes, held)]
        for k in range(len(nodes) - 1, 0, -1):
            held[nodes[k].parent] += held[k]
        innermost = max((k for k, n in enumerate(nodes) if n.tag != "#text" and held[k] == total), default=0) if total else 0
        inside = [False] * len(nodes)
        main[0] = inside[0] = total > 0 and innermost == 0
        for k in range(1, len(nodes)):
            inside[k] = total > 0 and k == innermost or inside[nodes[k].parent]
            state = int(main[k] or inside[k] and held[k] > 0)
            main[k] = bool(state)
            parent = nodes[nodes[k].parent]
            for tag in (parent.tag, "*"):
                moves[tag][int(main[nodes[k].parent]), state] += 1
            for kind, value, above in _observed(nodes[k], parent):
                for key in {(kind, value, above), (kind, "", above), (kind, value, ""), (kind, "", "")}:
                    counts[key][state] += 1
            counts["name", "", ""][state] += not _parts(nodes[k].names)
    usual = {(s, t): (moves["*"][s, t] + 1) / (moves["*"][s, 0] + moves["*"][s, 1] + 2) for s in (0, 1) for t in (0, 1)}
    child = {
        tag: tuple(tuple(log((n[s, t] + usual[s, t]) / (n[s, 0] + n[s, 1] + 1)) for t in (0, 1)) for s in (0, 1))
        for tag, n in moves.items()
    }
    return PageModel(child, {key: tuple(n) for key, n in counts.items()})


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    The whole ``html`` is read. NULL, empty and text-free pages have an empty
    text. Markup that is broken off or not closed is read as far as it goes.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.main_text(t) for t in texts], dtype=object)

    text = pages.select("page_id", "url", of("html").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
