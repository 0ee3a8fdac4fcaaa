"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that belongs to the article, holds it, or has nothing to do
with it. What the element looks like (tag, class names, length of its text, share of links) speaks for
one of these states, and so does the state of its parent. Sum-product messages, passed from the leaves to the root
and back, combine both into the probability of every node. The potentials are counted on labelled
pages.

Pages are independent: each is parsed and judged in the task that read it, and the messages of all
pages of a batch are computed together, one depth at a time.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.labelled_pages import put_together

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg noframes xmp".split())
# An opening tag also ends an open element of these kinds, if no element of the last set lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
HOLDS = frozenset("html body table ul ol dl select td th article section main aside nav div form".split())

TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|!--.*?(?:-->|\Z)|[!?/][^>]*>)""", re.S)
PLAIN_TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*+)([^>]*)>|!--.*?(?:-->|\Z)|[!?/][^>]*>)", re.S)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TRAINED_ON = 1500
NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass
class Page:
    """Block elements in document order and the runs of text between their borders."""

    parents: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)
    runs: list[tuple[int, str]] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


class Tags:
    """Finds tags and comments one after another, without looking at any text again and again.

    A ``<`` that no ``>`` follows is text. Once a quotation mark in a tag never closes, tags end at the
    next ``>``.
    """

    def __init__(self, html: str):
        self.html, self.last, self.pattern = html, html.rfind(">"), TAG

    def after(self, at: int) -> re.Match | None:
        while (at := self.html.find("<", at)) >= 0:
            if at < self.last or self.html.startswith("<!--", at):
                found = self.pattern.match(self.html, at)
                if not found and self.html[at + 1:at + 3].lstrip("/")[:1].isalpha():
                    self.pattern = PLAIN_TAG
                    found = self.pattern.match(self.html, at)
                if found:
                    return found
            at += 1
        return None


def parse_page(html: str) -> Page:
    """Read a page as browsers do in the main: unclosed elements end with what holds them."""
    page, stack, text, at, links = Page(), [("", -1)], [], 0, 0

    def add(tag: str, attributes: str) -> None:
        names = {w.lower() for m in MARKS.finditer(attributes) for w in NAME.findall(m[2] or m[3] or m[4] or "")}
        parent = stack[-1][1]
        above = page.labels[parent] if parent >= 0 else 0
        page.labels.append(1 if "data-main" in attributes else 0 if "data-other" in attributes else above)
        page.features.append([f"tag {tag}", f"in {stack[-1][0]} {tag}", *(f"name {n}" for n in sorted(names))])
        page.parents.append(parent)
        page.sizes.append(0)
        page.linked.append(0)
        stack.append((tag, len(page.parents) - 1))

    def border() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            if len(stack) == 1:
                add("body", "")
            page.runs.append((stack[-1][1], words))
            page.sizes[stack[-1][1]] += len(words)

    def say(part: str) -> None:
        if part:
            text.append(part)
            if links and len(stack) > 1:
                page.linked[stack[-1][1]] += len(part.strip())

    scan = Tags(html)
    while found := scan.after(at):
        say(html[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "svg" and found[3].endswith("/"):
            continue  # a drawing without content
        if tag in RAW and not found[1]:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag in INLINE:
            links = max(0, links + (-1 if found[1] else 1)) if tag == "a" else links
        elif tag in VOID:
            text.append(" ") if tag != "hr" else border()
        elif found[1]:
            border()
            if any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            links = 0
        else:
            border()
            ends = CLOSES.get(tag, set()) | {"p"}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ends:
                    del stack[depth:]
                elif stack[depth][0] in HOLDS:
                    break
            links = 0
            add(tag, found[3])
    say(html[at:])
    border()
    for node, (size, linked) in enumerate(zip(page.sizes, page.linked)):
        if size:
            page.features[node] += [f"length {min(size, 999).bit_length()}", f"links {min(4 * linked // size, 4)}"]
    return page


OTHER, MAIN, AROUND = range(3)


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: of every feature in each state, and of parent and child."""

    features: dict[str, np.ndarray]
    between: np.ndarray  # [parent state, child state]
    root: np.ndarray

    def marginals(self, pages: list[Page]) -> np.ndarray:
        """Probability of every state for all nodes of all pages, in order."""
        first = np.cumsum([0, *(len(p.parents) for p in pages)])
        parent = np.array([q + f if q >= 0 else -1 for p, f in zip(pages, first) for q in p.parents], np.int64)
        own = np.array([sum((self.features[x] for x in names if x in self.features), np.zeros(3))
                        for p in pages for names in p.features]).reshape(-1, 3)
        depth: list[int] = []
        for p in pages:
            start = len(depth)
            for q in p.parents:
                depth.append(depth[start + q] + 1 if q >= 0 else 0)
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1]) if len(parent) else []
        own[parent < 0] += self.root
        up = np.zeros_like(own)  # what each node tells its parent
        for nodes in reversed(levels[1:]):
            up[nodes] = np.logaddexp.reduce(self.between + own[nodes, None, :], axis=2)
            np.add.at(own, parent[nodes], up[nodes])
        belief = own.copy()
        for nodes in levels[1:]:
            rest = belief[parent[nodes]] - up[nodes]
            belief[nodes] += np.logaddexp.reduce(self.between.T + rest[:, None, :], axis=2)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))

    def main_texts(self, pages: list[Page]) -> list[str]:
        """The runs of text whose element more likely belongs to the article, with empty lines between."""
        inside, start, out = self.marginals(pages)[:, MAIN] >= 0.5, 0, []
        for page in pages:
            out.append("\n\n".join(words for node, words in page.runs if inside[start + node]))
            start += len(page.parents)
        return out


def _filled(page: str, rng: random.Random) -> str:
    sizes = {"p": (25, 120), "s": (5, 14), "w": (1, 2)}
    return re.sub(r"\$([psw])", lambda m: " ".join(
        "".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randint(*sizes[m[1]]))), page)


def _states(page: Page) -> list[int]:
    """The labels, with those elements apart that lie outside the article and hold it."""
    states = list(page.labels)
    for node in reversed(range(len(states))):
        parent = page.parents[node]
        if states[node] != OTHER and parent >= 0 and states[parent] == OTHER:
            states[parent] = AROUND
    return states


def train(pages: Iterable[str] | None = None, smooth: float = 0.5) -> TreeModel:
    """Count the potentials on labelled pages, by default ``TRAINED_ON`` ones put together from parts."""
    rng, seen, total = random.Random(11), Counter(), np.full(3, 2 * smooth)
    between, roots = np.full((3, 3), smooth), np.full(3, smooth)
    for source in pages or (put_together(rng) for _ in range(TRAINED_ON)):
        page = parse_page(_filled(source, rng))
        states = _states(page)
        for parent, state, names in zip(page.parents, states, page.features):
            total[state] += 1
            seen.update((name, state) for name in names)
            if parent >= 0:
                between[states[parent], state] += 1
            else:
                roots[state] += 1
    weight = {name: np.log([seen[name, s] + smooth for s in range(3)]) - np.log(total) for name in {n for n, _ in seen}}
    return TreeModel(weight, np.log(between / between.sum(axis=1, keepdims=True)), np.log(roots / roots.sum()))


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    A null or empty page, or one without an article, has an empty text. Repeated rows are extracted
    alike; columns other than ``page_id``, ``url`` and ``html`` are ignored; an empty table gives no rows.
    """
    model = model or train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = model.main_texts([parse_page(h.as_py() or "") for h in part.column("html")])
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")
