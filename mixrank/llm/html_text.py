"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into text blocks. A linear classifier gives each block a cost for
either label, from its surrounding elements and its text. Blocks that follow
each other, or lie in the same element, pay for different labels. The cheapest
labelling is a minimum cut: costs are capacities from the source and to the
sink, smoothness is the capacity between blocks.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from mixrank.llm.common import slices, with_code

_TAG = re.compile(r"""<(?:!--|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[!?][^>]*>)""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style head title noscript template svg math iframe object select option button textarea canvas audio video".split())
#: Elements that end a block where they begin or end, and do not hold others for long.
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr tr td th caption figcaption summary address legend label input".split())
#: Elements that hold blocks, and what they say about them: above zero for content.
HOLDERS = {"article": 6.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0,
           "header": -3.0} | dict.fromkeys("html body div section ul ol dl table thead tbody tfoot figure blockquote center fieldset details".split(), 0.0)
#: Words in class, id and role attributes that mark boilerplate or content.
BOILERPLATE = frozenset("""ad ads advert adverts advertisement advertising banner banners sponsor sponsored promo promotion cookie cookies consent
    gdpr notice notices notification popup modal overlay newsletter subscribe subscription signup login search share sharing social sidebar side
    widget widgets related recommended recommendations trending comment comments reply replies discussion disqus respond breadcrumb breadcrumbs menu nav
    navbar navigation footer foot toolbar pager pagination complementary contentinfo dialog alert""".split())
CONTENT = frozenset("article content post entry story main body text".split())

#: Price of different labels for neighbouring blocks, and for the nearest blocks of one element.
NEXT_TO, SAME_ELEMENT = 0.5, 0.5


@dataclass
class Block:
    text: str
    linked: int
    holders: list[int]
    prior: float
    heading: bool


@dataclass
class Holder:
    """An element that holds blocks. `mark` is what its names say, or that it is a form."""
    tag: str
    parent: int
    own: float
    mark: float
    unlinked: int = 0
    core: bool = False


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    holders: list[Holder] = field(default_factory=lambda: [Holder("", 0, 0.0, 0.0)])
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    stack: list[tuple[str, int]] = field(default_factory=list)
    heading: bool = False

    def end_block(self) -> None:
        text = _SPACE.sub(" ", html.unescape("".join(self.parts))).strip()
        if text:
            self.blocks.append(Block(text, self.linked, [n for _, n in self.stack[-3:]], 0.0, self.heading))
        self.parts, self.linked = [], 0


def _holder(tag: str, attributes: str, parent: int, inside: set[str]) -> Holder:
    own, mark = 0.0 if tag == "header" and inside & {"article", "main"} else HOLDERS[tag], 0.0
    if tag == "form":
        own, mark = 0.0, own
    if "=" in attributes and tag not in ("html", "body", "article", "main"):
        words = {w.lower() for m in _NAMES.finditer(attributes) for w in _WORDS.findall(next(filter(None, m.groups()), ""))}
        mark += -12.0 if words & BOILERPLATE else 2.0 if words & CONTENT else 0.0
    return Holder(tag, parent, own, mark)


def _set_priors(blocks: list[Block], holders: list[Holder]) -> None:
    """What the surrounding elements say about each block.

    Names such as "with-sidebar" also stand on wrappers of the whole page. They do
    not count against an element with the page's core in it: its main element,
    its longest article or, without a long one, most of its unlinked text.
    """
    for b in blocks:
        holders[b.holders[-1] if b.holders else 0].unlinked += max(0, len(b.text) - b.linked)
    for h in reversed(holders[1:]):
        holders[h.parent].unlinked += h.unlinked
    whole = holders[0].unlinked
    longest = max((h for h in holders if h.tag == "article" and 4 * h.unlinked >= whole), key=lambda h: h.unlinked, default=None)
    for h in reversed(holders[1:]):
        h.core = h.core or h.tag == "main" or h is longest or (longest is None and 2 * h.unlinked > whole)
        holders[h.parent].core |= h.core
    priors = [0.0]
    for h in holders[1:]:
        priors.append(max(-20.0, min(8.0, priors[h.parent] + h.own + (max(0.0, h.mark) if h.core else h.mark))))
    for b in blocks:
        b.prior = priors[b.holders[-1] if b.holders else 0]


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order. Unclosed and stray tags are tolerated."""
    out, at, links = _Reader(), 0, 0
    while True:
        tag = _TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            out.parts.append(text)
            out.linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        closing, name = tag.group(1), (tag.group(2) or "").lower()
        if not name:
            if tag.group() == "<!--":
                end = page.find("-->", at)
                at = len(page) if end < 0 else end + 3
        elif name in HIDDEN:
            if not closing and not tag.group(3).endswith("/"):
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page) if name in ("script", "style") else at
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            out.parts.append(" ")
        elif name in BREAKS:
            out.end_block()
            out.heading = not closing and name[0] == "h" and name != "hr"
        elif name in HOLDERS:
            out.end_block()
            out.heading, links = False, 0
            if not closing:
                out.holders.append(_holder(name, tag.group(3), out.stack[-1][1] if out.stack else 0, {n for n, _ in out.stack[-20:]}))
                out.stack.append((name, len(out.holders) - 1))
            else:
                depth = next((i for i in range(len(out.stack) - 1, max(-1, len(out.stack) - 200), -1) if out.stack[i][0] == name), None)
                if depth is not None:
                    del out.stack[depth:]
    out.end_block()
    _set_priors(out.blocks, out.holders)
    return out.blocks


def preference(block: Block) -> float:
    """How much dearer it is to call a block boilerplate than content."""
    words = block.text.count(" ") + 1
    score = block.prior - 1.0 + min(words, 40) / 10
    score += 1.0 if block.text[-1] in ".!?:;\"'”»…" else 0.0
    score += 1.0 if block.heading else 0.0
    return score - 5.0 * min(1.0, block.linked / len(block.text))


def minimum_cut(prefer: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels with the least sum of costs: true for nodes on the source's side.

    A node that is above zero pays its value if it is cut from the source, one
    below zero if it is cut from the sink; an edge pays if its ends are parted.
    """
    near: list[dict[int, float]] = [{} for _ in prefer]
    for (a, b), cost in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + cost
    # A node whose own cost outweighs all its edges has its label in every minimum cut; its edges become costs of its neighbours.
    value, label = list(prefer), [None] * len(prefer)
    queue = deque(range(len(prefer)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(value[i]) >= sum(near[i].values()):
            label[i] = value[i] > 0
            for j, cost in near[i].items():
                value[j] += cost if label[i] else -cost
                del near[j][i]
                queue.append(j)
            near[i] = {}
    rest = [i for i, side in enumerate(label) if side is None]
    if rest:
        source, sink = -1, -2
        room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in rest} | {source: {}, sink: {}}
        for i in rest:
            a, b = (source, i) if value[i] > 0 else (i, sink)
            room[a][b] = abs(value[i])
            room[b].setdefault(a, 0.0)
        while sink in (came := _reached(room, source, sink)):
            path, at = [], sink
            while at != source:
                path.append((came[at], at))
                at = came[at]
            flow = min(room[a][b] for a, b in path)
            for a, b in path:
                room[a][b] -= flow
                room[b][a] = room[b].get(a, 0.0) + flow
        for i in rest:
            label[i] = i in came
    return label


def _reached(room: dict[int, dict[int, float]], source: int, sink: int) -> dict[int, int]:
    came, queue = {source: source}, deque([source])
    while queue and sink not in came:
        a = queue.popleft()
        for b, free in room[a].items():
            if free > 1e-9 and b not in came:
                came[b] = a
                queue.append(b)
    return came


def main_text(page: str | None) -> str:
    """The content blocks of a page, parted by an empty line; empty if there are none."""
    blocks = read_blocks(page or "")
    edges: dict[tuple[int, int], float] = {}
    latest: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT_TO
        for depth, holder in enumerate(reversed(block.holders)):
            if holder in latest:
                pair = latest[holder], i
                edges[pair] = edges.get(pair, 0.0) + SAME_ELEMENT / 2 ** depth
            latest[holder] = i
    keep = minimum_cut([preference(b) for b in blocks], edges)
    return "\n\n".join(b.text for b, k in zip(blocks, keep, strict=True) if k)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text.

    `pages` has page_id, url and html; other columns are ignored. A null or
    empty page, and one without content, gives an empty text. Character
    references are decoded; white space within a block becomes one space.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "html", 8 << 20):
                texts = pa.array([main_text(p) for p in batch.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    rows = with_code(pages).select("page_id", "url", "html")
    return rows.mapInArrow(run, rows.select("page_id", "url", rows["html"].alias("text")).schema)
