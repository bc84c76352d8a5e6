"""Main text of web pages by minimum-cut labelling of their text blocks.

Every block gets two costs, for being called content and for being called
boilerplate.  Neighbouring blocks and blocks close together in the document
tree should agree, so a cost is also paid for each such pair that is split.
The cheapest labelling is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")

#: Elements without an end tag, elements whose text is never shown, and elements that do not end a block.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style title noscript template textarea svg iframe object head select".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
#: Elements and parts of class, id and role names that tell boilerplate from content.
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog button".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies discussion "
    "dialog disclaimer footer form header masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())

CERTAIN = 50.0
ADJACENT, SAME_PARENT = 1.0, 1.0


class _Block:
    __slots__ = ("text", "sign", "parent", "linked")

    def __init__(self, text: str, sign: int, parent: int, linked: int):
        self.text, self.sign, self.parent, self.linked = text, sign, parent, linked


def _evidence(tag: str, attributes: str, inside: int) -> int:
    """1 if the element holds content, -1 or -2 for boilerplate (-2: whatever is inside), 0 if it doesn't tell."""
    if tag in BOILERPLATE_TAGS:
        return -2
    if tag in ("html", "body"):
        return 0
    names: set[str] = set()
    if "=" in attributes:
        for m in _NAMES.finditer(attributes):
            names |= set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", m[1] or m[2] or m[3] or "").lower()))
    if names & BOILERPLATE_NAMES:
        return -1
    if tag == "header":
        return 0 if inside > 0 else -1
    return 1 if tag in CONTENT_TAGS or names & CONTENT_NAMES else 0


def split_blocks(html: str) -> list[_Block]:
    """The shown text in blocks, with what the elements around each say about it."""
    blocks: list[_Block] = []
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, evidence that holds inside, number
    parts: list[str] = []
    linked = number = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append(_Block(text, stack[-1][1], next(n for t, _, n in reversed(stack) if t not in INLINE), linked))
        parts.clear()
        linked = 0

    while m := _TAG.search(html, at):
        if m.start() > at:
            parts.append(html[at:m.start()])
            if any(t == "a" for t, _, _ in stack[-4:]):
                linked += m.start() - at
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        elif tag == "br":
            parts.append(" ")
        if m[1]:
            if any(t == tag for t, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag in HIDDEN and not m[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>|\Z", re.I).search(html, at)
            at = end.end()
        elif tag not in VOID and not m[3].endswith("/"):
            if tag not in INLINE:  # a new block ends an open paragraph and the inline elements in it
                while stack[-1][0] in INLINE or stack[-1][0] == "p":
                    stack.pop()
            number += 1
            inside = stack[-1][1]
            own = _evidence(tag, m[3], inside)
            stack.append((tag, inside if inside == -2 or own == 0 else own, number))
    parts.append(html[at:])
    close()
    return blocks


def block_costs(block: _Block) -> float:
    """How much more it costs to call a block boilerplate than to call it content."""
    if block.sign:
        return CERTAIN * (1 if block.sign > 0 else -1)
    text = block.text
    sentences = sum(text.count(c) for c in ".!?。")
    return min(len(text) / 30, 6.0) + min(sentences, 3) - 8.0 * min(block.linked / len(text), 1.0) - 0.5


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the content side of the cheapest cut.

    ``costs`` are what is left of the two terminal capacities after their common part has
    flowed.  Flow goes from each positive node to the nearest negative one that can still be reached.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    left = list(costs)
    content = [False] * len(costs)
    for start in range(len(costs)):
        while left[start] > 1e-9:
            came = {start: -1}
            queue, end = deque([start]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, capacity in near[a].items():
                    if capacity > 1e-9 and b not in came:
                        came[b] = a
                        if left[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end < 0:  # all that can be reached stays connected to the content terminal
                for a in came:
                    content[a] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[start], -left[end], *(near[a][b] for a, b in steps))
            for a, b in steps:
                near[a][b] -= flow
                near[b][a] += flow
            left[start] -= flow
            left[end] += flow
    return content


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, joined by blank lines; empty if there are none."""
    blocks = split_blocks(html or "")
    # neighbours with the same certain evidence have one label in every cheapest cut
    groups: list[list[_Block]] = []
    for b in blocks:
        if groups and b.sign and (groups[-1][0].sign > 0) == (b.sign > 0) and groups[-1][0].sign:
            groups[-1].append(b)
        else:
            groups.append([b])
    edges = [(i, i + 1, ADJACENT) for i in range(len(groups) - 1)]
    seen: dict[int, int] = {}
    for i, g in enumerate(groups):
        for parent in {b.parent for b in g}:
            if parent in seen:
                edges.append((seen[parent], i, SAME_PARENT))
            seen[parent] = i
    content = minimum_cut([sum(map(block_costs, g)) for g in groups], edges)
    return "\n\n".join(b.text for g, keep in zip(groups, content) if keep for b in g)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; a null page has an empty text."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [main_text(h.as_py()) for h in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    schema = rows.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return rows.mapInArrow(run, schema)
