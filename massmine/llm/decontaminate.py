"""Benchmark passages in training texts, found with a generalised suffix automaton.

The automaton is built over the words of the benchmark items.  A text's words
are streamed through it, which keeps the longest stretch ending at each word
that also stands in an item.  Stretches of ``window`` words are contamination,
and so is a whole item that has fewer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from massmine.llm.arrays import constants, find_words, folded_values, hash_words, mix, text_chunks
from massmine.session import cut_lineage

WINDOW = 10
BLOCK_WORDS = 200_000
BLOCKS_AT_ONCE = 4

_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_SPANS = "array<struct<start:int,end:int>>"


def text_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text the hashes, byte starts and byte ends of its words: digits, letters a-z in either case, and all non-ASCII."""
    values = folded_values()
    for _, data, offsets in text_chunks(column):
        starts, ends, rows = find_words(data, offsets, _IN_WORD)
        words = hash_words(data, starts, ends, values)
        for i, (lo, hi) in enumerate(zip(rows[:-1], rows[1:])):
            yield words[lo:hi], starts[lo:hi] - offsets[i], ends[lo:hi] - offsets[i]


def _pairs(words: np.ndarray) -> np.ndarray:
    a, b = constants(2, 5)
    return mix(words[:-1] * a + words[1:] * b)


def _known(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


class ItemAutomaton:
    """All word sequences of a set of items, with the items each window stands in."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for w in words.tolist():
                last = self._append(last, w)
        self.items: dict[int, set] = defaultdict(set)
        whole: dict[int, list] = defaultdict(list)
        for name, words in items:
            for state, length, _ in self._walk(words.tolist()):
                if length >= window:
                    self.items[self._suffix(state, window)].add(name)
            if 0 < len(words) < window:
                whole[self._suffix(state, len(words))].append((len(words), name))
        self.whole = dict(whole)
        #: the nearest state on the way to the root, itself included, that holds a whole short item
        self.next_whole = [-1] * len(self.link)
        for s in sorted(range(len(self.link)), key=self.length.__getitem__):
            self.next_whole[s] = s if s in whole else self.next_whole[self.link[s]] if s else -1
        self.shortest = min([window, *(len(w) for _, w in items if len(w))])
        self.pairs = np.unique(np.concatenate([_pairs(w) for _, w in items] or [np.zeros(0, np.uint64)]))
        self.singles = np.unique(np.array([w[0] for _, w in items if len(w) == 1], np.uint64))

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(moves)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` that holds exactly the one-word extensions of ``state``."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.moves[target]))
        self.link[target] = copy
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = copy
            state = self.link[state]
        return copy

    def _append(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _walk(self, words: list[int]):
        """(state, longest match ending here, position) for each word."""
        state = length = 0
        for i, w in enumerate(words):
            while state and w not in self.moves[state]:
                state = self.link[state]
                length = self.length[state]
            if w in self.moves[state]:
                state, length = self.moves[state][w], length + 1
            else:
                length = 0
            yield state, length, i

    def _suffix(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of a match in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def find(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set]:
        """Word spans inside occurrences of windows, and the names of the items these belong to."""
        if len(words) < self.shortest or not len(self.pairs) + len(self.singles):
            return [], set()
        active = _known(words, self.singles)
        near = _known(_pairs(words), self.pairs)
        active[1:] |= near
        active[:-1] |= near
        edge = np.flatnonzero(np.diff(np.concatenate(([0], active.astype(np.int8), [0]))))
        spans, names = [], set()
        for lo, hi in zip(edge[::2].tolist(), edge[1::2].tolist()):
            if hi - lo < self.shortest:
                continue
            for state, length, i in self._walk(words[lo:hi].tolist()):
                if length >= self.window:
                    spans.append((lo + i + 1 - self.window, lo + i + 1))
                    names |= self.items[self._suffix(state, self.window)]
                at = self.next_whole[state]
                while at > 0:
                    for n, name in self.whole[at]:
                        if n <= length:
                            spans.append((lo + i + 1 - n, lo + i + 1))
                            names.add(name)
                    at = self.next_whole[self.link[at]]
        return spans, names


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata over the items in turn, each over a bounded number of words (or one item)."""
    items, n = [], 0
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    for name, text in rows.toLocalIterator():
        words = next(text_words(pa.array([text])))[0]
        if n and n + len(words) > block_words:
            yield ItemAutomaton(items, window)
            items, n = [], 0
        items.append((name, words))
        n += len(words)
    yield ItemAutomaton(items, window)


_FOUND = f"n_words long, spans {_SPANS}, items array<string>"


def _marker(automaton):
    """Adds what one automaton finds in the texts to what earlier ones found."""
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in columns:
            n_words, all_spans, all_names = [], [], []
            old = zip(found.field("spans").to_pylist(), found.field("items").to_pylist())
            for (words, _, _), (spans, names) in zip(text_words(texts), old):
                more, new = automaton.value.find(words)
                n_words.append(len(words))
                spans = _merged([(s["start"], s["end"]) for s in spans] + more)
                all_spans.append([{"start": a, "end": b} for a, b in spans])
                all_names.append(sorted(set(names) | (new - {None})))
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(all_spans, span), pa.array(all_names, pa.list_(pa.string()))], ["n_words", "spans", "items"])
    # evaluated once, also where a filter and a column both need it
    return F.arrow_udf(run, _FOUND).asNondeterministic()


def mark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Finds every occurrence of a benchmark window in the texts.

    Returns a row per row of ``docs``: (doc, text, n_words, spans, items).
    ``doc`` holds the whole input row, ``spans`` the hit words as disjoint ranges of word
    numbers, ``items`` the ids, as strings, of the items whose windows occur.
    A null text has no words.  Items without words match nothing; an item
    without an id marks words but is not listed.  A large benchmark is
    worked through in blocks, so tasks never hold more than a few automata.
    """
    spark = docs.sparkSession
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    out = docs.select(F.struct("*").alias("doc"), "text", nothing.alias("found"))
    for i, automaton in enumerate(_blocks(benchmark, window, block_words)):
        if i and i % BLOCKS_AT_ONCE == 0:
            out = cut_lineage(out)
        out = out.withColumn("found", _marker(spark.sparkContext.broadcast(automaton))("text", "found"))
    return out.select("doc", "text", "found.*")


def _cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The texts without their spans; a null text stays null."""
    for texts, all_spans in columns:
        out = []
        for (_, starts, ends), text, spans in zip(text_words(texts), texts, all_spans.to_pylist()):
            text = text.as_py()
            if text is not None and spans:
                raw, at, parts = text.encode(), 0, []
                for s in spans:
                    parts.append(raw[at:starts[s["start"]]])
                    at = ends[s["end"] - 1]
                text = b"".join([*parts, raw[at:]]).decode()
            out.append(text)
        yield pa.array(out, pa.string())


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """Cuts benchmark passages out of the texts; drops documents that mostly consist of them.

    A document goes if more than ``max_share`` of its words are hit.  All other
    rows stay, with the columns of ``docs``; those without a hit are unchanged.
    """
    marked = mark_overlaps(docs, benchmark, window)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    kept = marked.where(hit <= F.col("n_words") * max_share)
    hits = F.size("spans") > 0
    # only texts with a hit go to Python again
    shorter = F.arrow_udf(_cut, "string")(F.when(hits, F.col("text")), F.col("spans"))
    cut = kept.select("doc", F.when(hits, shorter).otherwise(F.col("text")).alias("text"))
    return cut.select(*(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
