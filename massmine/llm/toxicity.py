"""Toxic passages and document scores by maximum-scoring segment search.

Words are weighted by the log-odds of standing in a toxic rather than in a
clean document, smoothed by a Dirichlet prior.  A linear-time scan finds all
maximal segments of a text whose weights add up to the most.  Extreme-value
statistics of chance segments in clean text turn the best segment's sum and
the text's length into one value, which a logistic curve maps to a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most so many labelled documents are learned from, which also bounds the terms.
#: A term counts if it is at least 8 times as frequent in toxic texts, by 3 standard errors.
MAX_LABELLED = 20_000
PRIOR = 0.5
MIN_Z = 3.0
MIN_ODDS = math.log(8)
MIN_TOXIC = 5
STEMS = (4, 5, 6)
#: A worker remembers so many words before it starts afresh; it is reused by later stages, so this has to be small.
CACHED_WORDS = 50_000

_WORD = re.compile(r"[^\W\d_]+")


def terms(word: str) -> list[str]:
    """The word itself and its stems, which catch forms that no labelled text has."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


class _Weights(dict):
    """Weights by word, 0 for ordinary words; looked up once per distinct word."""

    def __init__(self, by_term: dict[str, float]):
        super().__init__()
        self.by_term = by_term

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = max((self.by_term.get(t, 0.0) for t in terms(word)), default=0.0)
        return value


def word_weights(words: list[str], weights: dict) -> list[tuple[int, float]]:
    """(word number, weight) of the words that speak for toxicity."""
    return [(i, w) for i, w in enumerate(map(weights.__getitem__, words)) if w]


def maximal_segments(hits: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, sum), in linear time.

    Every word outside ``hits`` counts ``-cost``.  Each segment keeps a link to
    the nearest earlier one that starts from a lower running sum, so merging
    never looks at a segment twice.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for i, w in hits:
        low = total - cost * (i - before - 1)
        total, before = low + w, i
        start, high = i, total
        back = len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= low:
                back = found[back][4]
            if back < 0 or found[back][3] >= high:
                break
            start, _, low, _, link = found[back]
            del found[back:]
            back = link
        found.append((start, i, low, high, back))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Term weights, the cost of an ordinary word, the chance statistics and the logistic curve."""

    weights: dict[str, float] = field(default_factory=dict)
    cost: float = 0.01
    rate: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, best: float, n_words: int) -> float:
        """Minus the logarithm of how many segments as good as the best chance would bring."""
        return self.rate * best - math.log(self.scale * max(n_words, 1))

    def passages(self, text: str | None, max_expected: float = 0.01) -> list[tuple[int, int, float]]:
        """The segments that chance would bring less than ``max_expected`` times in such a text."""
        words = _WORD.findall((text or "").lower())
        found = maximal_segments(word_weights(words, _Weights(self.weights)), self.cost)
        return [s for s in found if self.evidence(s[2], len(words)) > -math.log(max_expected)]

    def score(self, best: float, n_words: int) -> float:
        x = self.slope * self.evidence(best, n_words) + self.offset if best else -30.0
        return 1 / (1 + math.exp(-min(max(x, -30.0), 30.0)))


class _Known(dict):
    """The terms of a word that are worth counting, looked up once per distinct word."""

    def __init__(self, wanted: set[str]):
        super().__init__()
        self.wanted = wanted

    def __missing__(self, word: str) -> list[str]:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found = [t for t in terms(word) if t in self.wanted]
        return found


def _document_counts(texts: DataFrame, wanted: set[str]) -> DataFrame:
    """(term, n): in how many texts each wanted term stands, summed over each batch first."""
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches):
        known = _Known(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                counts = Counter()
                for text in part.column(0):
                    words = set(_WORD.findall((text.as_py() or "").lower()))
                    counts.update({t for w in words for t in known[w]})
                yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                                 ["term", "n"])

    return texts.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _toxic_terms(batches):
    """(term, text number, previous word) for the words of toxic texts, the last two as hashes."""
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            rows = set()
            for text in batch.column(0).slice(at, 100):
                words = _WORD.findall((text.as_py() or "").lower())
                own = crc32((text.as_py() or "").encode())
                rows |= {(t, own, crc32(before.encode())) for before, w in zip(["", *words], words) for t in terms(w)}
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
                ["term", "text", "before"])


def _learn_weights(texts: DataFrame) -> dict[str, float]:
    """Log-odds of the terms that stand in toxic documents significantly more often than in clean ones.

    A term counts in toxic texts once per distinct word before it, so the words
    of one much-copied toxic text do not pass for toxic words.
    """
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n1, n0 = size.get(1, 0), size.get(0, 0)
    if not n1 or not n0:
        return {}
    found = texts.where("toxic = 1").select("text").mapInArrow(_toxic_terms, "term string, text long, before long")
    often = (found.groupBy("term").agg(F.least(F.count_distinct("text"), F.count_distinct("before")).alias("n")).where(F.col("n") >= MIN_TOXIC)
             .collect())
    clean = {r["term"]: r["n"] for r in _document_counts(texts.where("toxic = 0"), {r["term"] for r in often}).collect()}
    weights = {}
    for r in often:
        a, b = r["n"] + PRIOR, clean.get(r["term"], 0) + PRIOR
        odds = math.log(a / (n1 + 2 * PRIOR - a)) - math.log(b / (n0 + 2 * PRIOR - b))
        if odds >= max(MIN_ODDS, MIN_Z * math.sqrt(1 / a + 1 / b)):
            weights[r["term"]] = odds
    return weights


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve with a weak pull to (0, 0), by Newton's method."""
    design = np.stack([x, np.ones(len(x))], axis=1)
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p) + 1e-9)[:, None]).T @ design + 0.1 * np.eye(2), design.T @ (y - p) - 0.1 * at)
        at += np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learns from labelled documents: ``docs`` (doc_id, text), ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_labelled`` labels are used, chosen by a hash of the id, so
    they can be broadcast and no text is moved.  Without labels of both kinds
    the model finds nothing toxic.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # Weights are judged on other texts than they were learned from.
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("judged")))
    model = ToxicityModel(_learn_weights(texts.where("not judged")))
    if not model.weights:
        return model
    sent = docs.sparkSession.sparkContext.broadcast(model.weights)

    def hits(batches):
        weights = _Weights(sent.value)
        for batch in batches:
            n, found = [], []
            for text in batch.column(0):
                words = _WORD.findall((text.as_py() or "").lower())
                n.append(len(words))
                found.append([{"at": i, "weight": w} for i, w in word_weights(words, weights)])
            hit = pa.list_(pa.struct([("at", pa.int32()), ("weight", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(n, pa.int64()), pa.array(found, hit)], ["toxic", "n", "hits"])

    seen = texts.where("judged").select("text", "toxic").mapInArrow(hits, "toxic int, n long, hits array<struct<at:int,weight:double>>").collect()
    words = {y: sum(r["n"] for r in seen if r["toxic"] == y) + 1 for y in (0, 1)}
    share = {y: (sum(len(r["hits"]) for r in seen if r["toxic"] == y) + 1) / (words[y] + 1) for y in (0, 1)}
    model.cost = max(math.log((1 - min(share[0], 0.5)) / (1 - min(share[1], 0.9))), 1e-4)
    segments = [maximal_segments([(h["at"], h["weight"]) for h in r["hits"]], model.cost) for r in seen]
    clean = [s[2] for r, found in zip(seen, segments) if not r["toxic"] for s in found]
    # Chance segments in clean text are rare; how fast they thin out with the sum gives the rate.
    least = min(model.weights.values())
    model.rate = (len(clean) + 1) / (sum(x - least for x in clean) + 1)
    model.scale = (len(clean) + 1) * math.exp(model.rate * least) / words[0]
    best = [max((s[2] for s in found), default=0.0) for found in segments]
    with_hits = [(model.evidence(x, r["n"]), r["toxic"]) for r, x in zip(seen, best) if x]
    if with_hits:
        model.slope, model.offset = _fit_curve(*np.array(with_hits, float).T)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds score (0 to 1) and n_passages, the number of significant segments, to ``docs``.

    Only ``text`` is looked at.  A null or empty text has no toxic words and scores near 0.
    The result is (doc, score, n_passages) with the input row in ``doc``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sent.value
        weights = _Weights(model.weights)
        for column in columns:
            scores, passages = [], []
            for text in column:
                words = _WORD.findall((text.as_py() or "").lower())
                found = maximal_segments(word_weights(words, weights), model.cost)
                scores.append(model.score(max((s[2] for s in found), default=0.0), len(words)))
                passages.append(sum(model.evidence(s[2], len(words)) > -math.log(0.01) for s in found))
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(passages, pa.int64())], ["score", "n_passages"])

    # only the text goes to Python; the other columns stay where they are
    judged = F.arrow_udf(judge, "score double, n_passages long").asNondeterministic()("text")
    return docs.select(F.struct("*").alias("doc"), judged.alias("found")).select("doc", "found.score", "found.n_passages")
