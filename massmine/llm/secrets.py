"""Secrets in texts: known patterns, and windows of high Shannon entropy in long unbroken strings."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Patterns of known secrets, in the order in which spans with one start are listed.
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_ASSIGN, MIN_ACCESS, MIN_HEX = 8, 16, 32
KINDS = ("assign", "access", "hex", "entropy")

#: Strings that entropy is measured on. A window's class is the first that holds all its
#: characters, each with the bits per character that ordinary text of the class stays below.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
WINDOW = 20
#: Digits reach 3.32 bits at most. Long German compounds, the most varied words without digits, reach 3.6.
CLASSES = (("digits", "0123456789", 2.8), ("hex", "0123456789abcdefABCDEF", 3.1), ("letters", "", 3.7), ("mixed", "", 3.7))
#: Strings that look random but are no secrets: UUIDs, dates and times, file paths, runs of one separator.
#: The words of a path need separators between them, so that a string can be split in one way only.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|\d{4}-\d\d-\d\d[T_-]?[\d-]*|[/_-]*[A-Za-z]{1,15}([/_-]+[A-Za-z]{1,15})+[/_-]*|.*([-=_/+])\3{3}.*|(?i:.*(example|sample|test|dummy|placeholder).*)")

_DIGIT, _HEX, _LETTER, _OTHER = 1, 2, 4, 8
_CLASS = {c: _DIGIT if c.isdigit() else _LETTER | (_HEX if c in "abcdefABCDEF" else 0) for c in
          "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"}
_TERMS = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def _limit(n_digits: int, n_hex: int, n_letters: int, n_other: int) -> float:
    """The entropy limit of a window's class, from how many of its characters are of each kind."""
    if n_other == 0 and n_letters == 0:
        return CLASSES[0][2]
    if n_other == 0 and n_letters == n_hex:
        return CLASSES[1][2] if n_digits else CLASSES[2][2]
    return CLASSES[3][2] if n_digits else CLASSES[2][2]


def random_spans(text: str) -> list[tuple[int, int]]:
    """Parts of a string whose sliding windows all exceed their class's entropy limit.

    Moving the window by one changes two character counts, so each step takes constant time.
    """
    counts: dict[str, int] = {}
    kinds = {1: 0, 2: 0, 4: 0, 8: 0}
    total, spans = 0.0, []

    def change(c: str, by: int) -> float:
        n = counts.get(c, 0)
        counts[c] = n + by
        own = _CLASS.get(c, _OTHER)
        for k in kinds:
            if own & k:
                kinds[k] += by
        return _TERMS[n + by] - _TERMS[n]

    for i, c in enumerate(text):
        if i >= WINDOW:
            total += change(text[i - WINDOW], -1)
        total += change(c, 1)
        if i + 1 >= WINDOW and math.log2(WINDOW) - total / WINDOW >= _limit(*kinds.values()):
            start = i + 1 - WINDOW
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, sorted; a null text has none.

    Random spans are reported where no pattern has matched and no allowed string stands.
    """
    text = text or ""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGN]
    long = list(CANDIDATE.finditer(text))
    for m in long:  # the other patterns match inside such strings only
        found += [(x.start(), 1, x.end()) for x in ACCESS.finditer(text, *m.span()) if x.end() - x.start() >= MIN_ACCESS]
        found += [(x.start(), 2, x.end()) for x in HEX.finditer(text, *m.span()) if x.end() - x.start() >= MIN_HEX]
    known = sorted(found)
    for m in long:
        if m.end() - m.start() < WINDOW or ALLOWED.fullmatch(m[0]):
            continue
        for a, b in random_spans(m[0]):
            a, b = a + m.start(), b + m.start()
            if not any(s < b and a < e for s, _, e in known):
                found.append((a, 3, b))
    return sorted(found)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every text, with spans as an array of (kind, start, end) in code points, end exclusive."""
    def run(batches):
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span)], ["doc_id", "spans"])

    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id", F.array().cast("array<struct<kind:string,start:long,end:long>>").alias("spans")).schema
    return rows.mapInArrow(run, schema)
