"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at places that depend only on the few symbols
around them, found by deterministic coin tossing.  A phrase's name is a hash
of its symbols, and the names are cut into phrases in turn.  Equal
substrings thus get equal names inside, wherever they start.  The fingerprint
is a MinHash signature of the names of the upper levels.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from massmine.llm.arrays import constants, hash_ranges, mix, text_chunks
from massmine.llm.pieces import text_slices

LEVELS = (2, 3, 4)
SLOTS = 64
ROWS_PER_RANGE = 20_000
_SYMBOLS = constants(256, 7)


def _toss(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels by the lowest bit in which a symbol differs from the one before; neighbours keep different labels."""
    before = np.concatenate((x[:1], x[:-1]))
    before[first] = ~x[first]
    differ = x ^ before
    lowest = differ & (~differ + np.uint64(1))
    place = (lowest.astype(np.float64).view(np.int64) >> 52) - 1023
    return (2 * place + ((x & lowest) != 0)).astype(np.uint64)


def parse_level(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrase names of each text's symbols, and where each text's phrases start."""
    full = np.flatnonzero(np.diff(offsets))
    # runs of one symbol become one symbol, so that neighbours differ
    new = np.concatenate(([True], symbols[1:] != symbols[:-1]))
    new[offsets[full]] = True
    at = np.flatnonzero(new)
    size = np.diff(np.concatenate((at, [len(symbols)])))
    runs = np.where(size > 1, mix(symbols[at] + size.astype(np.uint64)), symbols[at])
    starts = np.searchsorted(at, offsets)
    first = starts[full]
    labels = runs
    for _ in range(3):
        labels = _toss(labels, first)
    labels = labels.astype(np.int64)
    left, right = np.concatenate(([-1], labels[:-1])), np.concatenate((labels[1:], [-1]))
    right[starts[full + 1] - 1] = -1
    cut = (labels > left) & (labels > right)
    cut[first] = True
    begin = np.flatnonzero(cut)
    return hash_ranges(runs, begin, np.concatenate((begin[1:], [len(runs)]))), np.searchsorted(begin, starts)


def signatures(texts: list[str]) -> np.ndarray:
    """A row of ``SLOTS`` 16-bit values per text; all zero for an empty text."""
    out = np.zeros((len(texts), SLOTS), np.uint16)
    keys = constants(SLOTS, 8)
    for row, data, offsets in text_chunks(pa.array(texts, pa.large_string())):
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            continue
        symbols, low = _SYMBOLS[data], np.full((SLOTS, len(full)), 0xFFFFFFFF, np.uint64)
        for level in range(1, max(LEVELS) + 1):
            symbols, offsets = parse_level(symbols, offsets)
            if level in LEVELS:
                for k, key in enumerate(keys):
                    low[k] = np.minimum(low[k], np.minimum.reduceat((symbols ^ key) * key >> np.uint64(32), offsets[full]))
        out[row + full] = (mix(low) & np.uint64(0xFFFF)).T
    return out


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots of two fingerprints; 1 for two empty texts, 0 for an empty and another."""
    slots = F.sequence(F.lit(1), F.lit(4 * SLOTS), F.lit(4))
    equal = F.size(F.filter(slots, lambda i: F.substring(a, i, F.lit(4)) == F.substring(b, i, F.lit(4))))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(equal / SLOTS)


def _hex(texts: list[str]) -> list[str]:
    return [s.astype(">u2").tobytes().hex() if t else "" for s, t in zip(signatures(texts), texts)]


def fingerprint(docs: DataFrame) -> DataFrame:
    """Fingerprints every text: (doc_id, fingerprint), a null text like an empty one."""
    def run(batches):
        for batch in batches:
            prints = [p for texts in text_slices(batch.column(1)) for p in _hex([t or "" for t in texts])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])
    return docs.select("doc_id", "text").mapInArrow(run, docs.select("doc_id", F.lit("").alias("fingerprint")).schema)


def _packed(limits: list[int], heads: dict[int, int]):
    """Deals texts out by ranges of ids; a range also gets a copy of the text that follows its last."""
    def run(batches):
        pack = zstandard.ZstdCompressor(level=1).compress
        bounds = np.array(limits, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(0).to_pylist()
                order = np.array([-(1 << 63) if i is None else i for i in ids], np.int64)
                texts = [pack((t.as_py() or "").encode()) for t in part.column(1)]
                ranges = np.searchsorted(bounds, order, "right").tolist()
                rows = [(r, 0, o, i, t) for r, o, i, t in zip(ranges, order.tolist(), ids, texts)]
                rows += [(heads[o], 1, o, i, t) for _, _, o, i, t in rows if o in heads]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["part", "copy", "place", "doc_id", "text"])
    return run


def _compare(batches):
    """Follows the texts of each range in order; a text is edited with the one after it."""
    unpack = zstandard.ZstdDecompressor().decompress
    last = None

    def results(rows):
        texts, edited = [r[1] for r in rows], [r[2] for r in rows]
        return pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in rows], pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(_hex(texts), pa.string()), pa.array(_hex(edited), pa.string()), pa.array(_hex([r[3] for r in rows]), pa.string())],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])

    done, size = [], 0
    for batch in batches:
        for part, copy, doc_id, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4))):
            text = unpack(text).decode()
            if last is not None and last[0] == part and not last[1]:
                own = last[3]
                n = len(own) // 4
                done.append((last[2], own, own[:len(own) - n] + text[:n], text))
                size += len(own)
            last = (part, copy, doc_id, text)
            if size > 1 << 21:
                yield results(done)
                done, size = [], 0
    if done:
        yield results(done)


def compare_with_edited(docs: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Fingerprints every text and an edited form of it, whose last quarter is the start of the next text.

    Texts follow each other by ``doc_id``, a null id first, and the first follows the last.  Returns
    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next); the last two are the likeness to the edited and to the next text.  A null text is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    place = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"))
    n = place.count()
    parts = max(n // rows_per_range, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    limits = sorted({int(x) for x in place.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts)}) if n else []
    # One id per range: the first, whose text is needed by the range before.
    bounds = F.array(*map(F.lit, limits)).cast("array<long>")
    firsts = sorted((r["part"], r["head"]) for r in place.groupBy(F.size(F.filter(bounds, lambda b: b <= F.col("place"))).alias("part"))
                    .agg(F.min("place").alias("head")).collect())
    heads = {head: firsts[i - 1][0] for i, (_, head) in enumerate(firsts)}
    rows = docs.mapInArrow(_packed(limits, heads), "part long, copy long, place long, doc_id long, text binary")
    dealt = rows.repartition(parts, "part").sortWithinPartitions("part", "copy", "place", "text")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"
    out = dealt.mapInArrow(_compare, schema)
    return out.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                      likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                      likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
