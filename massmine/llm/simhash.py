"""Near duplicates by SimHash, with the code words of a covering code as meeting points.

Two fingerprints that differ in at most three of their 64 bits differ in at most
one bit of one half.  Each half of 31 bits has its own anchors, the words of the
perfect Hamming code: every value lies within one bit of exactly one anchor, its
home.  A fingerprint also goes to the anchors within two bits, the covering
radius plus the one bit, so it meets every partner at the partner's home.  An
anchor's rows are compared on all 64 bits, and only the links that join separate
groups leave the task, so a crowded anchor gives no more links than it has rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from massmine.operators.graph import connected_components
from massmine.session import cut_lineage

SHINGLE = 3
SEED = 42
MAX_BITS = 3
HOMES_PER_BLOCK = 8192
ROWS_AT_ONCE = 1 << 15

_PART = 31
_places = np.arange(1, _PART + 1)
#: For each check bit, the places of a half that it covers.
_CHECKS = [np.uint64(sum(1 << int(p - 1) for p in _places if p >> k & 1)) for k in range(5)]
#: For each syndrome but 0, the 15 pairs of places whose change leads to another anchor.
_PAIRS = np.array([[(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, _PART + 1) if i < i ^ s] for s in range(1, _PART + 1)], np.uint64)
#: The eight bits of a byte as the eight bytes of a number, which can be summed 255 times.
_SPREAD = np.array([sum((b >> k & 1) << 8 * k for k in range(8)) for b in range(256)], np.uint64)


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case.  A bit is
    set if more than half of the shingles' XXH64 values have it.  A text with
    fewer words than a shingle counts as one shingle; without words it gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(SHINGLE, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last))
    lanes = np.add.reduceat(_SPREAD[hashes.astype("<u8").view(np.uint8).reshape(-1, 8)], np.arange(0, len(last), 255))
    counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            found = np.fromiter((fingerprint(t.as_py()) for t in part.column(1)), np.uint64, part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 31-bit values, the home anchor of each, and the other anchors within two bits with their values' places."""
    syndrome = sum((np.bitwise_count(values & m).astype(np.int64) & 1) << k for k, m in enumerate(_CHECKS))
    off = np.flatnonzero(syndrome)
    home = values.copy()
    home[off] ^= np.uint64(1) << (syndrome[off] - 1).astype(np.uint64)
    return home, np.stack([np.repeat(off, _PAIRS.shape[1]).astype(np.uint64), (values[off, None] ^ _PAIRS[syndrome[off] - 1]).ravel()])


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, fingerprint, away): each fingerprint at its home and at the other anchors near it, for both halves."""
    for batch in batches:
        rows = np.asarray(batch.column(0)).view(np.uint64)
        for half in (0, 1):
            home, (at, other) = anchors(rows >> np.uint64(32 * half) & np.uint64((1 << _PART) - 1))
            cell = np.concatenate((home, other)) << np.uint64(1) | np.uint64(half)
            away = np.arange(len(cell)) >= len(home)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.view(np.int64)), pa.array(np.concatenate((rows, rows[at.astype(np.int64)])).view(np.int64)), pa.array(away)],
                ["cell", "fingerprint", "away"])


def join_cells(cell: np.ndarray, values: np.ndarray, away: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near each other within the cells; rows are sorted by cell, those at home first."""
    ends = np.searchsorted(cell, cell, "right")
    group, links = np.arange(len(cell)), []
    rows, step = np.flatnonzero(~away), 1
    while len(rows := rows[rows + step < ends[rows]]):
        other = rows + step
        near = np.flatnonzero((np.bitwise_count(values[rows] ^ values[other]) <= max_bits) & (group[rows] != group[other]))
        if len(near):
            a, b = rows[near], other[near]
            low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
            once = np.unique(low * len(cell) + high, return_index=True)[1]
            links.append((a[once], b[once]))
            into = np.arange(len(cell))
            np.minimum.at(into, high[once], low[once])
            while (into[into] != into).any():
                into = into[into]
            group = into[group]
        step += 1
    a, b = (np.concatenate(x) for x in zip(*links)) if links else (rows, rows)
    return values[a], values[b]


def _links(max_bits: int):
    """Links of a partition that is sorted by (cell, block, away)."""
    def out(rows):
        cell, values, away = rows
        a, b = join_cells(cell, values, away, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def run(batches):
        kept = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))
        last, number = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([np.asarray(batch.column(0)), np.asarray(batch.column(1)).astype(np.int64)])
            new = (key[:, 1:] != key[:, :-1]).any(axis=0)
            first = last is not None and (key[:, 0] != last).any()
            cell = number + np.cumsum(np.concatenate(([first], new)))
            last, number = key[:, -1], int(cell[-1])
            now = (cell, np.asarray(batch.column(2)).view(np.uint64), batch.column(3).to_numpy(zero_copy_only=False))
            kept = tuple(np.concatenate(x) for x in zip(kept, now))
            if len(kept[0]) < ROWS_AT_ONCE:
                continue
            # the last cell may go on; what is at home there stays to meet the rest
            done = int(np.searchsorted(kept[0], number))
            if done < len(kept[0]) - ROWS_AT_ONCE // 2:
                yield out(kept)
                stay = (kept[0] == number) & (~kept[2] if kept[2][-1] else True)
                kept = tuple(x[stay] for x in kept)
            else:
                yield out(tuple(x[:done] for x in kept))
                kept = tuple(x[done:] for x in kept)
        if len(kept[0]):
            yield out(kept)
    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, homes_per_block: int = HOMES_PER_BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` (3 at most) of each other.

    An anchor that is home to very many is cut into blocks; those who come from
    elsewhere visit each of them.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    cells = prints.select("fingerprint").mapInArrow(_replicate, "cell long, fingerprint long, away boolean")
    crowded = (cells.where("not away").groupBy("cell").count().where(F.col("count") > homes_per_block)
               .select("cell", F.ceil(F.col("count") / homes_per_block).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    # rows at home meet those of the other blocks as visitors
    places = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(i.alias("block"), (F.col("away") | (i != own)).alias("away")))
    dealt = cells.join(crowded, "cell", "left").select("cell", "fingerprint", F.explode(places).alias("at"))
    return (dealt.select("cell", "at.block", "fingerprint", "at.away").repartition("cell", "block")
            .sortWithinPartitions("cell", "block", "away").mapInArrow(_links(max_bits), "a long, b long"))


def simhash_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups documents whose fingerprints lead to each other: (doc_id, fingerprint, component_id).

    ``fingerprint`` has 16 hex digits.  ``component_id`` is the smallest id that
    links lead to.  Null and blank texts have fingerprint zero and are linked
    like any others.  Repeated rows give repeated results; a row without an id
    can belong to a group but names none, so its group's id is null if no
    member has one.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = cut_lineage(docs.mapInArrow(_fingerprints, "doc_id long, fingerprint long"))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = near_links(distinct, max_bits)
    groups = connected_components(distinct.select(F.col("fingerprint").alias("id")), links)
    named = cut_lineage(distinct.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint"))
    ids = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = named.join(ids, "label").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
