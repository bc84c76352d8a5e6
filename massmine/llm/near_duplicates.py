"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct set of word shingles gets a short MinHash signature.  The forest
holds one sorted order per signature position: order ``i`` sorts the signatures
rotated so that value ``i`` comes first.  Neighbours in an order have the
longest common prefixes, so how deep two sets must agree adapts to the region:
one shared value is enough where few sets share it, while sets that share a
popular passage meet only those that agree further.  Candidates are confirmed
on their full shingle sets before they link documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from massmine.llm.arrays import constants, find_words, folded_values, hash_words, mix, text_chunks
from massmine.operators.graph import connected_components
from massmine.session import cut_lineage

ORDERS = 16
NEIGHBOURS = 6
HUBS = 4
MIN_EQUAL = 5
FILTER_BITS = 1 << 23
#: How many candidates per document are confirmed at a time; the last step takes all that are left.
LINKS_TRIED = (4, None)
#: Sets are compared on so many bytes of each shingle's hash.
HASH_BYTES = 5

_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, row by row.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text with fewer than ``size`` words has one shingle, all its words.
    """
    values, factors = folded_values(), constants(size, 2)
    for _, data, offsets in text_chunks(column):
        starts, ends, rows = find_words(data, offsets, _IN_WORD)
        words = hash_words(data, starts, ends, values)
        n = max(len(words) - size + 1, 0)
        full = np.zeros(n, np.uint64)
        for i in range(size):
            full += words[i:i + n] * factors[i]
        full = mix(full)
        for lo, hi in zip(rows[:-1], rows[1:]):
            if hi - lo >= size:
                yield np.unique(full[lo:hi - size + 1])
            elif hi > lo:
                yield mix((words[lo:hi] * factors[:hi - lo]).sum(keepdims=True) + np.uint64(hi - lo))
            else:
                yield full[:0]


def _signature(shingles: np.ndarray, keys: np.ndarray) -> np.ndarray:
    low = np.full(len(keys), 0xFFFFFFFF, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096, None] ^ keys
        part *= keys
        low = np.minimum(low, (part >> np.uint64(32)).min(axis=0))
    return low.astype(">u4")


def _signatures(size: int, orders: int):
    def run(batches):
        keys = constants(orders, 3)
        for batch in batches:
            n, first, second, signs = [], [], [], []
            for s in shingle_sets(batch.column(1), size):
                n.append(len(s))
                first.append(int(s.sum().astype(np.int64)))
                second.append(int(mix(s).sum().astype(np.int64)))
                signs.append(_signature(s, keys).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array(signs, pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def _rotations(orders: int):
    """One row per order: the order's number and the signature from that position on."""
    def run(batches):
        for batch in batches:
            ids = np.asarray(batch.column(0))
            signs = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(ids), 4 * orders)
            for i in range(orders):
                turned = np.concatenate((np.full((len(ids), 1), i, np.uint8), np.roll(signs, -4 * i, axis=1)), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in turned], pa.binary()), batch.column(0), batch.column(1)],
                    ["label", "id", "n_shingles"])
    return run


def _near_rows(labels: np.ndarray, neighbours: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (later, earlier) of neighbours in the sorted order."""
    for step in range(1, min(neighbours, len(labels) - 1) + 1):
        rows = np.arange(step, len(labels))
        yield rows, rows - step


def _central_rows(labels: np.ndarray, hubs: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (row, hub) inside each region, the rows that share their first value.

    Copies of one text can be further from each other than from the text they
    were made of.  Its signature has the values that are most frequent in the
    region, so the rows with the most frequent values are everyone's candidates.
    """
    new = np.concatenate(([True], (labels[1:, :2] != labels[:-1, :2]).any(axis=1)))
    region = np.cumsum(new) - 1
    start, size = np.flatnonzero(new), np.bincount(region)
    rows = np.flatnonzero(size[region] > 2)
    if not len(rows):
        return
    score = np.zeros(len(rows), np.int64)
    for column in labels[rows, 2:].T:
        _, at, n = np.unique(region[rows] << 32 | column, return_inverse=True, return_counts=True)
        score += n[at]
    best = np.empty(len(labels), np.int64)
    best[rows] = rows[np.lexsort((-score, region[rows]))]
    for k in range(hubs):
        some = rows[size[region[rows]] > k]
        yield some, best[start[region[some]] + k]


def _pairs(labels: np.ndarray, ids: np.ndarray, sizes: np.ndarray, neighbours: int, hubs: int, min_equal: int):
    """Pairs (id, other, values in common) that share a prefix and could be similar enough.

    Pairs with a hub count as agreeing on more, so that they are tried first.
    """
    for rows, bonus in ((_near_rows(labels, neighbours), 0), (_central_rows(labels, hubs), labels.shape[1])):
        for a, b in rows:
            near = (labels[a, :2] == labels[b, :2]).all(axis=1) & (ids[a] != ids[b])
            near &= 100 * np.minimum(sizes[a], sizes[b]) >= 75 * np.maximum(sizes[a], sizes[b])
            a, b = a[near], b[near]
            n = (labels[a, 1:] == labels[b, 1:]).sum(axis=1)
            keep = n >= min_equal
            yield ids[a[keep]], ids[b[keep]], n[keep] + bonus


def _neighbours(orders: int, neighbours: int, hubs: int, min_equal: int):
    """Candidate pairs of a sorted partition; its first and last rows come out too, with their labels."""
    names = ["id", "other", "n_equal", "label", "n_shingles"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]

    def table(batch):
        raw = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(batch.num_rows, 4 * orders + 1)
        values = np.ascontiguousarray(raw[:, 1:]).view(">u4").astype(np.int64)
        return np.concatenate((raw[:, :1].astype(np.int64), values), axis=1)

    def border(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[1] for r in rows], pa.int64()), pa.array([None] * len(rows), pa.int64()),
             pa.array([None] * len(rows), pa.int64()), pa.array([r[0] for r in rows], pa.binary()),
             pa.array([r[2] for r in rows], pa.int64())], names)

    def run(batches):
        kept, head, tail = None, 0, []
        for batch in batches:
            if not batch.num_rows:
                continue
            if head < neighbours:
                first = batch.slice(0, neighbours - head)
                head += first.num_rows
                yield border(list(zip(*(c.to_pylist() for c in first.columns))))
            last = batch.slice(max(batch.num_rows - neighbours, 0))
            tail = (tail + list(zip(*(c.to_pylist() for c in last.columns))))[-neighbours:]
            now = [table(batch), np.asarray(batch.column(1)), np.asarray(batch.column(2))]
            if kept is not None:
                now = [np.concatenate(x) for x in zip(kept, now)]
            kept = [x[-neighbours:] for x in now]
            for a, b, n in _pairs(*now, neighbours, hubs, min_equal):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a), pa.array(b), pa.array(n), pa.nulls(len(a), types[3]), pa.nulls(len(a), types[4])], names)
        if tail:
            yield border(tail)
    return run


def _border_pairs(orders: int, neighbours: int, min_equal: int):
    inner = _neighbours(orders, neighbours, 0, min_equal)

    def run(batches):
        for out in inner(b.select([3, 0, 4]) for b in batches):
            if out.column(3).null_count:
                yield out.select([0, 1, 2])
    return run


def candidate_pairs(sets: DataFrame, orders: int = ORDERS, neighbours: int = NEIGHBOURS, hubs: int = HUBS,
                    min_equal: int = MIN_EQUAL) -> DataFrame:
    """Pairs (id, other, n_equal) of sets that are near each other in some order of the forest.

    The orders are dealt out by ranges of the whole rotated signature, so a
    value that very many sets share is spread over many tasks.  Rows at the
    borders of two ranges meet in a second, small pass.  An id has a bounded
    number of rows, as each order adds a few.
    """
    labels = sets.select("id", "n_shingles", "signature").mapInArrow(_rotations(orders), "label binary, id long, n_shingles long")
    found = cut_lineage(labels.orderBy("label", "id").mapInArrow(
        _neighbours(orders, neighbours, hubs, min_equal), "id long, other long, n_equal long, label binary, n_shingles long"))
    # a few rows per task of the sort
    borders = found.where("label is not null").distinct().coalesce(1).sortWithinPartitions("label", "id").mapInArrow(
        _border_pairs(orders, neighbours, min_equal), "id long, other long, n_equal long")
    pairs = found.where("label is null").select("id", "other", "n_equal").unionByName(borders)
    return pairs.groupBy("id", "other").agg(F.max("n_equal").alias("n_equal"))


def _id_filter(ids: DataFrame, bits: int) -> np.ndarray:
    """A bit map of fixed size that has the hashed slot of every id set."""
    slot = F.pmod(F.xxhash64("id"), F.lit(bits))
    words = (ids.select(F.floor(slot / 32).alias("word"), F.pow(F.lit(2.0), slot % 32).cast("long").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    out = np.zeros(bits // 32, np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def _sets_of(docs: DataFrame, ids: DataFrame, size: int, bits: int) -> DataFrame:
    """(id, shingles) of the wanted ids; the bit map drops most other rows before any text is moved."""
    wanted = docs.sparkSession.sparkContext.broadcast(_id_filter(ids, bits))

    def run(batches):
        for batch in batches:
            slot = np.asarray(batch.column(2))
            keep = pa.array(((wanted.value[slot // 32] >> (slot % 32).astype(np.uint32)) & 1).astype(bool))
            batch = batch.filter(keep)
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [s.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes() for s in shingle_sets(part.column(1), size)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(bits)).alias("slot")
    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", slot)
            .mapInArrow(run, "id long, shingles binary").join(ids, "id", "left_semi"))


def _hashes(packed: pa.Scalar) -> np.ndarray:
    short = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(short, ((0, 0), (0, 8 - HASH_BYTES))).view("<u8").ravel()


def _confirm(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = _hashes(x), _hashes(y)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def confirmed_pairs(pairs: DataFrame, docs: DataFrame, size: int, percent: int, bits: int = FILTER_BITS) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = _sets_of(docs, ids, size, bits)
    left = pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "x"}), "a")
    both = left.join(sets.withColumnsRenamed({"id": "b", "shingles": "y"}), "b")
    return both.select("a", "b", "x", "y").mapInArrow(_confirm(percent), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, orders: int = ORDERS,
                    neighbours: int = NEIGHBOURS, hubs: int = HUBS, min_equal: int = MIN_EQUAL) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: (doc_id, n_shingles, component_id,
    kept).  ``component_id`` is the smallest id that links lead to, ``kept`` says
    whether it is the document's own.  A null or blank text has no shingles
    and is linked with nothing.  Texts with equal sets are one node of the graph.
    Rows that repeat both id and text get equal results; a null id can be linked
    to a group but never names one that has another id.  Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signs = cut_lineage(docs.mapInArrow(
        _signatures(size, orders), "doc_id long, n_shingles long, set_a long, set_b long, signature binary"))
    same = ["n_shingles", "set_a", "set_b"]
    # equal sets have equal signatures, so any of them will do
    sets = cut_lineage(signs.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature")))
    nodes = sets.where("id is not null")
    pairs = cut_lineage(candidate_pairs(nodes, orders, neighbours, hubs, min_equal))

    # The best links per document join most of a group; only pairs that still cross groups need the rest of the work.
    a, b = F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
    best = Window.partitionBy("id").orderBy(F.desc("n_equal"), F.xxhash64("id", "other"))
    links, groups, left = None, None, pairs
    for width in LINKS_TRIED:
        now = left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= width) if width else left
        now = cut_lineage(now.select(a, b).distinct())
        found = confirmed_pairs(now, docs, size, percent)
        links = cut_lineage(found if links is None else links.union(found))
        groups = cut_lineage(connected_components(nodes.select("id"), links))
        ends = (groups.withColumnsRenamed({"id": c, "label": f"of_{c}"}) for c in ("id", "other"))
        tried = now.select(F.col("a").alias("id"), F.col("b").alias("other"))
        tried = tried.union(tried.select("other", "id"))
        left = left.join(next(ends), "id").join(next(ends), "other").where("of_id != of_other").join(tried, ["id", "other"], "left_anti")
        left = cut_lineage(left.select("id", "other", "n_equal"))
        if left.isEmpty():
            break
    named = sets.join(groups, "id", "left").select(*same, F.coalesce("label", "id").alias("component_id"))
    return (signs.join(named, same, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
