"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

Every node of the tree has a few split points, and a vector belongs to the
nearest.  For each split point the node keeps the least and greatest distance to
the vectors below each of its siblings.  A search for a window of scores is a
search between two radii, an annulus.  It skips a sibling whose distances rule
out every vector of the annulus, and compares the leaves that are left exactly.

The highest inner product is the least distance once all vectors have the same
length, so each gets one more coordinate that makes up for what it lacks.  The
split points come from a bounded sample; leaves and distances cover all vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from massmine.session import cut_lineage

SAMPLE_ROWS = 8192
FAN_OUT = 8
BLOCK_ROWS = 4096
QUERY_ROWS = 16384
_FOUND = "anchor_id long, slot int, id long, score double"


@dataclass
class Tree:
    """Split points by node, what lies below each (a node, or -1 - leaf), and the distances to the siblings' vectors."""

    length: float
    points: list[np.ndarray]
    below: list[np.ndarray]
    least: np.ndarray | None = None
    greatest: np.ndarray | None = None

    @property
    def n_leaves(self) -> int:
        return max(1, sum(int((b < 0).sum()) for b in self.below))

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """The rows with the coordinate that gives all the same length."""
        short = self.length ** 2 - np.einsum("ij,ij->i", rows, rows)
        return np.concatenate((rows, np.sqrt(np.maximum(short, 0))[:, None]), axis=1)

    def distances(self, node: int, lifted: np.ndarray) -> np.ndarray:
        """From every row to every split point of the node; a row of any length will do."""
        own = np.einsum("ij,ij->i", lifted, lifted)[:, None]
        return np.sqrt(np.maximum(own + self.length ** 2 - 2 * lifted @ self.points[node].T, 0))

    def descend(self, lifted: np.ndarray):
        """Yields (node, rows there, their distances to its split points, the nearest point of each), top down."""
        todo = [(0, np.arange(len(lifted)))] if self.points else []
        while todo:
            node, rows = todo.pop()
            away = self.distances(node, lifted[rows])
            nearest = away.argmin(axis=1)
            yield node, rows, away, nearest
            todo += [(int(b), rows[nearest == j]) for j, b in enumerate(self.below[node]) if b >= 0 and (nearest == j).any()]

    def leaves(self, lifted: np.ndarray) -> np.ndarray:
        """The leaf of every row."""
        leaf = np.zeros(len(lifted), np.int64)
        for node, rows, _, nearest in self.descend(lifted):
            leaf[rows] = np.maximum(-1 - self.below[node][nearest], 0)
        return leaf

    def within(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, leaf) for the leaves that may hold a vector whose score with the query is from low to high."""
        if not self.points:
            return np.arange(len(queries)), np.zeros(len(queries), np.int64)
        lifted = np.concatenate((queries, np.zeros((len(queries), 1))), axis=1)
        total = np.einsum("ij,ij->i", queries, queries) + self.length ** 2
        slack = 1e-5 * (self.length + np.sqrt(total))
        inner = np.sqrt(np.maximum(total - 2 * high, 0)) - slack
        outer = np.sqrt(np.maximum(total - 2 * low, 0)) + slack
        todo, found = [(0, np.arange(len(queries)))], []
        while todo:
            node, rows = todo.pop()
            away = self.distances(node, lifted[rows])[:, :, None]
            near, far = self.least[node][None], self.greatest[node][None]
            near, far = near[:, :away.shape[1], :away.shape[1]], far[:, :away.shape[1], :away.shape[1]]
            # a vector's distance from the query lies between |away - its distance from the point| and their sum
            may = (np.maximum(away - far, near - away) <= outer[rows, None, None]) & (away + far >= inner[rows, None, None])
            for j, b in enumerate(self.below[node]):
                kept = rows[may[:, :, j].all(axis=1)]
                if len(kept):
                    todo.append((int(b), kept)) if b >= 0 else found.append((kept, np.full(len(kept), -1 - b)))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def fit_tree(sample: np.ndarray, length: float, leaf_rows: int, fan_out: int = FAN_OUT) -> Tree:
    """Splits a sample until at most ``leaf_rows`` are left; split points are far from each other."""
    tree = Tree(length, [], [])
    lifted = tree.lift(sample)
    todo, n_leaves = [(np.arange(len(sample)), None)], 0
    while todo:
        rows, parent = todo.pop(0)
        picked = [0]
        away = np.linalg.norm(lifted[rows] - lifted[rows[:1]], axis=1) if len(rows) > leaf_rows else np.zeros(1)
        while len(picked) < fan_out and away.max() > 1e-3 * length:
            picked.append(int(away.argmax()))
            away = np.minimum(away, np.linalg.norm(lifted[rows] - lifted[rows[picked[-1]]], axis=1))
        if parent is not None:
            tree.below[parent[0]][parent[1]] = len(tree.points) if len(picked) > 1 else -1 - n_leaves
        if len(picked) == 1:
            n_leaves += 1
            continue
        node = len(tree.points)
        tree.points.append(lifted[rows[picked]])
        tree.below.append(np.zeros(len(picked), np.int64))
        nearest = tree.distances(node, lifted[rows]).argmin(axis=1)
        todo += [(rows[nearest == j], (node, j)) for j in range(len(picked))]
    return tree


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors stored as bytes, one per row; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    parts = [np.frombuffer(v.as_buffer()) for v in column]
    if all(len(p) == width for p in parts):
        return np.concatenate(parts).reshape(-1, width) if parts else np.zeros((0, width))
    out = np.zeros((len(parts), width))
    for row, p in zip(out, parts):
        row[:len(p)] = p
    return out


def _whole_numbers(factor: int):
    """Vectors as floor(factor * x) in doubles, with their squared length."""
    def run(batches):
        for batch in batches:
            rows = [np.floor(factor * np.asarray(v.values, np.float64)) for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r.tobytes() for r in rows], pa.binary()), pa.array([float(r @ r) for r in rows], pa.float64())],
                ["id", "label", "vector", "square"])
    return run


def _ranges(tree: Tree, width: int):
    """(node, point, sibling, least, greatest) over the vectors of a task."""
    def run(batches):
        shape = (len(tree.points), FAN_OUT, FAN_OUT)
        least, greatest = np.full(shape, np.inf), np.full(shape, -np.inf)
        for batch in batches:
            for node, _, away, nearest in tree.descend(tree.lift(_matrix(batch.column(0), width))):
                for j in np.unique(nearest):
                    own = away[nearest == j]
                    least[node, :own.shape[1], j] = np.minimum(least[node, :own.shape[1], j], own.min(axis=0))
                    greatest[node, :own.shape[1], j] = np.maximum(greatest[node, :own.shape[1], j], own.max(axis=0))
        at = np.nonzero(greatest >= 0)
        yield pa.RecordBatch.from_arrays([*(pa.array(i) for i in at), pa.array(least[at]), pa.array(greatest[at])],
                                         ["node", "point", "sibling", "least", "greatest"])
    return run


@dataclass
class Index:
    """All vectors with their leaf, (id, label, vector, leaf), and the tree over them."""

    rows: DataFrame
    tree: Tree
    width: int
    blocks: np.ndarray


def build_index(vectors: DataFrame, factor: int, sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS) -> Index:
    """Indexes (id, label, vector).  ``sample_rows`` bounds what the split points are chosen from, nothing else."""
    typed = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector")
    whole = cut_lineage(typed.mapInArrow(_whole_numbers(factor), "id long, label long, vector binary, square double"))
    size = whole.agg(F.count("*").alias("n"), F.max("square").alias("square"), F.max(F.length("vector")).alias("bytes")).first()
    width = (size["bytes"] or 0) // 8
    sample = whole.orderBy(F.xxhash64("id"), "id").select("vector").limit(sample_rows).toArrow().column(0)
    tree = fit_tree(_matrix(sample, width), (size["square"] or 0) ** 0.5, max(32, len(sample) * block_rows // max(size["n"], 1)))

    def leaves(batches):
        for batch in batches:
            leaf = tree.leaves(tree.lift(_matrix(batch.column(2), width)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(leaf)], ["id", "label", "vector", "leaf"])

    rows = cut_lineage(whole.mapInArrow(leaves, "id long, label long, vector binary, leaf long"))
    # bounded by the tree's size, whatever the number of vectors
    ranges = (rows.select("vector").mapInArrow(_ranges(tree, width), "node long, point long, sibling long, least double, greatest double")
              .groupBy("node", "point", "sibling").agg(F.min("least"), F.max("greatest")).toPandas().to_numpy())
    at = tuple(ranges[:, :3].astype(np.int64).T)
    tree.least, tree.greatest = np.full((len(tree.points), FAN_OUT, FAN_OUT), np.inf), np.full((len(tree.points), FAN_OUT, FAN_OUT), -np.inf)
    tree.least[at], tree.greatest[at] = ranges[:, 3], ranges[:, 4]
    blocks = np.ones(tree.n_leaves, np.int64)
    for r in rows.groupBy("leaf").count().collect():
        blocks[r["leaf"]] = -(-r["count"] // block_rows)
    return Index(rows, tree, width, blocks)


def _visits(index: Index, home: bool):
    """Each query once per block of every leaf that it has to look at, or of its own leaf."""
    tree, width, blocks = index.tree, index.width, index.blocks

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                if home:
                    row, leaf = np.arange(part.num_rows), np.asarray(part.column(3))
                else:
                    wants = part.column(4).to_pylist()
                    low, high = (np.array([f(w[k] for w in ws) for ws in wants], np.float64) for k, f in (("low", min), ("high", max)))
                    row, leaf = tree.within(_matrix(part.column(2), width), low, high)
                row, leaf = np.repeat(row, blocks[leaf]), np.repeat(leaf, blocks[leaf])
                block = _number(row, leaf)
                for start in range(0, len(row), 5000):
                    some = slice(start, start + 5000)
                    out = part.take(pa.array(row[some]))
                    yield pa.RecordBatch.from_arrays([*out.columns[:3], pa.array(leaf[some]), out.column(4), pa.array(block[some])],
                                                     ["anchor_id", "label", "vector", "leaf", "wants", "block"])
    return run


def _number(row: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """Counts up from 0 within each run of equal (row, leaf)."""
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (leaf[1:] != leaf[:-1]))))[:len(row)]
    return np.arange(len(row)) - np.repeat(new, np.diff(np.append(new, len(row))))


def _compare(width: int, k: int, same: bool):
    """The best ``k`` of a block for every query and window."""
    def run(_, queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, vectors = np.asarray(rows["id"]), np.asarray(rows["label"]), _matrix(rows["vector"], width)
        anchors, own = np.asarray(queries["anchor_id"]), np.asarray(queries["label"])
        found = [(np.zeros(0), np.zeros(0), np.zeros(0), np.zeros(0))]
        for at in range(0, len(anchors) if len(ids) else 0, 256):
            part = queries.slice(at, 256)
            scores = _matrix(part["vector"], width) @ vectors.T
            for anchor, label, score, wants in zip(anchors[at:], own[at:], scores, part["wants"].to_pylist()):
                fits = (labels == label) == same
                fits &= (score >= min(w["low"] for w in wants)) & (score <= max(w["high"] for w in wants)) & (ids != anchor)
                fits = np.flatnonzero(fits)
                fits = fits[np.lexsort((ids[fits], -score[fits]))]
                falling = -score[fits]
                for w in wants:
                    first = np.searchsorted(falling, -w["high"], "left")
                    best = fits[first:min(first + k, np.searchsorted(falling, -w["low"], "right"))]
                    found.append((np.full(len(best), anchor), np.full(len(best), w["slot"]), ids[best], score[best]))
        anchor, slot, other, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"anchor_id": anchor.astype(np.int64), "slot": slot.astype(np.int32), "id": other.astype(np.int64), "score": score})
    return run


def _scan(index: Index, anchors: DataFrame, wants: DataFrame, n_anchors: int, k: int, same: bool, home: bool) -> DataFrame:
    """The best ``k`` per anchor and window in the leaves that are looked at: (anchor_id, slot, id, score, rank)."""
    queries = anchors.join(wants.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "low", "high")).alias("wants")), "anchor_id")
    visits = queries.select("anchor_id", "label", "vector", "leaf", "wants").mapInArrow(
        _visits(index, home), "anchor_id long, label long, vector binary, leaf long, wants array<struct<slot:int,low:double,high:double>>, block long")
    shares = -(-n_anchors // QUERY_ROWS)
    visits = visits.withColumn("share", F.pmod(F.xxhash64("anchor_id"), F.lit(shares)))
    leaves = index.rows.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(index.blocks)], "leaf long, blocks long")
    rows = (index.rows.join(F.broadcast(leaves), "leaf").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)).cast("array<long>"))))
    keys = ["leaf", "block", "share"]
    found = visits.groupBy(*keys).cogroup(rows.select(*keys, "id", "label", "vector").groupBy(*keys)).applyInArrow(
        _compare(index.width, k, same), _FOUND)
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return cut_lineage(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def _search(index: Index, anchors: DataFrame, wants: DataFrame, n_anchors: int, k: int, same: bool) -> DataFrame:
    """The best ``k`` per window over all leaves.

    What the anchor's own leaf holds narrows the window, so that more siblings can be skipped.
    """
    near = _scan(index, anchors, wants, n_anchors, k, same, True)
    full = near.groupBy("anchor_id", "slot").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
    narrow = (wants.join(full, ["anchor_id", "slot"], "left")
              .select("anchor_id", "slot", F.greatest("low", F.coalesce("least", "low")).alias("low"), "high"))
    return _scan(index, anchors, narrow, n_anchors, k, same, False)


def mine_hard_negatives(vectors: DataFrame, anchor_step: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        factor: int = 256) -> DataFrame:
    """Hard negatives of every ``anchor_step``-th id: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (vec_id, embedding, label).  Components become
    floor(factor * x), and a score is an inner product.  An anchor's positives
    are its best others of the same label.  For each of them the best vectors of
    other labels are returned whose score is ``low`` to ``high`` percent of the
    positive's.  Ties go to the smaller id.

    Rows take no part without an id, a label or a vector, or with a component
    that is null or not finite.  Of rows that repeat an id, the least by label and
    vector counts.  A shorter vector counts as if it ended in zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
            .groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
            .select("id", "row.label", F.col("row.embedding").alias("vector")))
    index = build_index(rows, factor)
    anchors = cut_lineage(index.rows.where(F.col("id") % anchor_step == 0).withColumnRenamed("id", "anchor_id"))
    n = anchors.count()
    if not n:
        return anchors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anything = anchors.select("anchor_id", F.lit(0).alias("slot"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    good = _search(index, anchors, anything, n, positives, True).select(
        "anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    wants = good.select("anchor_id", "slot", F.ceil(F.col("positive_score") * low / 100).cast("double").alias("low"),
                        F.floor(F.col("positive_score") * high / 100).cast("double").alias("high"))
    bad = _search(index, anchors, wants.where("low <= high"), n, negatives, False)
    return good.join(bad, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("positive_score").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"))
