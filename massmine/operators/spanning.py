"""Euclidean minimum spanning trees of large point sets.

Points are dealt to cells of neighbours (:mod:`massmine.operators.cells`).  Each cell
finds its own tree.  An edge between two cells can only be in the whole tree
if no way between its ends has shorter steps throughout, so only points close to
another cell meet that cell's points.  Most edges of a cell's tree are then
certain to stay; the few that edges between cells may replace are settled last.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from massmine.functions.vectors import sq_dist
from massmine.operators import blocks as B
from massmine.operators.cells import median_cuts, sampled, with_cells
from massmine.operators.graph import boruvka_forest
from massmine.session import cut_lineage

#: The driver compares the boxes of at most so many cells; beyond that, cells hold more points.
MAX_CELLS = 2048
#: So many open edges are settled in one task.
MAX_OPEN_EDGES = 200_000
#: How many cells around each one, and how many points of each, are looked at for short steps between cells.
NEAR_CELLS, NEAR_POINTS = 12, 64


def prim(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ends and lengths of the edges of a minimum spanning tree of the rows."""
    left = max(len(x) - 1, 0)
    u, v, d2 = np.zeros(left, np.int64), np.zeros(left, np.int64), np.zeros(left)
    rest, row, parent, best = x[1:].T.copy(), np.arange(1, len(x)), np.zeros(left, np.int64), np.full(left, np.inf)
    last = 0
    for i in range(left):
        n = left - i
        far = np.zeros(n)
        for axis, at in zip(rest, x[last]):
            diff = axis[:n] - at
            diff *= diff
            far += diff
        closer = far < best[:n]
        np.copyto(best[:n], far, where=closer)
        np.copyto(parent[:n], last, where=closer)
        j = int(best[:n].argmin())
        last = row[j]
        u[i], v[i], d2[i] = parent[j], last, best[j]
        for a in (row, parent, best):
            a[j] = a[n - 1]
        rest[:, j] = rest[:, n - 1]
    return u, v, np.sqrt(d2)


def cells_in_reach(lo: np.ndarray, hi: np.ndarray, gap: np.ndarray, near: list[np.ndarray]) -> list[tuple[int, int, float]]:
    """(cell, other, reach): cells that an edge of the tree may join, and how long it can be at most.

    ``lo`` and ``hi`` are the corners of the cells' boxes, ``gap`` the longest edge of each cell's
    own tree, and ``near`` some points of each.  Two points are joined by steps no longer than the gaps of
    the cells on the way and the steps between these cells.
    """
    n = len(lo)
    apart, step = np.zeros((n, n)), np.zeros((n, n))
    for a, b in zip(lo.T, hi.T):
        over = a[:, None] - b
        apart += np.maximum(np.maximum(over, over.T), 0) ** 2
        step += np.minimum(over, over.T) ** 2
    apart, step = np.sqrt(apart), np.sqrt(step)
    for i in range(n):
        for j in np.argsort(apart[i])[:NEAR_CELLS + 1]:
            if i != j and len(near[i]) and len(near[j]):
                step[i, j] = step[j, i] = min(step[i, j], np.sqrt(B.sq_dists(near[i], near[j]).min()))
    step = np.maximum(step, np.maximum(gap[:, None], gap))
    reach, done, best, parent = np.zeros((n, n)), [0], step[0].copy(), np.zeros(n, np.int64)
    best[0] = np.inf
    for _ in range(n - 1):
        j = int(best.argmin())
        reach[j, done] = reach[done, j] = np.maximum(reach[parent[j], done], best[j])
        done.append(j)
        closer = step[j] < best
        closer[done] = False
        best[closer], parent[closer] = step[j][closer], j
        best[j] = np.inf
    # a little more, for what the distances round off
    reach *= 1 + 1e-9
    np.fill_diagonal(apart, np.inf)
    return [(int(i), int(j), float(reach[i, j])) for i, j in zip(*np.nonzero(apart <= reach))]


def _find(root: dict, v):
    while (up := root.get(v, v)) != v:
        root[v] = v = root.get(up, up)
    return v


def _settle(tree: pd.DataFrame, gates: pd.DataFrame) -> pd.DataFrame:
    """A cell's edges (a, b, d, open, from, to); ``gates`` are its points with edges to other cells.

    An edge that is the shortest way out of a part without gates stays.  The others are open and
    lead from a gate of one part to a gate of the other.
    """
    root, gate, rows = {}, {g: g for g in gates["id"]}, []
    for d, a, b in sorted(zip(tree["d"], tree["a"], tree["b"])):
        x, y = _find(root, a), _find(root, b)
        root[y] = x
        gx, gy = gate.get(x), gate.get(y)
        is_open = gx is not None and gy is not None
        rows.append((a, b, d, is_open, gx if is_open else a, gy if is_open else b))
        if gx is None and gy is not None:
            gate[x] = gy
    return pd.DataFrame(rows, columns=["a", "b", "d", "open", "from", "to"])


def _lightest(pdf: pd.DataFrame) -> pd.DataFrame:
    """The minimum spanning forest of edges (a, b, d) that stand for edges from ``from`` to ``to``."""
    root, keep = {}, []
    order = np.lexsort((pdf["b"], pdf["a"], pdf["d"]))
    for i, a, b in zip(order, pdf["from"].to_numpy()[order].tolist(), pdf["to"].to_numpy()[order].tolist()):
        a, b = _find(root, a), _find(root, b)
        if a != b:
            root[b] = a
            keep.append(i)
    return pdf.iloc[keep][["a", "b", "d"]]


def _forest(edges: DataFrame) -> DataFrame:
    if edges.count() <= MAX_OPEN_EDGES:
        return edges.withColumn("_one", F.lit(0)).groupBy("_one").applyInPandas(_lightest, "a long, b long, d double")
    ends = edges.select(F.least("from", "to").alias("from"), F.greatest("from", "to").alias("to"), "a", "b", "d")
    links = ends.select(F.col("from").alias("a"), F.col("to").alias("b"), "d")
    kept = boruvka_forest(links.select(F.col("a").alias("id")).union(links.select("b")), links)
    return (ends.join(kept.select(F.col("a").alias("from"), F.col("b").alias("to"), "d"), ["from", "to", "d"])
            .dropDuplicates(["from", "to", "d"]).select("a", "b", "d"))


def spanning_tree(points: DataFrame, id_col: str = "point_id", coords: str = "coords", cap: int = B.DEFAULT_CAP) -> DataFrame:
    """Euclidean minimum spanning tree edges (a, b, d), a < b, of a point set; cells hold about ``cap`` points."""
    points = points.select(F.col(id_col).cast("long").alias("id"), F.col(coords).cast("array<double>").alias("coords"))
    places = cut_lineage(points.groupBy("coords").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")))
    copies = (points.join(places.where("n > 1").select("coords", F.col("id").alias("a")), "coords").where("id != a")
              .select("a", F.col("id").alias("b"), F.lit(0.0).alias("d")))
    n = places.count()
    x = sampled(places, n, "id", "coords")
    cuts = median_cuts(x, min(-(-n // cap), MAX_CELLS))
    labelled = cut_lineage(with_cells(places.select("id", "coords"), cuts, "coords"))

    def edges(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["id"].to_numpy()
        u, v, d = prim(B.matrix(pdf["coords"]))
        return pd.DataFrame({"a": np.minimum(ids[u], ids[v]), "b": np.maximum(ids[u], ids[v]), "d": d})

    def own(pdf: pd.DataFrame) -> pd.DataFrame:
        return edges(pdf).assign(cell=pdf["cell"].iloc[0])

    parts = len(cuts.dim) // 8 + 1
    trees = cut_lineage(labelled.repartition(parts, "cell").groupBy("cell").applyInPandas(own, "a long, b long, d double, cell long"))
    if not len(cuts.dim):
        return trees.drop("cell").unionByName(copies)

    width = range(x.shape[1])
    boxes = (labelled.groupBy("cell").agg(F.array(*[F.min(F.col("coords")[i]) for i in width]).alias("lo"),
                                          F.array(*[F.max(F.col("coords")[i]) for i in width]).alias("hi"))
             .join(trees.groupBy("cell").agg(F.max("d").alias("gap")), "cell", "left").na.fill(0.0, ["gap"]).toPandas())
    home = cuts.cell(x)
    near = [x[home == c][:NEAR_POINTS] for c in boxes["cell"]]
    found = cells_in_reach(B.matrix(boxes["lo"]), B.matrix(boxes["hi"]), boxes["gap"].to_numpy(), near)
    name, lo, hi = boxes["cell"].tolist(), boxes["lo"].tolist(), boxes["hi"].tolist()
    others = points.sparkSession.createDataFrame(
        [(name[i], name[j], reach, [float(v) for v in lo[j]], [float(v) for v in hi[j]]) for i, j, reach in found],
        "cell long, other long, reach double, lo array<double>, hi array<double>")
    inside = F.zip_with(F.zip_with("coords", "lo", lambda c, low: F.greatest(c, low)), "hi", lambda c, high: F.least(c, high))
    border = (labelled.join(F.broadcast(others), "cell").where(F.sqrt(sq_dist(F.col("coords"), inside)) <= F.col("reach"))
              .select("id", "coords", "cell", F.least("cell", "other").alias("x"), F.greatest("cell", "other").alias("y")))

    def across(pdf: pd.DataFrame) -> pd.DataFrame:
        cell = dict(zip(pdf["id"], pdf["cell"]))
        out = edges(pdf) if pdf["cell"].nunique() > 1 else pd.DataFrame({"a": [], "b": [], "d": []})
        out = out.assign(cell_a=out["a"].map(cell), cell_b=out["b"].map(cell))
        return out[out["cell_a"] != out["cell_b"]]

    crossing = cut_lineage(border.repartition(4 * parts, "x", "y").groupBy("x", "y").applyInPandas(
        across, "a long, b long, d double, cell_a long, cell_b long"))
    gates = crossing.select(F.col("a").alias("id"), F.col("cell_a").alias("cell")).union(crossing.select("b", "cell_b")).distinct()
    settled = cut_lineage(trees.repartition(parts, "cell").groupBy("cell").cogroup(gates.repartition(parts, "cell").groupBy("cell")).applyInPandas(
        _settle, "a long, b long, d double, open boolean, from long, to long"))
    unsettled = settled.where("open").select("a", "b", "d", "from", "to").union(
        crossing.select("a", "b", "d", F.col("a").alias("from"), F.col("b").alias("to")))
    return settled.where("not open").select("a", "b", "d").unionByName(_forest(unsettled)).unionByName(copies)
