"""Hierarchical clustering: single linkage, complete/average linkage, divisive.

Single linkage is the minimum spanning tree cut: clusters at threshold t are
the components of the tree's edges of length <= t, and k clusters come from
removing its k - 1 longest edges.  :mod:`massmine.operators.spanning` finds the tree.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from massmine.functions.vectors import sq_dist
from massmine.operators import blocks as B
from massmine.operators.centers import centroids, kcenter_coreset
from massmine.operators.graph import connected_components
from massmine.operators.ranking import rank_by
from massmine.operators.spanning import spanning_tree
from massmine.session import cut_lineage


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merges clusters along edges (a, b, d) in order of length; clusters that meet at one length join the lowest in order."""
    size = dict(zip(pdf["a"], pdf["size_a"])) | dict(zip(pdf["b"], pdf["size_b"]))
    root = {v: v for v in size}

    def find(v):
        while root[v] != v:
            root[v] = v = root[root[v]]
        return v

    rows = []
    for d, edges in itertools.groupby(sorted(zip(pdf["d"], pdf["a"], pdf["b"])), key=lambda e: e[0]):
        pairs = [(find(a), find(b)) for _, a, b in edges]
        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        for name in sorted({v for pair in pairs for v in pair}):
            low = find(name)
            if low != name:
                size[low] += size[name]
                rows.append((low, name, d, size[low]))
    out = pd.DataFrame(rows, columns=["left", "right", "distance", "size"])
    return out.assign(into=[find(r) for r in out["right"]])


def _merge_equal(edges: DataFrame) -> DataFrame:
    """The same merges for edges that all have one length, however many there are."""
    ends = edges.select(F.col("a").alias("id"), F.col("size_a").alias("n")).union(edges.select("b", "size_b")).distinct()
    named = ends.join(connected_components(ends, edges.select("a", "b")), "id")
    running = Window.partitionBy("label").orderBy("id")
    return (named.withColumn("size", F.sum("n").over(running)).where(F.col("id") != F.col("label"))
            .crossJoin(F.broadcast(edges.select("d").limit(1)))
            .select(F.col("label").alias("left"), F.col("id").alias("right"), F.col("d").alias("distance"), "size", F.col("label").alias("into")))


def merge_history(tree: DataFrame, max_edges: int = 200_000) -> DataFrame:
    """Every merge of single linkage from the spanning tree's edges (a, b, d): (step, left, right, distance, size).

    A cluster is named by its lowest id.  Those that become one at the same
    distance merge into the lowest-named of them, in ascending order.  The edges
    are replayed in levels of rising length, at most ``max_edges`` in one task;
    after a level its clusters stand for their members.
    """
    order = [F.col("d").asc(), F.col("a").asc(), F.col("b").asc()]
    cuts = []
    if tree.count() > max_edges:
        ranked = rank_by(tree, order)
        cuts = sorted(r["d"] for r in ranked.where(F.col("rank") % max_edges == 0).select("d").distinct().collect())
    names, history = None, []
    d = F.col("d")
    for low, high in zip([None, *cuts], [*cuts, None]):
        inside = (F.lit(True) if low is None else d > low) & (F.lit(True) if high is None else d < high)
        for level, one_length in ((inside, False), (None if high is None else d == high, True)):
            if level is None:
                continue
            edges = tree.where(level).select("a", "b", "d")
            for end in ("a", "b"):
                if names is None:
                    edges = edges.withColumn(f"size_{end}", F.lit(1).cast("long"))
                else:
                    own = names.select(F.col("id").alias(end), "name", "size")
                    edges = (edges.join(own, end, "left").withColumn(end, F.coalesce("name", end))
                             .withColumn(f"size_{end}", F.coalesce("size", F.lit(1)).cast("long")).drop("name", "size"))
            schema = "left long, right long, distance double, size long, into long"
            merged = _merge_equal(cut_lineage(edges)) if one_length else edges.withColumn("level", F.lit(0)).groupBy("level").applyInPandas(_replay, schema)
            history.append(cut_lineage(merged))
            if cuts:
                names = _rename(names, history[-1])
    rows = functools.reduce(DataFrame.unionByName, history).drop("into")
    return rank_by(rows, [F.col("distance").asc(), F.col("left").asc(), F.col("right").asc()], rank="step").select(
        "step", "left", "right", "distance", "size")


def _rename(names: DataFrame | None, merged: DataFrame) -> DataFrame:
    """(id, name, size) of all ids in clusters of two or more, after further merges."""
    sizes = merged.groupBy("into").agg(F.max("size").alias("size"))
    moved = merged.select(F.col("right").alias("name"), "into").union(sizes.select("into", "into")).join(sizes, "into")
    new = moved.select(F.col("name").alias("id"), F.col("into").alias("name"), "size")
    if names is None:
        return cut_lineage(new)
    later = moved.withColumnRenamed("size", "new_size")
    old = names.join(later, "name", "left").select("id", F.coalesce("into", "name").alias("name"), F.coalesce("new_size", "size").alias("size"))
    return cut_lineage(old.unionByName(new.join(names, "id", "left_anti")))


def single_linkage(points: DataFrame, k: int | None = None, t: float | None = None,
                   id_col: str = "point_id", coords: str = "coords") -> tuple[DataFrame, DataFrame]:
    """Single-linkage clusters: (point_id, cluster_id, merge_dist), and the merge history down to one cluster.

    Exactly one of k (number of clusters) and t (largest merge distance) is
    given.  cluster_id is the lowest point id of the cluster; merge_dist the
    largest merge distance inside it (0 for a singleton).
    """
    if (k is None) == (t is None):
        raise ValueError("give exactly one of k and t")
    tree = cut_lineage(spanning_tree(points, id_col, coords))
    if t is not None:
        kept = tree.where(F.col("d") <= t)
    else:
        if k < 1:
            raise ValueError("k must be >= 1")
        cut = tree.orderBy(F.col("d").desc(), F.col("a").desc(), F.col("b").desc()).limit(k - 1) \
            .select("a", "b")
        kept = tree.join(cut, ["a", "b"], "left_anti")
    labels = connected_components(points.select(F.col(id_col).alias("id")), kept)
    widest = (kept.join(labels.select(F.col("id").alias("a"), "label"), "a")
              .groupBy("label").agg(F.max("d").alias("merge_dist")))
    out = (labels.join(widest, "label", "left")
           .select(F.col("id").alias(id_col), F.col("label").alias("cluster_id"),
                   F.coalesce("merge_dist", F.lit(0.0)).alias("merge_dist")))
    return out, merge_history(tree)


def _micro_summaries(labelled: DataFrame) -> DataFrame:
    """Per micro-cluster: n_points, centroid, radius, and the mean squared distance to the centroid (spread)."""
    means = centroids(labelled, ["micro"])
    d2 = sq_dist(F.col("coords"), F.col("centroid"))
    around = labelled.join(means, "micro").groupBy("micro").agg(F.sqrt(F.max(d2)).alias("radius"), F.avg(d2).alias("spread"))
    return means.join(around, "micro")


def merge_micro(pdf: pd.DataFrame, linkage: str, k: int | None, t: float | None) -> pd.DataFrame:
    """Agglomerates micro-clusters on the distances between their summaries (Lance-Williams updates).

    Complete linkage adds both radii to the distance of the centroids, which no
    two members exceed.  Average linkage takes the root mean square of the
    members' distances.  Both are the plain distance between single points.
    """
    pdf = pdf.sort_values("micro")
    ids, n, m = pdf["micro"].to_numpy(), pdf["n_points"].to_numpy(float), len(pdf)
    x = B.matrix(pdf["centroid"])
    if linkage == "complete":
        radius = pdf["radius"].to_numpy()
        d = np.sqrt(B.sq_dists(x, x)) + (radius[:, None] + radius)
    else:
        spread = pdf["spread"].to_numpy()
        d = np.sqrt(B.sq_dists(x, x) + (spread[:, None] + spread))
    np.fill_diagonal(d, np.inf)
    label = np.arange(m)
    alive = m
    while alive > 1:
        if k is not None and alive <= k:
            break
        flat = int(np.argmin(d))
        i, j = divmod(flat, m)
        if not np.isfinite(d[i, j]) or (t is not None and d[i, j] > t):
            break
        i, j = min(i, j), max(i, j)
        if linkage == "complete":
            row = np.maximum(d[i], d[j])
        else:
            row = (n[i] * d[i] + n[j] * d[j]) / (n[i] + n[j])
        n[i] += n[j]
        d[i, :] = row
        d[:, i] = row
        d[j, :] = np.inf
        d[:, j] = np.inf
        d[i, i] = np.inf
        label[label == j] = i
        alive -= 1
    return pd.DataFrame({"micro": ids, "final": ids[label]})


def agglomerative(points: DataFrame, linkage: str = "complete", k: int | None = None, t: float | None = None,
                  m: int = 1000) -> DataFrame:
    """Complete or average linkage over at most m micro-clusters: (point_id, cluster_id).

    With m >= n every point is its own micro-cluster and the result is exact.
    Otherwise the micro-clusters come from k-center on block coresets, and each
    is summed up by its size, centroid and radius.  The merge runs on at most m
    such rows in one task.
    """
    if linkage not in ("complete", "average"):
        raise ValueError("linkage must be 'complete' or 'average'")
    if (k is None) == (t is None):
        raise ValueError("give exactly one of k and t")
    pts = points.select("point_id", "coords")
    n = pts.count()
    if m >= n:
        lab = pts.withColumn("micro", F.col("point_id"))
    else:
        assigned, _, _ = kcenter_coreset(pts, m)
        lab = pts.join(assigned.select("point_id", F.col("center_id").alias("micro")), "point_id")
    lab = cut_lineage(lab)
    merged = _micro_summaries(lab).withColumn("_one", F.lit(0)).groupBy("_one").applyInPandas(
        lambda pdf: merge_micro(pdf, linkage, k, t), "micro long, final long")
    final = lab.join(merged, "micro")
    lowest = final.groupBy("final").agg(F.min("point_id").alias("cluster_id"))
    return final.join(lowest, "final").select("point_id", "cluster_id")


def divisive(points: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Bisecting k-means (MLlib): (point_id, cluster, cost) with cost the mean squared distance to cluster means."""
    from pyspark.ml.clustering import BisectingKMeans
    from pyspark.ml.functions import array_to_vector

    if k < 1:
        raise ValueError("k must be >= 1")
    data = points.select("point_id", "coords", array_to_vector("coords").alias("features"))
    model = BisectingKMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    pred = cut_lineage(model.transform(data).select("point_id", "coords", F.col("cluster").cast("int")))
    cents = centroids(pred, ["cluster"])
    cost = (pred.join(cents, "cluster").agg(F.avg(sq_dist(F.col("coords"), F.col("centroid")))).first()[0])
    return pred.select("point_id", "cluster", F.lit(cost).alias("cost"))
