"""Connected components and minimum spanning forests as iterated DataFrame joins."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from massmine.session import cut_lineage

#: So many edges share a part, and one task remembers so many vertices at a time.
PART_EDGES = 100_000


def _part_stars(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the edges of a part by links from each vertex to the lowest one that they lead to."""
    def run(batches):
        lower, schema = {}, None

        def find(v):
            while (up := lower.get(v, v)) != v:
                lower[v] = v = lower.get(up, up)
            return v

        def stars():
            return pa.RecordBatch.from_arrays([pa.array(list(lower), schema.field(0).type),
                                               pa.array([find(v) for v in lower], schema.field(1).type)], ["a", "b"])

        for batch in batches:
            schema = batch.schema
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = find(a), find(b)
                if a != b:
                    lower[max(a, b)] = min(a, b)
            if len(lower) > limit:
                yield stars()
                lower.clear()
        if lower:
            yield stars()
    return run


def _large_star(e: DataFrame) -> DataFrame:
    """Links every neighbour v > u of u to the smallest of u's closed neighbourhood."""
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    m = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(m, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Links every neighbour v <= u of u, and u, to the smallest of them."""
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.where(F.col("b") <= F.col("a"))
    m = low.groupBy("a").agg(F.min("b").alias("m"))
    linked = low.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = m.select("a", F.col("m").alias("b"))
    return linked.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, part_edges: int = PART_EDGES) -> DataFrame:
    """Label every vertex with the lowest vertex id of its component: (id, label).

    Each part of the edges is first reduced to stars by itself, which settles
    a graph of up to ``part_edges`` edges.  A larger one then alternates the large-star and small-star edge rewrites until the edge set
    stops changing, at which point every vertex is linked to its
    component's minimum (Kiveris et al., 2014; O(log^2 n) rounds).  Both
    steps are aggregates and joins, so a vertex of very high degree never
    has its neighbours gathered in one task.  Each step is checkpointed to
    the shared folder.
    """
    e = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where(F.col("a") != F.col("b")))
    parts = math.ceil(e.count() / part_edges)
    if parts:
        e = cut_lineage(e.coalesce(parts).mapInArrow(_part_stars(part_edges), e.schema))
    size = e.count() if parts > 1 else 0
    while size:
        nxt = cut_lineage(_small_star(cut_lineage(_large_star(e))))
        before, size = size, nxt.count()
        same = before == size and nxt.join(e, ["a", "b"], "left_anti").isEmpty()
        e = nxt
        if same:
            break
    parent = e.groupBy("a").agg(F.min("b").alias("label"))
    v = vertices.select("id").distinct()
    return (v.join(parent.withColumnRenamed("a", "id"), "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))


def boruvka_forest(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Minimum spanning forest of (a, b, d) edges under the total order (d, a, b).

    Each round every component takes its lightest outgoing edge; those edges
    join the forest and their components merge (connected components on the
    chosen edges).  The number of components at least halves per round.
    """
    forest = None
    comp = cut_lineage(vertices.select("id").distinct().withColumn("c", F.col("id")))
    e = cut_lineage(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "d").distinct())
    while True:
        lab = (e.join(comp.select(F.col("id").alias("a"), F.col("c").alias("ca")), "a")
               .join(comp.select(F.col("id").alias("b"), F.col("c").alias("cb")), "b")
               .where(F.col("ca") != F.col("cb")))
        out = lab.select(F.col("ca").alias("c"), "d", "a", "b").unionByName(
            lab.select(F.col("cb").alias("c"), "d", "a", "b"))
        best = out.groupBy("c").agg(F.min(F.struct("d", "a", "b")).alias("m")) \
            .select("m.d", "m.a", "m.b").distinct()
        best = cut_lineage(best)
        if best.limit(1).count() == 0:
            break
        forest = best if forest is None else cut_lineage(forest.unionByName(best).distinct())
        cedges = (best.join(comp.select(F.col("id").alias("a"), F.col("c").alias("x")), "a")
                  .join(comp.select(F.col("id").alias("b"), F.col("c").alias("y")), "b")
                  .select(F.col("x").alias("a"), F.col("y").alias("b")))
        merged = connected_components(comp.select(F.col("c").alias("id")), cedges)
        comp = cut_lineage(comp.join(merged.withColumnRenamed("id", "c"), "c")
                           .select("id", F.col("label").alias("c")))
    if forest is None:
        return edges.sparkSession.createDataFrame([], "d double, a long, b long")
    return forest
