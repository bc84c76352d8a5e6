"""Block-pair layout for all-pairs work over points.

Quadratic operators (diameter, mean pairwise distance, distance joins,
silhouette, medoid search) must look at every pair of points in a group.
Here each group is cut into B blocks of at most ``cap`` points by a hash of
the point id, B = ceil(n / cap) chosen per group so a very large group gets
more blocks rather than a larger task.  Every point is copied to the B block
pairs (i <= j) that include its block, and each block pair becomes one
grouped task holding at most 2 * cap points; a small NumPy kernel computes
the distances of that pair of blocks and returns partial results that Spark
then aggregates.  The shuffle carries n * B rows; the work stays quadratic,
which is why every caller documents its cost.

Sums of distances need no copies: there the blocks are packed, one row each,
and meet in a Cartesian product (:func:`packed_blocks`, :func:`block_meetings`).

Squared distances in the other kernels add (x - y)^2 over coordinates left to
right starting from 0.0, the same order as the column expressions in
:mod:`massmine.functions.vectors`, so both give the same doubles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from massmine.functions.random import bucket
from massmine.session import cut_lineage

DEFAULT_CAP = 2048

#: Points in one packed block, and the number of parts that many packed blocks are dealt to.
PACKED_CAP = 4096
PACKED_PARTS = 32


def _grouped(df: DataFrame, group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn("_g0", F.lit(0)), ["_g0"]


def _block_counts(df: DataFrame, g: list[str], cap: int, name: str) -> DataFrame:
    return df.groupBy(*g).agg(F.ceil(F.count(F.lit(1)) / F.lit(float(cap))).cast("int").alias(name))


def self_pairs(df: DataFrame, id_col: str, group_cols: list[str] | None = None,
               cap: int = DEFAULT_CAP) -> tuple[DataFrame, list[str]]:
    """Copies each point to the block pairs of its group; returns (rows, grouping columns).

    Rows carry ``_blk`` (own block), ``_bi`` <= ``_bj`` (the pair).  The
    number of groups is small (datasets, clusters), so their block counts
    are broadcast.
    """
    df, g = _grouped(df, group_cols or [])
    nb = _block_counts(df, g, cap, "_B")
    x = (df.join(F.broadcast(nb), g)
         .withColumn("_blk", bucket(F.col(id_col), F.col("_B"), salt=11))
         .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_B") - 1)))
         .withColumn("_bi", F.least("_blk", "_j"))
         .withColumn("_bj", F.greatest("_blk", "_j"))
         .drop("_j", "_B"))
    return x, g + ["_bi", "_bj"]


def cross_pairs(left: DataFrame, right: DataFrame, id_col: str, group_cols: list[str] | None = None,
                cap: int = DEFAULT_CAP) -> tuple[DataFrame, list[str]]:
    """Bipartite layout: every left block meets every right block of the same group.

    Rows carry ``_side`` (0 left, 1 right).
    """
    left, g = _grouped(left, group_cols or [])
    right, _ = _grouped(right, group_cols or [])
    nl = _block_counts(left, g, cap, "_BL")
    nr = _block_counts(right, g, cap, "_BR")
    both = nl.join(nr, g)
    lx = (left.join(F.broadcast(both), g)
          .withColumn("_bi", bucket(F.col(id_col), F.col("_BL"), salt=11))
          .withColumn("_bj", F.explode(F.sequence(F.lit(0), F.col("_BR") - 1)))
          .withColumn("_side", F.lit(0)).drop("_BL", "_BR"))
    rx = (right.join(F.broadcast(both), g)
          .withColumn("_bj", bucket(F.col(id_col), F.col("_BR"), salt=13))
          .withColumn("_bi", F.explode(F.sequence(F.lit(0), F.col("_BL") - 1)))
          .withColumn("_side", F.lit(1)).drop("_BL", "_BR"))
    return lx.unionByName(rx, allowMissingColumns=True), g + ["_bi", "_bj"]


def packed_blocks(df: DataFrame, id_col: str, coords: str, group_cols: list[str], cap: int = PACKED_CAP) -> DataFrame:
    """One row per block of at most about ``cap`` points of a group: (group..., at, ids, data).

    ``data`` holds the coordinates as doubles, row by row, and ``at`` numbers the blocks in the order of the
    groups, so that blocks of one group lie in the same few parts.  The points are shuffled once;
    :func:`block_meetings` then pairs the blocks without copying any to disk.
    """
    n = F.ceil(F.count(F.lit(1)) / F.lit(cap)).cast("long")
    counts = cut_lineage(df.groupBy(*group_cols).agg(n.alias("_B"))
                         .withColumn("_end", F.sum("_B").over(Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, 0))))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"n.{c}")) for c in group_cols]
    dealt = (df.alias("p").join(F.broadcast(counts.alias("n")), same)
             .select(*[f"p.{c}" for c in (*group_cols, id_col, coords)],
                     (F.col("_end") - 1 - bucket(F.col(f"p.{id_col}"), F.col("_B"), salt=11)).alias("at")))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[[*group_cols, "at"]].head(1).copy()
        out["ids"], out["data"] = [pdf[id_col].to_numpy()], [matrix(pdf[coords]).tobytes()]
        return out

    types = [f"{c} {df.schema[c].dataType.simpleString()}" for c in group_cols]
    schema = ", ".join([*types, "at long", f"ids array<{df.schema[id_col].dataType.simpleString()}>", "data binary"])
    n_blocks = counts.agg(F.max("_end")).first()[0] or 1
    parts = max(min(-(-n_blocks // 4), PACKED_PARTS), n_blocks // 256)
    packed = dealt.groupBy(*group_cols, "at").applyInPandas(pack, schema)
    return cut_lineage(packed.repartitionById(parts, F.floor(F.col("at") * parts / n_blocks).cast("int")))


def block_meetings(packed: DataFrame, group_cols: list[str], cols: list[str]) -> DataFrame:
    """Every two blocks of a group once, each also with itself: (a, b), structs of ``cols``.

    Each part of the blocks is read by the tasks that need it, so nothing is shuffled.
    """
    a, b = (packed.select(*[F.col(c).alias(f"_{side}{i}") for i, c in enumerate(group_cols)],
                          F.struct("at", *cols).alias(side)) for side in "ab")
    same = [F.col(f"_a{i}").eqNullSafe(F.col(f"_b{i}")) for i in range(len(group_cols))]
    on = F.col("a.at") <= F.col("b.at")
    for s in same:
        on = on & s
    return a.join(b.hint("shuffle_replicate_nl"), on).select("a", "b")


# ---- NumPy helpers used inside the grouped tasks -------------------------

def matrix(series: pd.Series) -> np.ndarray:
    rows = series.tolist()
    if not rows:
        return np.zeros((0, 0))
    return np.array([np.asarray(r, dtype=float) for r in rows], dtype=float)


def sq_dists(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    acc = np.zeros((a.shape[0], b.shape[0]))
    for d in range(a.shape[1]):
        diff = a[:, d][:, None] - b[:, d][None, :]
        acc += diff * diff
    return acc


def distance_totals(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row of ``a``'s sum of distances to the rows of ``b``, and the reverse.

    Squared distances come from |x|^2 - 2xy + |y|^2, by matrix products over small tiles that stay in
    the processor's cache.  Where that difference would round off too much, they are computed directly.
    """
    rows, cols = np.zeros(len(a)), np.zeros(len(b))
    centre = a.mean(axis=0)
    ca, cb = a - centre, b - centre
    na, nb = (ca * ca).sum(axis=1), (cb * cb).sum(axis=1)
    close = 1e-6 * (na.max() + nb.max())
    left = np.column_stack([-2 * ca, na, np.ones(len(a))])
    right = np.ascontiguousarray(np.column_stack([cb, np.ones(len(b)), nb]).T)
    tile = np.empty(128 * 512)
    for i in range(0, len(a), 128):
        x = left[i:i + 128]
        # products of 16 rows at a time are too small for the BLAS library to start threads of its own
        tall = x.reshape(-1, 16, x.shape[1]) if len(x) % 16 == 0 else x[:, None, :]
        for j in range(0, len(b), 512):
            y = right[:, j:j + 512]
            d = tile[:len(x) * y.shape[1]].reshape(len(x), -1)
            np.matmul(tall, y, out=d.reshape(*tall.shape[:2], -1))
            near = d < close
            if not np.isfinite(close):
                d = sq_dists(a[i:i + 128], b[j:j + 512])
            elif near.any():
                p, q = np.nonzero(near)
                d[p, q] = ((a[i + p] - b[j + q]) ** 2).sum(axis=1)
            np.sqrt(d, out=d)
            rows[i:i + 128] += d.sum(axis=1)
            cols[j:j + 512] += d.sum(axis=0)
    return rows, cols


def minkowski_dists(a: np.ndarray, b: np.ndarray, r: float) -> np.ndarray:
    if r == 2:
        return np.sqrt(sq_dists(a, b))
    acc = np.zeros((a.shape[0], b.shape[0]))
    for d in range(a.shape[1]):
        diff = np.abs(a[:, d][:, None] - b[:, d][None, :])
        if np.isinf(r):
            acc = np.maximum(acc, diff)
        elif r == 1:
            acc += diff
        else:
            acc += diff ** r
    if np.isinf(r) or r == 1:
        return acc
    return acc ** (1.0 / r)


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angles between all pairs of rows, exact near 0: vectors on one ray have angle 0.

    Both are scaled to length 1; the angle is then 2 atan2(|u - v|, |u + v|).
    """
    a, b = (x / np.sqrt((x * x).sum(axis=1, keepdims=True)) for x in (a, b))
    apart, along = np.zeros((len(a), len(b))), np.zeros((len(a), len(b)))
    for d in range(a.shape[1]):
        apart += (a[:, d][:, None] - b[:, d][None, :]) ** 2
        along += (a[:, d][:, None] + b[:, d][None, :]) ** 2
    # below this, a difference is only what scaling rounds off
    apart[apart < 1e-30] = 0.0
    return 2 * np.arctan2(np.sqrt(apart), np.sqrt(along))


def split_sides(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, bool]:
    """The two blocks of a self-pair group, and whether they are the same block."""
    bi, bj = int(pdf["_bi"].iloc[0]), int(pdf["_bj"].iloc[0])
    if bi == bj:
        return pdf, pdf, True
    return pdf[pdf["_blk"] == bi], pdf[pdf["_blk"] == bj], False


def pair_index(na: int, nb: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index arrays of the pairs to visit: upper triangle for one block, all for two."""
    if same:
        return np.triu_indices(na, k=1)
    ii, jj = np.meshgrid(np.arange(na), np.arange(nb), indexing="ij")
    return ii.ravel(), jj.ravel()


def group_values(pdf: pd.DataFrame, cols: list[str]) -> list:
    return [pdf[c].iloc[0] for c in cols]
