"""Centre-based clustering: assignment, costs, traversals, k-means++ and Lloyd.

Points are (id, coords array<double>) rows.  Centre sets are small, bounded
by k: they travel to the executors either as a broadcast join on the group
key or as a literal array, and every round of an iterative method is one
Spark job over the (cached) points that returns a few rows per group to the
driver.  Nothing proportional to the number of points is collected.

Ties: nearest centre ties go to the lowest centre index; arg-max picks go to
the lowest point id (``max(struct(score, -id))``).  Random draws hash
(seed, round, id), so they do not depend on partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from massmine.functions.random import bucket, uniform
from massmine.functions.vectors import centers_literal, coords_literal, l2_dist, min_sq_dist, nearest
from massmine.operators.blocks import matrix, sq_dists
from massmine.session import cut_lineage

MAX_BROADCAST_CENTERS = 200_000
#: A group of at most so many coordinates (80 MB) is traversed inside one task.
MAX_TASK_NUMBERS = 10_000_000


def check_width(points: DataFrame, coords: str = "coords") -> int:
    """The common width of the coordinate arrays; raises on null, ragged or non-finite input."""
    row = points.agg(F.min(F.size(coords)).alias("lo"), F.max(F.size(coords)).alias("hi"),
                     F.count_if(F.col(coords).isNull()).alias("nulls"),
                     F.count_if(F.exists(coords, lambda x: F.isnan(x) | (F.abs(x) == float("inf"))))
                     .alias("bad")).first()
    if row["nulls"]:
        raise ValueError("null coordinates")
    if row["bad"]:
        raise ValueError("non-finite coordinates")
    if row["lo"] is None:
        return 0
    if row["lo"] != row["hi"]:
        raise ValueError(f"ragged coordinates: widths {row['lo']}..{row['hi']}")
    return int(row["lo"])


def pack_centers(centers: DataFrame, group_cols: list[str], idx: str = "center_idx",
                 coords: str = "coords") -> DataFrame:
    """One row per group holding its centres as array<struct<idx, coords>>."""
    return centers.groupBy(*group_cols).agg(
        F.collect_list(F.struct(F.col(idx).cast("long").alias("idx"),
                                F.col(coords).cast("array<double>").alias("coords"))).alias("_cs"))


def _maybe_broadcast(df: DataFrame, rows_bound: int) -> DataFrame:
    return F.broadcast(df) if rows_bound <= MAX_BROADCAST_CENTERS else df


def with_nearest(points: DataFrame, centers: DataFrame, join_cols: list[str], keep: list[str] | None = None,
                 idx: str = "center_idx", coords: str = "coords") -> DataFrame:
    """Joins each point to the centre sets of its group; adds ``cluster``, ``d2`` and ``k``.

    The centre table is checked to be small before it is broadcast; a large
    one is joined by a shuffle instead.
    """
    n_centers = centers.count()
    if n_centers <= MAX_BROADCAST_CENTERS and len(join_cols) == 1:
        # A small centre table names few groups: filter the points by them so
        # the scan skips row groups of every other group.
        key = join_cols[0]
        groups = [r[0] for r in centers.select(key).distinct().collect() if r[0] is not None]
        points = points.where(F.col(key).isin(groups))
    packed = pack_centers(centers, (keep or []) + join_cols, idx, coords)
    m = nearest(F.col(coords), F.col("_cs"))
    return (points.join(_maybe_broadcast(packed, n_centers), join_cols)
            .withColumn("_m", m)
            .withColumn("cluster", F.col("_m.idx"))
            .withColumn("d2", F.col("_m.d2"))
            .withColumn("k", F.size("_cs"))
            .drop("_m", "_cs"))


def assign_clusters(points: DataFrame, centers: DataFrame, center_set: int) -> DataFrame:
    """Nearest centre of one centre set for each point of that set's dataset."""
    cs = centers.where(F.col("center_set") == center_set).select("dataset", "center_idx", "coords")
    out = with_nearest(points.select("point_id", "dataset", "coords"), cs, ["dataset"])
    return out.select("point_id", F.col("cluster").cast("int").alias("cluster"), F.sqrt("d2").alias("dist"))


def kmeans_cost(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Per centre set: SSE and mean squared distance of its dataset's points to the nearest centre."""
    cs = centers.select("center_set", "dataset", "center_idx", "coords")
    sizes = cs.groupBy("center_set", "dataset").agg(F.count(F.lit(1)).cast("int").alias("k"))
    scored = with_nearest(points.select("point_id", "dataset", "coords"), cs, ["dataset"], keep=["center_set"])
    agg = scored.groupBy("center_set").agg(F.count(F.lit(1)).alias("n_points"), F.sum("d2").alias("sse"))
    return (sizes.join(agg, "center_set", "left")
            .select("center_set", "dataset", "k", F.coalesce("n_points", F.lit(0)).alias("n_points"),
                    "sse", (F.col("sse") / F.col("n_points")).alias("mean_sq")))


def center_costs(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Per centre set: k-center radius, weighted and unweighted k-median cost."""
    cs = centers.select("center_set", "dataset", "center_idx", "coords")
    scored = with_nearest(points.select("point_id", "dataset", "coords", "weight"), cs, ["dataset"],
                          keep=["center_set"]).withColumn("d", F.sqrt("d2"))
    w = F.coalesce(F.col("weight"), F.lit(1.0))
    return scored.groupBy("center_set").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("d").alias("radius"),
        (F.sum(w * F.col("d")) / F.sum(w)).alias("kmedian"), F.avg("d").alias("kmedian_unweighted"))


def centroids(assigned: DataFrame, group_cols: list[str], coords: str = "coords") -> DataFrame:
    """Coordinate-wise mean of each group: (group..., n_points, centroid).

    Coordinates are exploded by position and averaged with partial
    aggregation, so a very large cluster never sits in one task.
    """
    sizes = assigned.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_points"))
    means = (assigned.select(*group_cols, F.posexplode(coords).alias("pos", "x"))
             .groupBy(*group_cols, "pos").agg(F.avg("x").alias("m"))
             .groupBy(*group_cols)
             .agg(F.array_sort(F.collect_list(F.struct("pos", "m"))).alias("_s")))
    return (sizes.join(means, group_cols)
            .select(*group_cols, "n_points", F.transform("_s", lambda s: s["m"]).alias("centroid")))


def _key(row, group_cols: list[str]) -> tuple:
    return tuple(row[c] for c in group_cols)


def traverse(points: DataFrame, k: int, group_cols: list[str] | None = None, rule: str = "min",
             start: int | None = None, id_col: str = "point_id", coords: str = "coords") -> DataFrame:
    """Greedy traversal in every group at once; returns (group..., step, id, gap, coords).

    ``rule='min'`` is farthest-first: each step adds the unpicked point whose
    distance to its nearest picked point is largest (gap is that distance).
    ``rule='sum'`` adds the point with the largest sum of distances to the
    picked points (gap is that sum).  The first pick is the lowest id of the
    group, or ``start``.  Each step is one Spark job over the cached points;
    the picks (at most k per group) are the only rows that reach the driver.
    Stops at min(k, group size) picks.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    user_groups = list(group_cols or [])
    group_cols = user_groups or ["_g0"]
    spark = points.sparkSession
    src = points if user_groups else points.withColumn("_g0", F.lit(0))
    pts = src.select(*group_cols, F.col(id_col).alias("_id"), F.col(coords).alias("_v")).persist()
    try:
        if start is None:
            first = pts.groupBy(*group_cols).agg(F.min(F.struct("_id", "_v")).alias("f")).collect()
        else:
            first = pts.where(F.col("_id") == start).groupBy(*group_cols) \
                .agg(F.min(F.struct("_id", "_v")).alias("f")).collect()
            if not first:
                raise ValueError(f"start point {start} not found")
        picks = {_key(r, group_cols): [(r["f"]["_id"], list(r["f"]["_v"]), None)] for r in first}
        gfields = [f for f in pts.schema.fields if f.name in group_cols]
        state_schema = T.StructType(gfields + [
            T.StructField("_cs", T.ArrayType(T.ArrayType(T.DoubleType()))),
            T.StructField("_ids", T.ArrayType(pts.schema["_id"].dataType))])
        for step in range(2, k + 1):
            active = [(g, p) for g, p in picks.items() if len(p) == step - 1]
            if not active:
                break
            state = spark.createDataFrame(
                [(*g, [c for _, c, _ in p], [i for i, _, _ in p]) for g, p in active], state_schema)
            if rule == "min":
                score = min_sq_dist(F.col("_v"), F.col("_cs"))
            else:
                score = F.aggregate(F.transform("_cs", lambda c: l2_dist(F.col("_v"), c)),
                                    F.lit(0.0).cast("double"), lambda acc, x: acc + x)
            joined = pts.join(F.broadcast(state), group_cols)
            best = (joined.where(~F.array_contains("_ids", F.col("_id")))
                    .withColumn("_s", score)
                    .groupBy(*group_cols)
                    .agg(F.max(F.struct(F.col("_s"), (-F.col("_id")).alias("_nid"), F.col("_v"))).alias("b"))
                    .collect())
            if not best:
                break
            for r in best:
                g = _key(r, group_cols)
                s = r["b"]["_s"]
                picks[g].append((-r["b"]["_nid"], list(r["b"]["_v"]), math.sqrt(s) if rule == "min" else s))
    finally:
        pts.unpersist()
    out_schema = T.StructType(gfields + [
        T.StructField("step", T.IntegerType()), T.StructField(id_col, pts.schema["_id"].dataType),
        T.StructField("gap", T.DoubleType()), T.StructField(coords, T.ArrayType(T.DoubleType()))])
    rows = [(*g, i + 1, pid, gap, c) for g, p in picks.items() for i, (pid, c, gap) in enumerate(p)]
    out = spark.createDataFrame(rows, out_schema)
    return out if user_groups else out.drop("_g0")


def _farthest_first(ids: np.ndarray, x: np.ndarray, k: int) -> tuple[list[int], list[float]]:
    """Row numbers of the picks and their gaps, starting at row 0; ties go to the first row."""
    near = np.full(len(x), np.inf)
    rows, gaps = [0], [np.nan]
    while len(rows) < k:
        near = np.minimum(near, sq_dists(x, x[rows[-1]][None])[:, 0])
        near[ids == ids[rows[-1]]] = -1.0
        best = int(np.argmax(near))
        if near[best] < 0:
            break
        rows.append(best)
        gaps.append(math.sqrt(near[best]))
    return rows, gaps


def traverse_blocks(points: DataFrame, k: int, group_cols: list[str], id_col: str = "point_id",
                    coords: str = "coords") -> DataFrame:
    """Farthest-first in every group, with the picks of :func:`traverse` but in a single Spark job.

    Each group is one task that keeps the distances to the nearest pick.  If a
    group holds more than ``MAX_TASK_NUMBERS`` coordinates, ``traverse`` does the
    work, one distributed job per pick.
    """
    sizes = points.groupBy(*group_cols).agg(F.sum(F.size(coords)).alias("n"))
    if (sizes.agg(F.max("n")).first()[0] or 0) > MAX_TASK_NUMBERS:
        return traverse(points, k, group_cols, id_col=id_col, coords=coords)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(id_col, kind="stable")
        rows, gaps = _farthest_first(pdf[id_col].to_numpy(), matrix(pdf[coords]), k)
        return pdf.iloc[rows].assign(step=np.arange(1, len(rows) + 1, dtype=np.int32), gap=gaps)[names]

    pts = points.select(*group_cols, id_col, F.col(coords).cast("array<double>").alias(coords))
    names = [*group_cols, "step", id_col, "gap", coords]
    schema = T.StructType([*(pts.schema[c] for c in group_cols), T.StructField("step", T.IntegerType()), pts.schema[id_col],
                           T.StructField("gap", T.DoubleType()), pts.schema[coords]])
    return pts.groupBy(*group_cols).applyInPandas(run, schema)


def kmeans_pp(points: DataFrame, k: int, seed: int = 42, weight_power: int = 2,
              weight: str | None = None, id_col: str = "point_id", coords: str = "coords") -> DataFrame:
    """k-means++ seeding: (step, id, coords).

    The first centre is a uniform draw that ignores weights; each next one is
    drawn from the unpicked points with probability proportional to
    (w * d)^2 (``weight_power=2``) or w * d^2 (``weight_power=1``), d being the
    distance to the nearest chosen centre.  A draw is the arg-min of
    -ln(u) / score over all rows (an exponential race), computed as one
    distributed aggregate per step.  Stops early when every remaining score
    is 0.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    if weight_power not in (1, 2):
        raise ValueError("weight_power must be 1 or 2")
    spark = points.sparkSession
    w = F.coalesce(F.col(weight), F.lit(1.0)) if weight else F.lit(1.0)
    pts = points.select(F.col(id_col).alias("_id"), F.col(coords).alias("_v"), w.alias("_w")).persist()
    try:
        first = pts.agg(F.min(F.struct(uniform(seed, 0, F.col("_id")).alias("u"), "_id", "_v")).alias("f")) \
            .first()["f"]
        if first is None:
            picks = []
        else:
            picks = [(first["_id"], list(first["_v"]))]
        for step in range(1, k):
            if not picks:
                break
            d2 = min_sq_dist(F.col("_v"), coords_literal([c for _, c in picks]))
            score = (F.col("_w") * F.col("_w") * d2) if weight_power == 2 else (F.col("_w") * d2)
            race = -F.log(uniform(seed, step, F.col("_id"))) / F.col("_s")
            best = (pts.where(~F.col("_id").isin([i for i, _ in picks]))
                    .withColumn("_s", score).where(F.col("_s") > 0)
                    .agg(F.min(F.struct(race.alias("r"), "_id", "_v")).alias("b")).first()["b"])
            if best is None:
                break
            picks.append((best["_id"], list(best["_v"])))
    finally:
        pts.unpersist()
    schema = T.StructType([T.StructField("step", T.IntegerType()),
                           T.StructField(id_col, points.schema[id_col].dataType),
                           T.StructField(coords, T.ArrayType(T.DoubleType()))])
    return spark.createDataFrame([(i + 1, pid, c) for i, (pid, c) in enumerate(picks)], schema)


def mean_sq_cost(points: DataFrame, centers: list[list[float]], coords: str = "coords") -> float | None:
    """Mean squared distance of the points to the nearest of a small list of centres."""
    if not centers:
        return None
    return points.agg(F.avg(min_sq_dist(F.col(coords), coords_literal(centers)))).first()[0]


def lloyd(points: DataFrame, init: list[list[float]], max_iter: int = 20, tol: float = 1e-4,
          coords: str = "coords") -> dict:
    """Lloyd's k-means from given centres.

    A round assigns every point to its nearest centre (ties to the lowest
    index) and moves each centre to the mean of its points; a centre with no
    points stays.  Stops after ``max_iter`` rounds or when a round lowers the
    mean squared distance by less than ``tol``.  Returns the centres, their
    point counts, the rounds run and the final cost.
    """
    width = check_width(points, coords)
    pts = points.select(F.col(coords).alias("_v")).persist()
    try:
        n = pts.count()

        def stats(cs):
            m = nearest(F.col("_v"), centers_literal(list(enumerate(cs))))
            rows = (pts.select(m.alias("m"), "_v")
                    .groupBy(F.col("m.idx").alias("idx"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("m.d2").alias("sse"),
                         *[F.sum(F.col("_v")[i]).alias(f"s{i}") for i in range(width)])
                    .collect())
            by = {r["idx"]: r for r in rows}
            cost = sum(r["sse"] for r in rows) / n if n else None
            return by, cost

        centres = [list(map(float, c)) for c in init]
        by, cost = stats(centres)
        rounds = 0
        while rounds < max_iter and n:
            new = [[by[i][f"s{j}"] / by[i]["n"] for j in range(width)] if i in by else c
                   for i, c in enumerate(centres)]
            rounds += 1
            new_by, new_cost = stats(new)
            gain = cost - new_cost
            centres, by, cost = new, new_by, new_cost
            if gain < tol:
                break
    finally:
        pts.unpersist()
    return {"centers": centres, "counts": [by[i]["n"] if i in by else 0 for i in range(len(centres))],
            "rounds": rounds, "cost": cost}


def assign_to(points: DataFrame, centres: list[list[float]], id_col: str = "point_id",
              coords: str = "coords") -> DataFrame:
    """(id, cluster, dist) against a small list of centres."""
    m = nearest(F.col(coords), centers_literal(list(enumerate(centres))))
    return points.select(id_col, m.alias("m")).select(
        id_col, F.col("m.idx").cast("int").alias("cluster"), F.sqrt("m.d2").alias("dist"))


def kmeans_parallel(points: DataFrame, k: int, rounds: int = 5, oversample: float | None = None,
                    seed: int = 42, id_col: str = "point_id", coords: str = "coords") -> tuple[list, float]:
    """k-means|| seeding: oversampled candidates in a few passes, weighted, reduced to k.

    Returns (seeds as [(id, coords)], mean squared distance of all points to them).
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    spark = points.sparkSession
    ell = float(oversample if oversample is not None else 2 * k)
    pts = points.select(F.col(id_col).alias("_id"), F.col(coords).alias("_v")).persist()
    try:
        first = pts.agg(F.min(F.struct(uniform(seed, 0, F.col("_id")).alias("u"), "_id", "_v")).alias("f")) \
            .first()["f"]
        if first is None:
            return [], None
        cands = {first["_id"]: list(first["_v"])}
        r = 0
        while r < rounds or len({tuple(c) for c in cands.values()}) < k:
            r += 1
            d2 = min_sq_dist(F.col("_v"), coords_literal(list(cands.values())))
            scored = pts.withColumn("_d2", d2)
            cost = scored.agg(F.sum("_d2")).first()[0] or 0.0
            if cost <= 0:
                break
            p = F.least(F.lit(1.0), F.lit(ell) * F.col("_d2") / F.lit(cost))
            for row in (scored.where(uniform(seed, 1000 + r, F.col("_id")) < p)
                        .where(~F.col("_id").isin(list(cands.keys())))
                        .select("_id", "_v").collect()):
                cands[row["_id"]] = list(row["_v"])
        ids = list(cands.keys())
        m = nearest(F.col("_v"), centers_literal(list(enumerate(cands.values()))))
        weights = {r["idx"]: r["n"] for r in pts.select(m.alias("m")).groupBy(F.col("m.idx").alias("idx"))
                   .agg(F.count(F.lit(1)).alias("n")).collect()}
        cand_df = spark.createDataFrame(
            [(ids[i], c, float(weights.get(i, 0))) for i, c in enumerate(cands.values())],
            T.StructType([T.StructField("point_id", points.schema[id_col].dataType),
                          T.StructField("coords", T.ArrayType(T.DoubleType())),
                          T.StructField("w", T.DoubleType())]))
        seeds = kmeans_pp(cand_df.where(F.col("w") > 0), k, seed, weight_power=1, weight="w")
        seed_rows = [(r["point_id"], list(r["coords"])) for r in seeds.orderBy("step").collect()]
        cost = pts.agg(F.avg(min_sq_dist(F.col("_v"), coords_literal([c for _, c in seed_rows])))).first()[0]
    finally:
        pts.unpersist()
    return seed_rows, cost


def kcenter_coreset(points: DataFrame, k: int, blocks: int | None = None, k_local: int | None = None,
                    id_col: str = "point_id", coords: str = "coords") -> tuple[DataFrame, DataFrame, DataFrame]:
    """k-center through per-block coresets.

    Points fall into blocks by a hash of their id; each block contributes a
    farthest-first traversal of k_local points, all blocks in the same Spark
    jobs; farthest-first on the union then picks k centres, and every point
    is assigned to its nearest centre (ties to the centre picked first).
    Returns (assignment, centres, coreset with blocks).
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    k_local = k_local or k
    if k_local < k:
        raise ValueError("k_local must be >= k")
    n = points.count()
    if blocks is None:
        blocks = max(1, int(round(math.sqrt(n / k)))) if n else 1
    blocked = points.select(id_col, coords).withColumn("block", bucket(F.col(id_col), blocks, salt=5))
    core = cut_lineage(traverse_blocks(blocked, k_local, ["block"], id_col, coords))
    every = core.select(F.lit(0).alias("_all"), id_col, coords)
    centres = traverse_blocks(every, k, ["_all"], id_col, coords).orderBy("step").collect()
    return (_assign_to_picks(points, [(r[id_col], r[coords]) for r in centres], id_col, coords),
            traverse_to_df(centres, points.sparkSession, id_col), core)


def _assign_to_picks(points: DataFrame, picks: list[tuple[int, list[float]]], id_col: str, coords: str) -> DataFrame:
    """(id, center_id, dist) of the nearest of k picked points; ties go to the one picked first."""
    ids, x = np.array([i for i, _ in picks]), np.array([c for _, c in picks], float)

    def run(batches):
        for pdf in batches:
            for at in range(0, len(pdf), 1000):
                part = pdf.iloc[at:at + 1000]
                d2 = sq_dists(matrix(part[coords]), x)
                near = d2.argmin(axis=1)
                yield pd.DataFrame({id_col: part[id_col], "center_id": ids[near], "dist": np.sqrt(d2[np.arange(len(part)), near])})

    id_type = points.schema[id_col].dataType.simpleString()
    return points.select(id_col, coords).mapInPandas(run, f"{id_col} {id_type}, center_id {id_type}, dist double")


def traverse_to_df(rows, spark: SparkSession, id_col: str) -> DataFrame:
    return spark.createDataFrame([(r["step"], r[id_col]) for r in rows], f"step int, {id_col} long")


def radius_profile(points: DataFrame, k_max: int, id_col: str = "point_id", coords: str = "coords") -> list:
    """k-center radius of farthest-first for every k = 1..k_max from one traversal.

    The first k picks are the farthest-first solution for k, and its radius is
    the gap of pick k + 1 (0 when all points are picked).
    """
    picks = traverse(points, k_max + 1, id_col=id_col, coords=coords).orderBy("step").collect()
    gaps = [r["gap"] for r in picks]
    return [(gaps[k] if k < len(gaps) else 0.0) for k in range(1, k_max + 1)], picks


def choose_k(points: DataFrame, method: str = "farthest", min_gain: float = 0.1, k_max: int = 64,
             id_col: str = "point_id", coords: str = "coords") -> list[tuple[int, float, bool]]:
    """Doubles k while the relative cost drop is at least ``min_gain``, then narrows.

    Cost is the farthest-first radius, or with ``method='lloyd'`` the Lloyd
    k-means cost from farthest-first seeds.  Returns (k, cost, chosen) for
    every evaluated k.
    """
    if not 0 < min_gain < 1:
        raise ValueError("min_gain must lie in (0, 1)")
    # The traversal is deterministic, so a longer one starts with the picks
    # of a shorter one: extend it only as far as the doubling needs, at least
    # doubling its length each time (fewer than twice the needed steps).
    profile = {"n": 0, "radii": [], "picks": []}

    def reach(k: int) -> None:
        if profile["n"] < k:
            n = min(k_max, max(k, 2 * profile["n"]))
            profile["radii"], profile["picks"] = radius_profile(points, n, id_col, coords)
            profile["n"] = n

    cache: dict[int, float] = {}

    def cost(k: int) -> float:
        if k not in cache:
            reach(k)
            if method == "farthest":
                cache[k] = profile["radii"][k - 1]
            else:
                seeds = [list(r[coords]) for r in profile["picks"][:k]]
                cache[k] = lloyd(points, seeds, coords=coords)["cost"]
        return cache[k]

    k = 1
    cost(1)
    while 2 * k <= k_max:
        prev, nxt = cost(k), cost(2 * k)
        k *= 2
        drop = (prev - nxt) / prev if prev > 0 else 0.0
        if drop < min_gain:
            break
    lo = max(1, k // 2)
    target = (1 + min_gain) * cost(k)
    chosen = k
    for kk in range(lo, k + 1):
        if cost(kk) <= target:
            chosen = kk
            break
    return [(kk, cache[kk], kk == chosen) for kk in sorted(cache)]
