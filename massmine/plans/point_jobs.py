"""Jobs over the ``points``, ``centers``, ``assignments`` and ``vector_lines`` tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from massmine.operators import centers as C
from massmine.operators import evaluation as E
from massmine.operators.diversity import diverse_subset, farthest_pairs
from massmine.operators.pairwise import pairs_within
from massmine.session import cut_lineage, read_table, scratch_path
from massmine.sources.parse import LEADING_DIGIT, parse_vector_lines
from massmine.sources.store import append_rows, replace_table

DATASET = "emb16"
CENTER_SET = 5


def points_of(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    p = read_table(spark, data_dir, "points")
    return p.where(F.col("dataset") == dataset) if dataset else p


def centers_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "centers").dropDuplicates(["center_set", "center_idx"])


def assign_clusters_job(spark: SparkSession, data_dir: str, center_set: int = CENTER_SET) -> DataFrame:
    return C.assign_clusters(points_of(spark, data_dir), centers_of(spark, data_dir), center_set)


def kmeans_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.kmeans_cost(points_of(spark, data_dir), centers_of(spark, data_dir))


def center_costs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.center_costs(points_of(spark, data_dir), centers_of(spark, data_dir))


def centroids_job(spark: SparkSession, data_dir: str, center_set: int = CENTER_SET) -> DataFrame:
    lab = E.labelled_points(points_of(spark, data_dir), read_table(spark, data_dir, "assignments"), center_set)
    return C.centroids(lab, ["center_set", "cluster"])


def farthest_first_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, k: int = 10,
                       start: int | None = None) -> DataFrame:
    picks = C.traverse(points_of(spark, data_dir, dataset), k, start=start)
    return picks.select("step", "point_id", "gap")


def max_sum_traversal_job(spark: SparkSession, data_dir: str, dataset: str = "plane", k: int = 10) -> DataFrame:
    """Spread-out points: each pick has the largest sum of distances to those before it."""
    picks = C.traverse(points_of(spark, data_dir, dataset), k, rule="sum")
    return picks.select("step", "point_id", F.col("gap").alias("sum_dist"))


def kcenter_coreset_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, k: int = 10,
                        blocks: int | None = None, k_local: int | None = None,
                        out_root: str | None = None) -> DataFrame:
    assigned, _, core = C.kcenter_coreset(points_of(spark, data_dir, dataset), k, blocks, k_local)
    replace_table(core.select("block", "step", "point_id"), out_root or scratch_path(spark, "kcenter_coreset"))
    return assigned


def kmeans_pp_seeds_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, k: int = 12,
                        seed: int = 42, weight_power: int = 2) -> DataFrame:
    seeds = C.kmeans_pp(points_of(spark, data_dir, dataset), k, seed, weight_power, weight="weight")
    return seeds.select("step", "point_id")


def lloyd_kmeans_job(spark: SparkSession, data_dir: str, center_set: int = CENTER_SET, max_iter: int = 20,
                     tol: float = 1e-4, out_root: str | None = None) -> DataFrame:
    """Lloyd's k-means from a given centre set; writes the final assignment as a side table."""
    init = centers_of(spark, data_dir).where(F.col("center_set") == center_set).orderBy("center_idx").collect()
    if not init:
        raise ValueError(f"no centre set {center_set}")
    pts = cut_lineage(points_of(spark, data_dir, init[0]["dataset"]).select("point_id", "coords"))
    res = C.lloyd(pts, [list(r["coords"]) for r in init], max_iter, tol)
    replace_table(C.assign_to(pts, res["centers"]), out_root or scratch_path(spark, "lloyd_assignment"))
    rows = [(r["center_idx"], c, n, res["rounds"], res["cost"])
            for r, c, n in zip(init, res["centers"], res["counts"])]
    return spark.createDataFrame(rows, "center_idx int, centroid array<double>, n_points long, rounds int, "
                                       "cost double")


def kmeans_parallel_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, k: int = 12,
                        rounds: int = 5, oversample: float | None = None, seed: int = 42) -> DataFrame:
    seeds, cost = C.kmeans_parallel(points_of(spark, data_dir, dataset), k, rounds, oversample, seed)
    return spark.createDataFrame([(i, c, cost) for i, (_, c) in enumerate(seeds)],
                                 "center_idx int, centroid array<double>, cost double")


def farthest_pairs_job(spark: SparkSession, data_dir: str, dataset: str = "plane", k: int = 10) -> DataFrame:
    return farthest_pairs(points_of(spark, data_dir, dataset).select("point_id", "coords"), k)


def choose_k_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, method: str = "farthest",
                 min_gain: float = 0.1, k_max: int = 64) -> DataFrame:
    pts = cut_lineage(points_of(spark, data_dir, dataset).select("point_id", "coords"))
    rows = C.choose_k(pts, method, min_gain, k_max)
    return spark.createDataFrame(rows, "k int, cost double, chosen boolean")


def kmeans_fit_assign_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, k: int = 12,
                          seed: int = 42, max_iter: int = 20, tol: float = 1e-4,
                          out_root: str | None = None) -> DataFrame:
    """k-means++ seeds, Lloyd rounds, then the centres and the assignment written as tables.

    Tables go under a folder named by the parameters, so a rerun with the
    same parameters replaces its earlier output.
    """
    pts = cut_lineage(points_of(spark, data_dir, dataset).select("point_id", "coords"))
    seeds = [list(r["coords"]) for r in C.kmeans_pp(pts, k, seed, 2).orderBy("step").collect()]
    res = C.lloyd(pts, seeds, max_iter, tol)
    root = out_root or scratch_path(spark, "kmeans")
    run = f"{root}/dataset={dataset}/k={k}/seed={seed}/max_iter={max_iter}/tol={tol}"
    replace_table(spark.createDataFrame([(i, c, n) for i, (c, n) in enumerate(zip(res["centers"], res["counts"]))],
                                        "cluster int, centroid array<double>, n_points long"), f"{run}/centers")
    assigned = C.assign_to(pts, res["centers"]).withColumn("cost", F.lit(res["cost"]))
    replace_table(assigned, f"{run}/assignment")
    return spark.read.parquet(f"{run}/assignment")


def kcenter_kmeanspp_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, k: int = 12,
                         k1: int = 60, seed: int = 42) -> DataFrame:
    """k-means++ on all points versus on a k1-point max-sum traversal; both scored on all points."""
    if k < 1:
        raise ValueError("k must be >= 1")
    if k1 < k:
        raise ValueError("k1 must be >= k")
    pts = points_of(spark, data_dir, dataset).select("point_id", "coords").cache()
    try:
        n = pts.count()
        full = [list(r["coords"]) for r in C.kmeans_pp(pts, k, seed).orderBy("step").collect()]
        subset = C.traverse(pts, k1, rule="sum").select("point_id", "coords")
        sub_seeds = [list(r["coords"]) for r in C.kmeans_pp(subset, k, seed).orderBy("step").collect()]
        cost_full = C.mean_sq_cost(pts, full)
        cost_subset = C.mean_sq_cost(pts, sub_seeds)
    finally:
        pts.unpersist()
    return spark.createDataFrame([(dataset, k, k1, n, cost_full, cost_subset)],
                                 "dataset string, k int, k1 int, n_points long, cost_full double, "
                                 "cost_subset double")


RESULT_LOG_SCHEMA = "distance double, coreset_s double, final_s double"


def diversity_max(spark: SparkSession, lines: DataFrame, dataset: str, k: int, blocks: int,
                  out_root: str) -> DataFrame:
    """Parse vector lines, choose k diverse points through block coresets, log the run.

    Invalid lines go to ``quarantine`` with their reason; the chosen line ids
    to ``chosen``; one (distance, coreset_s, final_s) row is appended to the
    ``results`` log without touching earlier rows.
    """
    parsed = parse_vector_lines(lines.where(F.col("dataset") == dataset), number=LEADING_DIGIT).cache()
    counts = parsed.agg(F.count_if(F.col("status") == "ok").alias("v"),
                        F.count_if(F.col("status") != "ok").alias("i")).first()
    replace_table(parsed.where(F.col("status") != "ok").select("line_id", "dataset", "status"),
                  f"{out_root}/quarantine")
    pts = parsed.where(F.col("status") == "ok").select(F.col("line_id").alias("point_id"), "coords")
    chosen, _, times = diverse_subset(pts, k, blocks)
    replace_table(chosen.select("pick", F.col("point_id").alias("line_id")), f"{out_root}/chosen")
    rows = chosen.collect()
    distance = rows[0]["mean_distance"] if rows else None
    append_rows(spark.createDataFrame([(distance, times["coreset_s"], times["final_s"])], RESULT_LOG_SCHEMA)
                .coalesce(1), f"{out_root}/results")
    parsed.unpersist()
    return spark.createDataFrame([(dataset, k, blocks, counts["v"], counts["i"], len(rows), distance)],
                                 "dataset string, k int, num_blocks int, n_valid long, n_invalid long, "
                                 "n_chosen long, distance double")


def diversity_max_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, k: int = 10,
                      blocks: int = 25, out_root: str | None = None) -> DataFrame:
    return diversity_max(spark, read_table(spark, data_dir, "vector_lines"), dataset, k, blocks,
                         out_root or scratch_path(spark, "diversity"))


def diameter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.diameter(points_of(spark, data_dir).select("dataset", "point_id", "coords"))


def diameter_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.diameter_approx(points_of(spark, data_dir).select("dataset", "point_id", "coords"))


def avg_pairwise_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.avg_pairwise_distance(points_of(spark, data_dir).select("dataset", "point_id", "coords"))


def pair_distance_sample_mean_job(spark: SparkSession, data_dir: str, s: int = 1_000_000,
                                  seed: int = 42) -> DataFrame:
    return E.pair_distance_sample_mean(points_of(spark, data_dir).select("dataset", "point_id", "coords"), s, seed)


def euclidean_join_job(spark: SparkSession, data_dir: str, dataset: str = "plane", t: float = 0.2,
                       r: float = 2.0) -> DataFrame:
    metric = "l2" if r == 2 else "minkowski"
    pairs = pairs_within(points_of(spark, data_dir, dataset).select("point_id", "coords"), t, metric, r)
    return pairs.select(F.col("id_a").alias("point_id_a"), F.col("id_b").alias("point_id_b"),
                        F.col("dist").alias("distance"))


def angular_join_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, t: float = 0.08) -> DataFrame:
    pts = points_of(spark, data_dir, dataset).select("point_id", "coords") \
        .where(F.exists("coords", lambda x: x != 0))
    pairs = pairs_within(pts, t, "angle")
    return pairs.select(F.col("id_a").alias("point_id_a"), F.col("id_b").alias("point_id_b"),
                        F.col("dist").alias("angle"))


def labelled(spark: SparkSession, data_dir: str, center_set: int | None) -> DataFrame:
    return E.labelled_points(points_of(spark, data_dir), read_table(spark, data_dir, "assignments"), center_set)


def cohesion_separation_job(spark: SparkSession, data_dir: str, center_set: int = CENTER_SET) -> DataFrame:
    return E.cohesion_separation(labelled(spark, data_dir, center_set))


def cohesion_separation_sampled_job(spark: SparkSession, data_dir: str, fraction: float = 0.5,
                                    seed: int = 42, center_set: int = CENTER_SET) -> DataFrame:
    return E.cohesion_separation_sampled(labelled(spark, data_dir, center_set), fraction, seed)


def silhouette_job(spark: SparkSession, data_dir: str, center_set: int = CENTER_SET) -> DataFrame:
    return E.silhouette(labelled(spark, data_dir, center_set)).drop("center_set")


def silhouette_nearest_center_job(spark: SparkSession, data_dir: str, center_set: int = CENTER_SET) -> DataFrame:
    return E.silhouette_nearest_center(labelled(spark, data_dir, center_set)).drop("center_set")


def silhouette_sampled_job(spark: SparkSession, data_dir: str, center_set: int = CENTER_SET, m: int = 200,
                           seed: int = 42) -> DataFrame:
    return E.silhouette_sampled(labelled(spark, data_dir, center_set), m, seed).drop("center_set")


def cluster_entropy_job(spark: SparkSession, data_dir: str, center_set: int = CENTER_SET) -> DataFrame:
    return E.cluster_entropy(labelled(spark, data_dir, center_set))


def class_entropy_job(spark: SparkSession, data_dir: str, center_set: int = CENTER_SET) -> DataFrame:
    return E.class_entropy(labelled(spark, data_dir, center_set))


def hopkins_statistic_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, t: int | None = None,
                          seed: int = 42) -> DataFrame:
    """How clustered one dataset is: one row (dataset, t, hopkins)."""
    probes, h = E.hopkins(cut_lineage(points_of(spark, data_dir, dataset).select("point_id", "coords")), t, seed)
    return spark.createDataFrame([(dataset, probes, h)], "dataset string, t int, hopkins double")


def clustering_quality_report_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Quality summary of every given clustering, written per center_set (reruns replace their sets)."""
    report = E.quality_report(labelled(spark, data_dir, None))
    path = out_root or scratch_path(spark, "quality_report")
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("center_set").parquet(path)
    return spark.read.parquet(path).select(F.col("center_set").cast("long").alias("center_set"), "n_points", "n_clusters", "sse", "cohesion",
                                           "separation", "mean_silhouette", "weighted_entropy")




# DuckDB statements of the same results, used as test oracles.  Squared
# distances add coordinates left to right, as the Spark expressions do.
def _sqd(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda x: (x[1] - x[2]) * (x[1] - x[2])))"


_LABELLED = f"""
l AS (SELECT a.center_set, a.point_id, a.cluster, p.coords, p.classes
      FROM (SELECT DISTINCT center_set, point_id, cluster FROM assignments) a JOIN points p USING (point_id)
      WHERE center_set = {CENTER_SET})"""

ASSIGN_CLUSTERS_SQL = f"""
WITH c AS (SELECT DISTINCT center_idx, dataset, coords FROM centers WHERE center_set = {CENTER_SET}),
d AS (SELECT p.point_id, c.center_idx, {_sqd('p.coords', 'c.coords')} AS d2
      FROM points p JOIN c ON p.dataset = c.dataset)
SELECT point_id, first(center_idx ORDER BY d2, center_idx)::INTEGER AS cluster, sqrt(min(d2)) AS dist
FROM d GROUP BY point_id
"""

KMEANS_COST_SQL = f"""
WITH c AS (SELECT DISTINCT center_set, center_idx, dataset, coords FROM centers),
k AS (SELECT center_set, any_value(dataset) AS dataset, count(*)::INTEGER AS k FROM c GROUP BY center_set),
d AS (SELECT c.center_set, p.point_id, min({_sqd('p.coords', 'c.coords')}) AS d2
      FROM points p JOIN c ON p.dataset = c.dataset GROUP BY c.center_set, p.point_id)
SELECT k.center_set, k.dataset, k.k, count(d.point_id)::BIGINT AS n_points, sum(d2) AS sse,
       sum(d2) / count(d.point_id) AS mean_sq
FROM k LEFT JOIN d USING (center_set) GROUP BY k.center_set, k.dataset, k.k
"""

CENTER_COSTS_SQL = f"""
WITH c AS (SELECT DISTINCT center_set, center_idx, dataset, coords FROM centers),
d AS (SELECT c.center_set, p.point_id, any_value(coalesce(p.weight, 1.0)) AS w,
             sqrt(min({_sqd('p.coords', 'c.coords')})) AS d
      FROM points p JOIN c ON p.dataset = c.dataset GROUP BY c.center_set, p.point_id)
SELECT center_set, count(*)::BIGINT AS n_points, max(d) AS radius, sum(w * d) / sum(w) AS kmedian,
       avg(d) AS kmedian_unweighted
FROM d GROUP BY center_set
"""

CENTROIDS_SQL = f"""
WITH {_LABELLED},
e AS (SELECT center_set, cluster, unnest(coords) AS x, generate_subscripts(coords, 1) AS pos FROM l),
m AS (SELECT center_set, cluster, pos, avg(x) AS m FROM e GROUP BY ALL),
n AS (SELECT center_set, cluster, count(*)::BIGINT AS n_points FROM l GROUP BY ALL)
SELECT n.center_set, n.cluster, n.n_points, list(m.m ORDER BY m.pos) AS centroid
FROM n JOIN m USING (center_set, cluster) GROUP BY n.center_set, n.cluster, n.n_points
"""

_PAIRS = f"""
pr AS (SELECT a.dataset, a.point_id AS ia, b.point_id AS ib, sqrt({_sqd('a.coords', 'b.coords')}) AS d
       FROM points a JOIN points b ON a.dataset = b.dataset AND a.point_id < b.point_id),
n AS (SELECT dataset, count(*)::BIGINT AS n_points FROM points GROUP BY dataset)"""

DIAMETER_SQL = f"""
WITH {_PAIRS},
m AS (SELECT dataset, max(d) AS diameter, first(ia ORDER BY d DESC, ia, ib) AS a,
             first(ib ORDER BY d DESC, ia, ib) AS b FROM pr GROUP BY dataset)
SELECT n.dataset, n.n_points, coalesce(m.diameter, 0.0) AS diameter, m.a AS point_id_a, m.b AS point_id_b
FROM n LEFT JOIN m USING (dataset)
"""

DIAMETER_APPROX_SQL = f"""
WITH piv AS (SELECT p.dataset, p.point_id AS pivot_id, p.coords AS pc FROM points p
             JOIN (SELECT dataset, min(point_id) AS m FROM points GROUP BY dataset) f
             ON p.dataset = f.dataset AND p.point_id = f.m)
SELECT piv.dataset, pivot_id, max(sqrt({_sqd('p.coords', 'pc')})) AS e, 2 * max(sqrt({_sqd('p.coords', 'pc')})) AS upper
FROM points p JOIN piv USING (dataset) GROUP BY piv.dataset, pivot_id
"""

AVG_PAIRWISE_DISTANCE_SQL = f"""
WITH {_PAIRS}
SELECT n.dataset, n.n_points, (n.n_points * (n.n_points - 1) / 2)::BIGINT AS n_pairs, s.m AS mean_distance
FROM n LEFT JOIN (SELECT dataset, avg(d) AS m FROM pr GROUP BY dataset) s USING (dataset)
"""

PAIR_DISTANCE_SAMPLE_MEAN_EXACT_SQL = f"""
WITH {_PAIRS}
SELECT n.dataset, (n.n_points * (n.n_points - 1) / 2)::BIGINT AS n_pairs_sampled, s.m AS mean_estimate
FROM n LEFT JOIN (SELECT dataset, avg(d) AS m FROM pr GROUP BY dataset) s USING (dataset)
"""

EUCLIDEAN_JOIN_SQL = f"""
SELECT a.point_id AS point_id_a, b.point_id AS point_id_b, sqrt({_sqd('a.coords', 'b.coords')}) AS distance
FROM points a JOIN points b ON a.dataset = 'plane' AND b.dataset = 'plane' AND a.point_id < b.point_id
WHERE sqrt({_sqd('a.coords', 'b.coords')}) <= 0.2
"""

_DOT = "list_sum(list_transform(list_zip({a}, {b}), lambda x: x[1] * x[2]))"
_ANGLE = ("acos(greatest(-1.0, least(1.0, " + _DOT.format(a="a.coords", b="b.coords")
          + " / sqrt(" + _DOT.format(a="a.coords", b="a.coords") + " * "
          + _DOT.format(a="b.coords", b="b.coords") + "))))")

ANGULAR_JOIN_SQL = f"""
WITH q AS (SELECT * FROM points WHERE dataset = '{DATASET}' AND list_bool_or(list_transform(coords, lambda x: x <> 0)))
SELECT a.point_id AS point_id_a, b.point_id AS point_id_b, {_ANGLE} AS angle
FROM q a JOIN q b ON a.point_id < b.point_id WHERE {_ANGLE} <= 0.08
"""

COHESION_SEPARATION_SQL = f"""
WITH {_LABELLED},
pr AS (SELECT a.center_set, a.cluster = b.cluster AS same, sqrt({_sqd('a.coords', 'b.coords')}) AS d
       FROM l a JOIN l b ON a.center_set = b.center_set AND a.point_id < b.point_id),
n AS (SELECT center_set, count(*)::BIGINT AS n_points FROM l GROUP BY center_set),
s AS (SELECT center_set, count(*) FILTER (WHERE same) AS ns, count(*) FILTER (WHERE NOT same) AS nc,
             avg(d) FILTER (WHERE same) AS coh, avg(d) FILTER (WHERE NOT same) AS sep FROM pr GROUP BY center_set)
SELECT n.center_set, n.n_points, coalesce(ns, 0)::BIGINT AS n_same_pairs, coalesce(nc, 0)::BIGINT AS n_cross_pairs,
       coh AS cohesion, sep AS separation
FROM n LEFT JOIN s USING (center_set)
"""

SILHOUETTE_SQL = f"""
WITH {_LABELLED},
q AS (SELECT * FROM l WHERE center_set = {CENTER_SET}),
m AS (SELECT a.point_id, b.cluster AS other, avg(sqrt({_sqd('a.coords', 'b.coords')})) AS md
      FROM q a JOIN q b ON a.point_id <> b.point_id GROUP BY a.point_id, b.cluster),
k AS (SELECT count(DISTINCT cluster) AS k FROM q),
ab AS (SELECT q.point_id, q.cluster, max(md) FILTER (WHERE other = q.cluster) AS a,
              min(md) FILTER (WHERE other <> q.cluster) AS b
       FROM q LEFT JOIN m USING (point_id) GROUP BY q.point_id, q.cluster)
SELECT point_id, cluster, a, CASE WHEN k = 1 THEN NULL ELSE b END AS b,
       CASE WHEN k = 1 THEN NULL WHEN a IS NULL THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
            ELSE (b - a) / greatest(a, b) END AS s
FROM ab, k
"""

CLUSTER_ENTROPY_SQL = f"""
WITH {_LABELLED},
e AS (SELECT center_set, cluster, unnest(list_distinct(classes)) AS label FROM l),
c AS (SELECT center_set, cluster, label, count(*) AS c FROM e WHERE label IS NOT NULL GROUP BY ALL),
t AS (SELECT center_set, cluster, sum(c) AS n FROM c GROUP BY ALL)
SELECT center_set, cluster, sum(c)::BIGINT AS n_labels, count(*)::BIGINT AS n_classes,
       greatest(0.0, -sum(c / n * log2(c / n))) AS entropy
FROM c JOIN t USING (center_set, cluster) GROUP BY center_set, cluster
"""

CLASS_ENTROPY_SQL = f"""
WITH {_LABELLED},
e AS (SELECT center_set, cluster, unnest(list_distinct(classes)) AS label FROM l),
c AS (SELECT center_set, label, cluster, count(*) AS c FROM e WHERE label IS NOT NULL GROUP BY ALL),
t AS (SELECT center_set, label, sum(c) AS n FROM c GROUP BY ALL)
SELECT center_set, label, sum(c)::BIGINT AS n_points, count(*)::BIGINT AS n_clusters,
       greatest(0.0, -sum(c / n * log2(c / n))) AS entropy
FROM c JOIN t USING (center_set, label) GROUP BY center_set, label
"""


def hamming_join_job(spark: SparkSession, data_dir: str, t: int = 8) -> DataFrame:
    from massmine.operators.simjoin import hamming_join
    pairs = hamming_join(points_of(spark, data_dir).select("point_id", "code"), t)
    return pairs.select(F.col("id_a").alias("point_id_a"), F.col("id_b").alias("point_id_b"), "distance")


HAMMING_JOIN_SQL = """
SELECT a.point_id AS point_id_a, b.point_id AS point_id_b, bit_count(xor(a.code, b.code))::INTEGER AS distance
FROM points a JOIN points b ON a.point_id < b.point_id WHERE bit_count(xor(a.code, b.code)) <= 8
"""


def kmedoids_alternate_job(spark: SparkSession, data_dir: str, center_set: int = CENTER_SET,
                           max_iter: int = 10) -> DataFrame:
    """Alternating k-medoids started from the points nearest to a given centre set."""
    from massmine.operators.medoids import kmedoids_alternate, nearest_points
    init = centers_of(spark, data_dir).where(F.col("center_set") == center_set).orderBy("center_idx").collect()
    if not init:
        raise ValueError(f"no centre set {center_set}")
    pts = cut_lineage(points_of(spark, data_dir, init[0]["dataset"]).select("point_id", "coords"))
    start = nearest_points(pts, [list(r["coords"]) for r in init])
    return kmedoids_alternate(pts, start, max_iter)


def kmedian_coreset_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, k: int = 12,
                        blocks: int | None = None) -> DataFrame:
    from massmine.operators.medoids import kmedian_coreset
    return kmedian_coreset(points_of(spark, data_dir, dataset).select("point_id", "coords"), k, blocks)


def single_linkage_job(spark: SparkSession, data_dir: str, dataset: str = "plane", k: int | None = 6,
                       t: float | None = None, out_root: str | None = None) -> DataFrame:
    """Single-linkage clusters; the merge history is written as a side table."""
    from massmine.operators.hierarchy import single_linkage
    pts = cut_lineage(points_of(spark, data_dir, dataset).select("point_id", "coords"))
    clusters, steps = single_linkage(pts, k=k if t is None else None, t=t)
    replace_table(steps, out_root or scratch_path(spark, "dendrogram"))
    return clusters


def agglomerative_clustering_job(spark: SparkSession, data_dir: str, dataset: str = "plane",
                                 linkage: str = "complete", k: int | None = 6, t: float | None = None,
                                 m: int = 1000) -> DataFrame:
    from massmine.operators.hierarchy import agglomerative
    return agglomerative(points_of(spark, data_dir, dataset), linkage, k if t is None else None, t, m)


def divisive_clustering_job(spark: SparkSession, data_dir: str, dataset: str = DATASET, k: int = 12,
                            seed: int = 42) -> DataFrame:
    from massmine.operators.hierarchy import divisive
    return divisive(points_of(spark, data_dir, dataset), k, seed)
