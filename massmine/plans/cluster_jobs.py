"""Medoid search and merge histories over the ``points`` and ``centers`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from massmine.operators.hierarchy import merge_history, spanning_tree
from massmine.operators.medoids import nearest_points, swap_medoids
from massmine.plans.point_jobs import centers_of, points_of
from massmine.session import cut_lineage


def pam_medoids_job(spark: SparkSession, data_dir: str, center_set: int = 2, tol: float = 1e-3) -> DataFrame:
    """Medoids of a weighted dataset, by exchanges from the points nearest to the given centres."""
    given = centers_of(spark, data_dir).where(F.col("center_set") == center_set).orderBy("center_idx").collect()
    if not given:
        raise ValueError(f"no centre set {center_set}")
    points = cut_lineage(points_of(spark, data_dir, given[0]["dataset"]).select(
        "point_id", "coords", F.coalesce("weight", F.lit(1.0)).alias("w")))
    found = swap_medoids(points, nearest_points(points, [list(r["coords"]) for r in given]), tol)
    return found.select(F.lit(center_set).cast("long").alias("center_set"), "*")


def single_linkage_dendrogram_job(spark: SparkSession, data_dir: str, dataset: str = "plane") -> DataFrame:
    """Every merge of single linkage, from all points apart to one cluster."""
    points = cut_lineage(points_of(spark, data_dir, dataset).select("point_id", "coords"))
    return merge_history(cut_lineage(spanning_tree(points)))
