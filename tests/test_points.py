import pytest

from massmine.plans import point_jobs as jobs
from tests.compare import duck, rows_of, same_rows

CASES = [
    (jobs.assign_clusters_job, jobs.ASSIGN_CLUSTERS_SQL),
    (jobs.kmeans_cost_job, jobs.KMEANS_COST_SQL),
    (jobs.center_costs_job, jobs.CENTER_COSTS_SQL),
    (jobs.centroids_job, jobs.CENTROIDS_SQL),
    (jobs.diameter_job, jobs.DIAMETER_SQL),
    (jobs.diameter_approx_job, jobs.DIAMETER_APPROX_SQL),
    (jobs.avg_pairwise_distance_job, jobs.AVG_PAIRWISE_DISTANCE_SQL),
    (jobs.pair_distance_sample_mean_job, jobs.PAIR_DISTANCE_SAMPLE_MEAN_EXACT_SQL),
    (jobs.euclidean_join_job, jobs.EUCLIDEAN_JOIN_SQL),
    (jobs.angular_join_job, jobs.ANGULAR_JOIN_SQL),
    (jobs.cohesion_separation_job, jobs.COHESION_SEPARATION_SQL),
    (jobs.silhouette_job, jobs.SILHOUETTE_SQL),
    (jobs.cluster_entropy_job, jobs.CLUSTER_ENTROPY_SQL),
    (jobs.class_entropy_job, jobs.CLASS_ENTROPY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_point_job_matches_sql(spark, odd_dir, job, sql):
    same_rows(rows_of(job(spark, odd_dir)), duck(odd_dir, sql))
