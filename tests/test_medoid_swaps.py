import numpy as np
import pytest

from massmine.operators.hierarchy import merge_history, single_linkage, spanning_tree
from massmine.plans import cluster_jobs
from massmine.session import cut_lineage
from tests.compare import rows_of

POINT = "point_id long, coords array<double>, w double"


def slow_swaps(ids, x, w, medoids, tol):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    cost = lambda m: float((w * d[:, sorted(m)].min(axis=1)).sum() / w.sum())
    start = now = cost(medoids)
    while True:
        options = [(cost((medoids - {o}) | {i}), ids[i], ids[o], i, o) for i in range(len(ids)) if i not in medoids for o in medoids]
        if not options:
            break
        least = min(options)[0]
        best = min((o for o in options if o[0] <= least + 1e-9 * now), key=lambda o: o[1:3])
        if now - best[0] <= 0 or now - best[0] < tol * now:
            break
        medoids, now = (medoids - {best[4]}) | {best[3]}, best[0]
    order = sorted(medoids)
    owner = d[:, order].argmin(axis=1)
    return [(int(ids[m]), int((owner == i).sum()), float(w[owner == i].sum()), start, now) for i, m in enumerate(order)]


def test_pam_job_keeps_its_laws(spark, odd_dir):
    rows = cluster_jobs.pam_medoids_job(spark, odd_dir).collect()
    assert len({r.medoid_id for r in rows}) == len(rows) <= 6
    assert len({(r.start_cost, r.cost) for r in rows}) == 1 and rows[0].cost < rows[0].start_cost


def slow_history(x):
    """Merges by scanning the matrix of distances, once per distinct length."""
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    name, rows = np.arange(len(x)), []
    for t in np.unique(d[np.triu_indices(len(x), 1)]):
        before, reach = name.copy(), d <= t
        while True:
            low = np.where(reach, name[None], len(x)).min(axis=1)
            low = np.array([low[name == n].min() for n in name])
            if (low == name).all():
                break
            name = low
        for left in np.unique(name):
            size = int((before == left).sum())
            for right in np.unique(before[(name == left) & (before != left)]):
                size += int((before == right).sum())
                rows.append((int(left), int(right), float(t), size))
    return [(i, *r) for i, r in enumerate(sorted(rows, key=lambda r: (r[2], r[0], r[1])), 1)]


@pytest.mark.parametrize("max_edges", [200_000, 30])
def test_merge_history_matches_brute_force(spark, max_edges):
    """Points of a small grid have many equal distances and copies."""
    rng = np.random.default_rng(9)
    x = rng.integers(0, 12, size=(70, 2)).astype(float)
    x[:25] += rng.random((25, 2)).round(2)
    df = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(x)], "point_id long, coords array<double>")
    got = rows_of(merge_history(cut_lineage(spanning_tree(df)), max_edges).orderBy("step"))
    want = slow_history(x)
    assert [(r[0], r[1], r[2], r[4]) for r in got] == [(r[0], r[1], r[2], r[4]) for r in want]
    assert np.allclose([r[3] for r in got], [r[3] for r in want])


def test_history_names_clusters_by_their_lowest_point(spark):
    four = [(0, [0.0, 0.0]), (1, [0.0, 2.0]), (2, [10.0, 0.0]), (3, [10.0, 2.0])]
    _, steps = single_linkage(spark.createDataFrame(four, "point_id long, coords array<double>"), k=1)
    assert rows_of(steps.orderBy("step")) == [(1, 0, 1, 2.0, 2), (2, 2, 3, 2.0, 2), (3, 0, 2, 10.0, 4)]


def test_history_of_a_single_point(spark):
    one = spark.createDataFrame([(3, [0.0, 0.0])], "point_id long, coords array<double>")
    assert single_linkage(one, k=1)[1].count() == 0
