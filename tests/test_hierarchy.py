import math

from massmine.operators.hierarchy import agglomerative, divisive, single_linkage
from tests.compare import rows_of

FOUR = [(0, [0.0, 0.0]), (1, [0.0, 2.0]), (2, [10.0, 0.0]), (3, [10.0, 2.0])]


def four(spark):
    return spark.createDataFrame(FOUR, "point_id long, coords array<double>")


def test_single_linkage_two_clusters(spark):
    out, steps = single_linkage(four(spark), k=2)
    assert sorted(rows_of(out)) == [(0, 0, 2.0), (1, 0, 2.0), (2, 2, 2.0), (3, 2, 2.0)]
    assert [round(r.distance, 6) for r in steps.orderBy("step").collect()] == [2.0, 2.0, 10.0]
    out_t, _ = single_linkage(four(spark), t=1.0)
    assert sorted(rows_of(out_t)) == [(0, 0, 0.0), (1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.0)]


def test_single_linkage_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    pts = [(i, [rnd.random() * 10, rnd.random() * 10]) for i in range(120)]
    df = spark.createDataFrame(pts, "point_id long, coords array<double>")
    t = 1.0
    parent = list(range(120))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for i in range(120):
        for j in range(i + 1, 120):
            if math.dist(pts[i][1], pts[j][1]) <= t:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(120):
        groups.setdefault(find(i), []).append(i)
    want = {i: min(g) for g in groups.values() for i in g}
    got = {r.point_id: r.cluster_id for r in single_linkage(df, t=t)[0].collect()}
    assert got == want


def test_agglomerative_and_divisive(spark):
    out = dict(rows_of(agglomerative(four(spark), "complete", k=2)))
    assert out == {0: 0, 1: 0, 2: 2, 3: 2}
    out = dict(rows_of(agglomerative(four(spark), "average", k=2)))
    assert out == {0: 0, 1: 0, 2: 2, 3: 2}
    d = rows_of(divisive(four(spark), 2))
    assert len({r[1] for r in d}) == 2 and round(d[0][2], 6) == 1.0
