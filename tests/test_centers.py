import math

import pytest

from massmine.operators import centers as C


def pts(spark, values, dims=1):
    rows = [(i, [float(v)] if dims == 1 else [float(x) for x in v]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "point_id long, coords array<double>")


def test_traversals_example(spark):
    p = pts(spark, [0, 10, 9, 5])
    ff = C.traverse(p, 3).orderBy("step").collect()
    assert [r.point_id for r in ff] == [0, 1, 3]
    assert [r.gap for r in ff] == [None, 10.0, 5.0]
    ms = C.traverse(p, 3, rule="sum").orderBy("step").collect()
    assert [r.point_id for r in ms] == [0, 1, 2]


def test_traversal_repeated_point_and_k_above_n(spark):
    p = pts(spark, [0, 10, 10, 5])
    assert [r.point_id for r in C.traverse(p, 3, start=0).orderBy("step").collect()] == [0, 1, 3]
    assert sorted(r.point_id for r in C.traverse(p, 10).collect()) == [0, 1, 2, 3]


def test_grouped_traversal(spark):
    rows = [("x", i, [float(v)]) for i, v in enumerate([0, 10, 9, 5])] + \
           [("y", 10 + i, [float(v)]) for i, v in enumerate([3, 1])]
    p = spark.createDataFrame(rows, "g string, point_id long, coords array<double>")
    got = {(r.g, r.step): r.point_id for r in C.traverse(p, 3, ["g"]).collect()}
    assert got == {("x", 1): 0, ("x", 2): 1, ("x", 3): 3, ("y", 1): 10, ("y", 2): 11}


def test_kmeans_pp_weights(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from massmine.functions.random import uniform
    p = spark.createDataFrame([(0, [0.0], 1.0), (1, [1.0], 4.0), (2, [2.0], 1.0)],
                              "point_id long, coords array<double>, weight double")
    assert len(C.kmeans_pp(p, 3, seed=1, weight="weight").collect()) == 3
    # The race of one step with the centre fixed at 0, over 2,000 seeds:
    # (w * d)^2 gives 16 : 4, w * d^2 gives 4 : 4.
    rows = [(s, 1, 4.0, 1.0) for s in range(2000)] + [(s, 2, 1.0, 4.0) for s in range(2000)]
    df = spark.createDataFrame(rows, "s long, point_id long, w double, d2 double")
    for score, want in ((F.col("w") * F.col("w") * F.col("d2"), 0.8), (F.col("w") * F.col("d2"), 0.5)):
        race = -F.log(uniform(F.col("s"), 1, F.col("point_id"))) / score
        firsts = (df.withColumn("r", race)
                  .withColumn("o", F.row_number().over(Window.partitionBy("s").orderBy("r")))
                  .where("o = 1").agg(F.avg((F.col("point_id") == 1).cast("double"))).first()[0])
        assert abs(firsts - want) < 0.04


def _brute_choose_k(xs, min_gain, k_max):
    import numpy as np
    x = np.array(xs, dtype=float)
    picks = [0]
    near = np.sqrt(((x - x[0]) ** 2).sum(axis=1))
    radii = []
    while len(radii) < k_max:
        if len(picks) == len(x):
            radii.append(0.0)
            continue
        radii.append(float(near.max()))
        nxt = int(np.argmax(near))          # ties to the lowest id (ids are row order)
        picks.append(nxt)
        near = np.minimum(near, np.sqrt(((x - x[nxt]) ** 2).sum(axis=1)))
    cost = {k: radii[k - 1] for k in range(1, k_max + 1)}
    k = 1
    seen = {1}
    while 2 * k <= k_max:
        prev, nxt_cost = cost[k], cost[2 * k]
        k *= 2
        seen.add(k)
        if (prev - nxt_cost) / prev < min_gain if prev > 0 else True:
            break
    chosen = k
    for kk in range(max(1, k // 2), k + 1):
        seen.add(kk)
        if cost[kk] <= (1 + min_gain) * cost[k]:
            chosen = kk
            break
    return [(kk, cost[kk], kk == chosen) for kk in sorted(seen)]


def test_choose_k_matches_brute_force(spark):
    from massmine.operators.centers import choose_k
    # made-up points: three tight groups, one far point and a repeated point
    xs = [[0, 0], [0.1, 0], [0, 0.1], [5, 5], [5.1, 5], [5, 5.2], [9, 0], [9.1, 0.1], [30, 30], [0, 0]]
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(xs)],
                               "point_id long, coords array<double>")
    for min_gain, k_max in [(0.1, 16), (0.5, 8), (0.01, 16)]:
        got = [(k, round(c, 9), ch) for k, c, ch in choose_k(df, "farthest", min_gain, k_max)]
        want = [(k, round(c, 9), ch) for k, c, ch in _brute_choose_k(xs, min_gain, k_max)]
        assert got == want
