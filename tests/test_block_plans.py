"""Block-wise traversals, pruned distance joins and micro-clusters against plain versions on random points."""

import itertools
import math
import random

from massmine.operators import centers as C
from massmine.operators import itemsets as I
from massmine.operators.hierarchy import agglomerative


def some_points(spark, n=300, seed=1):
    r = random.Random(seed)
    rows = [(i, [r.uniform(0, 10), r.uniform(0, 10), r.uniform(0.1, 1)]) for i in range(n)]
    rows[7] = (7, rows[3][1])  # a copy under another id
    return rows, spark.createDataFrame(rows, "point_id long, coords array<double>")


def test_block_traversal_picks_the_same_points(spark):
    _, points = some_points(spark, 60)
    blocked = points.selectExpr("*", "point_id % 4 as block")
    key = lambda df: sorted((r.block, r.step, r.point_id, r.gap or 0.0) for r in df.collect())
    assert key(C.traverse_blocks(blocked, 5, ["block"])) == key(C.traverse(blocked, 5, ["block"]))
    assert C.traverse_blocks(blocked, 99, ["block"]).count() == 60
    assert C.traverse_blocks(blocked.where("false"), 5, ["block"]).count() == 0


def test_micro_clusters_keep_separate_groups_apart(spark):
    r = random.Random(5)
    rows = [(i, [100.0 * (i % 3) + r.random(), r.random()]) for i in range(90)]
    points = spark.createDataFrame(rows, "point_id long, coords array<double>")
    for linkage in ("complete", "average"):
        out = agglomerative(points, linkage, k=3, m=12).collect()
        assert sorted((x.point_id, x.cluster_id) for x in out) == [(i, i % 3) for i in range(90)]


def test_level_wise_mining_matches_fp_growth(spark):
    r = random.Random(2)
    baskets = spark.createDataFrame(
        [(i, sorted({r.choice("aaabbcdefg") for _ in range(r.randint(0, 7))})) for i in range(80)], "tid long, items array<string>")
    key = lambda df: sorted((tuple(x["items"]), x.freq) for x in df.collect())
    every = key(I.frequent_itemsets(baskets, 0.1))
    assert key(I.apriori(baskets, 0.1)) == every
    assert sorted(((p.item_a, p.item_b), p.freq) for p in I.frequent_pairs(baskets, 0.1, buckets=7).collect()) == [
        x for x in every if len(x[0]) == 2]
    # more itemsets wanted than there are items
    counts = sorted((f for _, f in key(I.frequent_itemsets(baskets, 0.0001))), reverse=True)
    assert sorted((f for _, f in key(I.top_k_itemsets(baskets, 20))), reverse=True) == [f for f in counts if f >= counts[19]]
