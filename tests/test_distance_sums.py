"""Sums over all pairs of points: right to rounding, and without copies of the points on disk."""

import math
import random

import numpy as np
import pytest

from massmine.operators import blocks as B

LABELLED = "center_set int, point_id long, cluster int, coords array<double>"


def labelled(spark, n=150):
    r = random.Random(8)
    rows = [(s, i, r.choice([1, 2, 5]), [r.gauss(0, 1), r.gauss(0, 1), 1e4]) for s in (1, 2) for i in range(n)]
    # a copy under another id, a point alone in its cluster and a clustering of one point
    rows += [(1, n, rows[0][2], rows[0][3]), (1, n + 1, 9, [3.0, 3.0, 1e4]), (3, 0, 4, [1.0, 2.0, 3.0])]
    return rows, spark.createDataFrame(rows, LABELLED)


def test_points_are_packed_once(spark):
    """However many blocks a group has, each point is in one of them, and all blocks meet."""
    _, df = labelled(spark)
    packed = B.packed_blocks(df, "point_id", "coords", ["center_set"], cap=10)
    sizes = [(x.center_set, len(x.ids)) for x in packed.collect()]
    assert sum(n for _, n in sizes) == df.count()
    met = B.block_meetings(packed, ["center_set"], ["center_set"]).collect()
    blocks = [sum(s == k for s, _ in sizes) for k in (1, 2, 3)]
    assert min(blocks[:2]) > 10 and len(met) == sum(n * (n + 1) // 2 for n in blocks)


def test_distance_totals_of_close_and_far_points():
    r = np.random.default_rng(4)
    a, b = r.normal(size=(150, 5)) + 1e5, r.normal(size=(530, 5)) + 1e5
    b[:40], b[40] = a[:40], 1e9
    b[41] = a[3] + 1e-7
    exact = np.sqrt(B.sq_dists(a, b))
    rows, cols = B.distance_totals(a, b)
    assert np.allclose(rows, exact.sum(axis=1), rtol=1e-9) and np.allclose(cols, exact.sum(axis=0), rtol=1e-9)
    assert (B.distance_totals(a[:1], a[:1])[0] == 0).all()
