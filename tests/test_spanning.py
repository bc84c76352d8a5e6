import numpy as np

from massmine.operators.cells import median_cuts
from massmine.operators.spanning import cells_in_reach, prim, spanning_tree


def bunches():
    """Two dense groups, a few points far out, and copies."""
    rng = np.random.default_rng(1)
    x = np.round(np.concatenate([rng.normal(0, 1, (500, 2)), rng.normal(12, 0.5, (300, 2)), rng.uniform(-10, 20, (40, 2))]), 2)
    x[:30] = x[30]
    return x


def test_tree_over_cells_is_a_minimum_spanning_tree(spark):
    x = bunches()
    df = spark.createDataFrame([(i * 3, c.tolist()) for i, c in enumerate(x)], "point_id long, coords array<double>")
    got = spanning_tree(df, cap=40).toPandas()
    assert np.allclose(np.sort(got["d"]), np.sort(prim(x)[2]))
    assert (got["a"] < got["b"]).all()
    assert np.allclose(got["d"], np.sqrt(((x[got["a"] // 3] - x[got["b"] // 3]) ** 2).sum(axis=1)))
    reached = {0}
    links = list(zip(got["a"], got["b"]))
    for _ in links:
        reached |= {v for a, b in links if a in reached or b in reached for v in (a, b)}
    assert len(reached) == len(x)


def test_only_cells_close_to_each_other_meet():
    x = np.random.default_rng(2).uniform(0, 1, (20_000, 2))
    cuts = median_cuts(x, 64)
    home = [x[cuts.cell(x) == c] for c in range(64)]
    lo, hi = (np.array([f(h, axis=0) for h in home]) for f in (np.min, np.max))
    met = cells_in_reach(lo, hi, np.array([prim(h)[2].max() for h in home]), [h[:64] for h in home])
    assert len(met) < 64 * 12
