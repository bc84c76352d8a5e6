"""Hard negatives against brute force. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from massmine.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"
NAN = float("nan")


def slow(rows, step=100):
    best = {}
    for i, v, label in rows:
        if None in (i, v, label) or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [float(np.float32(x)) for x in v])
        best[i] = min(best.get(i, row), row)
    width = max((len(v) for _, v in best.values()), default=0)
    whole = {i: (label, [math.floor(256 * x) for x in v] + [0] * (width - len(v))) for i, (label, v) in best.items()}
    ids = np.array(sorted(whole), np.int64)
    labels = np.array([whole[i][0] for i in ids])
    matrix = np.array([whole[i][1] for i in ids], np.int64).reshape(len(ids), -1)
    out = set()
    for a in ids[ids % step == 0].tolist():
        scores = matrix @ np.array(whole[a][1], np.int64)
        order = np.lexsort((ids, -scores))
        same = [j for j in order if labels[j] == whole[a][0] and ids[j] != a][:5]
        for p in same:
            fits = [j for j in order if labels[j] != whole[a][0] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
            out |= {(a, int(ids[p]), r, int(ids[j]), int(scores[p]), int(scores[j])) for r, j in enumerate(fits, 1)}
    return out


def vectors(n, seed, spread):
    """Vectors in twenty bunches, most of one label each; two numbers in ten are repeated vectors."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, 12)) + 0.5
    at = rng.integers(0, 20, n)
    rows = (centres[at] + spread * rng.normal(size=(n, 12))).astype(np.float32) / 4
    rows[rng.integers(0, n, n // 5)] = rows[0]
    labels = np.where(rng.random(n) < 0.7, at % 6, rng.integers(0, 6, n))
    return [(i, v, int(label)) for i, (v, label) in enumerate(zip(rows.tolist(), labels))]


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_mining_matches_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 10)
    rows = vectors(3000, 7, spread)
    rows += [(3100, None, 1), (3200, [1.0, None], 1), (3300, [NAN] * 12, 1), (3400, [float("inf")] * 12, 2), (3500, [0.1] * 12, None),
             (3600, [0.5, 0.5], 1), (3700, [], 2), (3800, [0.0] * 12, 3), (None, [0.1] * 12, 1), rows[100], rows[200], (300, [0.3] * 12, 0)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as leaf", "3 as vector")
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(df).collect()]
    assert len(got) == len(set(got)) and set(got) == slow(rows) and got


def test_the_tree_skips_siblings_but_no_match(spark):
    rows = vectors(4000, 8, 0.02)
    data = spark.createDataFrame(rows, SCHEMA).selectExpr("vec_id as id", "label", "embedding as vector")
    index = hard_negatives.build_index(data, 256, sample_rows=500, block_rows=100)
    stored = index.rows.collect()
    matrix = np.stack([np.frombuffer(r.vector) for r in stored])
    leaf = np.array([r.leaf for r in stored])
    scores = matrix[:50] @ matrix.T
    low, high = np.sort(scores, axis=1)[:, -60], np.sort(scores, axis=1)[:, -20]
    found = set(zip(*(x.tolist() for x in index.tree.within(matrix[:50], low, high))))
    needed = {(q, int(leaf[j])) for q in range(50) for j in np.flatnonzero((scores[q] >= low[q]) & (scores[q] <= high[q]))}
    assert needed <= found
    assert len(found) < 0.5 * 50 * index.tree.n_leaves


def test_tables_without_matches(spark):
    for rows in ([], [(1, [0.5], 1)], [(0, [0.5], 1)], [(0, [0.5], 1), (100, [0.5], 1)], [(0, None, None)]):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).count() == 0
