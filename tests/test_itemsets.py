from itertools import combinations

import pytest

from massmine.operators import itemsets as ops
from tests.compare import rows_of, same_rows

FIVE = [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["a", "d"], ["b"]]


@pytest.fixture(scope="module")
def five(spark):
    return spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(FIVE)],
                                 "tid long, items array<string>, n_items int")


def brute(baskets, minsup):
    n = len(baskets)
    items = sorted({i for b in baskets for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        for c in combinations(items, k):
            f = sum(1 for b in baskets if set(c) <= set(b))
            if f > 0 and f >= minsup * n - 1e-12:
                out[c] = f
    return out


def as_dict(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


def test_frequent_itemsets_five(spark, five):
    want = {("a",): 4, ("b",): 4, ("a", "b"): 3, ("c",): 2, ("a", "c"): 2, ("b", "c"): 2,
            ("a", "b", "c"): 2}
    assert as_dict(ops.frequent_itemsets(five, 0.4)) == want
    assert as_dict(ops.apriori(five, 0.4)) == want
    assert as_dict(ops.apriori(five, 0.4, max_len=2)) == {k: v for k, v in want.items() if len(k) <= 2}
    assert as_dict(ops.frequent_itemsets_partitioned(five, 0.4, 3)) == want
    pairs = {(r.item_a, r.item_b): r.freq for r in ops.frequent_pairs(five, 0.4, buckets=3).collect()}
    assert pairs == {k: v for k, v in want.items() if len(k) == 2}


def test_closed_maximal_closure_five(spark, five):
    fi = ops.frequent_itemsets(five, 0.4)
    assert set(as_dict(ops.closed_itemsets(fi))) == {("a",), ("b",), ("a", "b"), ("a", "b", "c")}
    assert set(as_dict(ops.maximal_itemsets(fi))) == {("a", "b", "c")}
    cl = ops.itemset_closure(five, spark.createDataFrame([(["c"],), (["z"],), (["b", "a", "a"],)],
                                                         "items array<string>"))
    got = {tuple(r["items"]): (r["freq"], r["closure"]) for r in cl.collect()}
    assert got == {("c",): (2, ["a", "b", "c"]), ("z",): (0, None), ("a", "b"): (3, ["a", "b"])}
    assert as_dict(ops.expand_closed(ops.closed_itemsets(fi), 5)) == as_dict(fi)


def test_rules_five(spark, five):
    fi = ops.frequent_itemsets(five, 0.4)
    rules = {(tuple(r.antecedent), tuple(r.consequent)) for r in ops.association_rules(fi, 5, 1.0).collect()}
    assert rules == {(("c",), ("a",)), (("c",), ("b",)), (("a", "c"), ("b",)), (("b", "c"), ("a",)),
                     (("c",), ("a", "b"))}


def test_top_k_five(spark, five):
    assert set(as_dict(ops.top_k_itemsets(five, 1))) == {("a",), ("b",)}
    assert len(as_dict(ops.top_k_itemsets(five, 4))) == 7
    assert set(as_dict(ops.top_k_closed_itemsets(five, 4))) == {("a",), ("b",), ("a", "b"), ("a", "b", "c")}


def test_threshold_is_exact(spark):
    rows = [(i, ["a"], 1) for i in range(7)] + [(100 + i, ["b"], 1) for i in range(93)]
    b = spark.createDataFrame(rows, "tid long, items array<string>, n_items int")
    assert as_dict(ops.frequent_itemsets(b, 0.07)) == {("a",): 7, ("b",): 93}
    assert as_dict(ops.apriori(b, 0.07)) == {("a",): 7, ("b",): 93}


def test_tea_coffee_contingency(spark):
    rows = ([["coffee", "tea"]] * 150 + [["tea"]] * 50 + [["coffee"]] * 650 + [[]] * 150)
    b = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(rows)],
                              "tid long, items array<string>, n_items int")
    rules = spark.createDataFrame([(["tea"], ["coffee"])], "antecedent array<string>, consequent array<string>")
    assert rows_of(ops.contingency_table(b, rules)) == [(("tea",), ("coffee",), 150, 50, 650, 150, 1000)]
    fi = ops.frequent_itemsets(b, 0.1)
    r = [x for x in ops.association_rules(fi, 1000, 0.5).collect() if x.antecedent == ["tea"]][0]
    assert (round(r.support, 6), round(r.confidence, 6), round(r.lift, 6)) == (0.15, 0.75, 0.9375)


def test_random_baskets_match_brute_force(spark):
    import random
    rnd = random.Random(5)
    baskets = [sorted(set(rnd.sample("abcdefg", rnd.randint(0, 5)))) for _ in range(60)]
    b = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(baskets)],
                              "tid long, items array<string>, n_items int")
    want = brute(baskets, 0.15)
    assert as_dict(ops.frequent_itemsets(b, 0.15)) == want
    assert as_dict(ops.apriori(b, 0.15)) == want
    assert as_dict(ops.frequent_itemsets_partitioned(b, 0.15, 4)) == want
    fi = ops.frequent_itemsets(b, 0.15)
    closed = {k for k, v in want.items()
              if not any(set(k) < set(k2) and v2 == v for k2, v2 in want.items())}
    assert set(as_dict(ops.closed_itemsets(fi))) == closed
    assert as_dict(ops.expand_closed(ops.closed_itemsets(fi), 60)) == want


def test_pairs_match_sql(spark, sf001):
    from massmine.plans import basket_jobs as jobs
    from tests.compare import duck
    same_rows(rows_of(jobs.frequent_pairs_job(spark, sf001)), duck(sf001, jobs.FREQUENT_PAIRS_SQL))
    same_rows(rows_of(jobs.build_baskets_job(spark, sf001)), duck(sf001, jobs.BASKETS_SQL))
