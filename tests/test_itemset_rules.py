"""Rules and expansion on long itemsets and huge counts; loads that arrive after the first."""

from itertools import combinations

from massmine.operators.itemsets import association_rules, expand_closed
from massmine.plans.incremental import merge_word_counts
from massmine.session import scratch_path


def test_rules_of_a_long_itemset_and_huge_counts(spark):
    items = [f"i{n:02d}" for n in range(22)]
    n = 10**10
    # only the pair's own items are frequent enough to matter; the long set is rare
    rows = [([x], 1, n) for x in items] + [(items, 22, 1), (items[:2], 2, n - 1)]
    got = association_rules(spark.createDataFrame(rows, "items array<string>, size int, freq long"), n, 0.9).collect()
    assert {(tuple(r.antecedent), tuple(r.consequent)) for r in got} == {(("i00",), ("i01",)), (("i01",), ("i00",))}
    assert all(abs(r.lift - (1 - 1e-10)) < 1e-9 for r in got)


def test_closed_itemsets_expand_level_by_level(spark):
    closed = [(["a", "b", "c"], 2), (["a", "b"], 5), (["c"], 7)]
    got = {tuple(r["items"]): r.freq for r in expand_closed(spark.createDataFrame(closed, "items array<string>, freq long"), 10).collect()}
    want = {s: max(f for i, f in closed if set(s) <= set(i)) for k in (1, 2, 3) for s in combinations("abc", k)}
    assert got == want


def test_word_counts_take_in_later_loads(spark):
    import datetime as dt

    day = lambda d: dt.datetime(2026, 1, d)
    rows = [(i, f"w{i % 3} all", day(1 + i)) for i in range(12)]
    root = scratch_path(spark, "later-loads")
    lines = lambda r: spark.createDataFrame(r, "line_id long, text string, loaded_at timestamp")
    merge_word_counts(spark, lines(rows[:7]), root, [day(3)])
    late = [(50, "late all", day(1))]
    for _ in range(2):  # the second run finds nothing new
        got = merge_word_counts(spark, lines(rows + late), root, [day(3), day(9)])
        assert {r.word: r.n for r in got.collect()} == {"w0": 4, "w1": 4, "w2": 4, "all": 13, "late": 1}
