import itertools
import os
from collections import Counter

from massmine.operators import itemsets
from massmine.plans import basket_jobs, point_jobs
from tests.compare import rows_of


def test_rare_buckets_are_dropped_before_pairs_are_counted(spark):
    baskets = [["a", "b", f"x{i}", f"y{i}"] for i in range(40)]
    pairs = [p for items in baskets for p in itertools.combinations(items, 2)]
    df = spark.createDataFrame(pairs, "a string, b string")
    kept = rows_of(itemsets.pairs_of_frequent_buckets(df, 30, 1_000_003))
    assert kept == [("a", "b")] * 40
    assert len(rows_of(itemsets.pairs_of_frequent_buckets(df, 30, 1))) == len(pairs)


def test_frequent_pairs_do_not_depend_on_the_buckets(spark):
    rows = [(i, sorted({"a", "b" if i % 2 else "c", "d" if i % 3 else "e"})) for i in range(60)]
    counts = Counter(p for _, items in rows for p in itertools.combinations(items, 2))
    b = spark.createDataFrame(rows, "tid long, items array<string>")
    for buckets in (1, 7, 1_000_003):
        got = rows_of(itemsets.frequent_pairs(b, 0.3, buckets))
        assert sorted(got) == sorted((*p, n, n / 60) for p, n in counts.items() if n >= 18)


def test_top_itemsets_with_few_items_and_a_large_basket(spark):
    """One basket of many rare items: all its subsets have count 1 and must not be mined for a small k."""
    rows = [(i, ["a", "b"]) for i in range(16)] + [(99, [f"r{i:02d}" for i in range(25)])]
    b = spark.createDataFrame(rows, "tid long, items array<string>")
    got = rows_of(itemsets.top_k_itemsets(b, 3))
    assert sorted(r[0] for r in got) == [("a",), ("a", "b"), ("b",)]
    few = spark.createDataFrame(rows[:16], "tid long, items array<string>")
    assert sorted(r[0] for r in rows_of(itemsets.top_k_itemsets(few, 3))) == [("a",), ("a", "b"), ("b",)]


def test_contingency_of_given_rules(spark, tmp_path):
    baskets = [["tea", "coffee"]] * 3 + [["tea"]] + [["coffee"]] * 13 + [[None]] * 3
    lines = [(t, item) for t, items in enumerate(baskets) for item in items]
    spark.createDataFrame(lines, "tid long, item string").write.parquet(f"{tmp_path}/basket_lines.parquet")
    got = basket_jobs.contingency_table_job(spark, str(tmp_path), rules=[(["tea"], ["coffee"]), (["tea"], ["coffee"])])
    assert rows_of(got) == [(("tea",), ("coffee",), 3, 1, 13, 3, 20)]


def test_runs_with_other_parameters_are_kept(spark, odd_dir, tmp_path):
    for max_iter in (1, 2):
        point_jobs.kmeans_fit_assign_job(spark, odd_dir, "plane", 3, max_iter=max_iter, out_root=str(tmp_path)).count()
    assert sorted(os.listdir(f"{tmp_path}/dataset=plane/k=3/seed=42")) == ["max_iter=1", "max_iter=2"]


def test_diverse_points_need_a_digit_before_the_point(spark, tmp_path):
    lines = spark.createDataFrame([(1, "plane", ".5 1"), (2, "plane", "0.5 1"), (3, "plane", "3 -4e0")], "line_id long, dataset string, line string")
    row = point_jobs.diversity_max(spark, lines, "plane", 2, 1, str(tmp_path)).first()
    assert (row.n_valid, row.n_invalid, row.n_chosen) == (2, 1, 2)
    assert spark.read.parquet(f"{tmp_path}/quarantine").first().line_id == 1
