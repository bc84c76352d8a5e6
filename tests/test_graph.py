"""Connected components on graphs of one part and of many."""

from pathlib import Path

import pytest

from massmine.operators.graph import connected_components
from massmine.session import cut_lineage, work_dir


def _written(spark) -> int:
    return len(list(Path(work_dir(spark).removeprefix("file:")).rglob("rdd-*")))


def test_a_small_graph_is_settled_without_rounds(spark):
    edges = cut_lineage(spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long").repartition(7))
    before = _written(spark)
    labels = connected_components(spark.range(202), edges).collect()
    assert {(r["id"], r["label"]) for r in labels} == {(i, 0) for i in range(201)} | {(201, 201)}
    assert _written(spark) - before <= 2


@pytest.mark.parametrize("part_edges", [1, 9, 1000])
def test_the_size_of_parts_changes_no_label(spark, part_edges):
    pairs = [(i, i * 7 % 40) for i in range(40)] + [(100, 101), (103, 102), (102, 101), (50, 50), (None, 3)]
    labels = connected_components(spark.range(110), spark.createDataFrame(pairs, "a long, b long").repartition(5), part_edges)
    found = {r["id"]: r["label"] for r in labels.collect()}
    assert [found[i] for i in (100, 101, 102, 103, 50, 3)] == [100, 100, 100, 100, 50, 3]
