"""The Merkle manifest against a plain recursive one. All texts are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from massmine.llm import jobs, manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def received(row):
    """Some texts arrive in lower case."""
    return row[1].lower() if row[1] and (row[0] or 0) % 3 == 0 else row[1]


def grow(nodes):
    """The root and, for each node, its siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 16 * 16:i // 16 * 16 + 16]
            path.append((run[:i % 16], run[i % 16 + 1:]))
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf_of(*r))):
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: grow([leaf_of(*r) for r in groups[name]]) for name in names}
    root, tops = grow([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        subroot, paths = trees[name]
        for row, path in zip(groups[name], paths):
            path = path + top
            node = leaf_of(row[0], received(row), *row[2:])
            for left, right in path:
                node = sha("".join([*left, node, *right]))
            proof = sha("".join(d for left, right in path for d in left + right))
            out.append((row[0], leaf_of(*row), subroot, root, proof, node, node == root))
    return out


def proofs(spark, rows):
    table = spark.createDataFrame([(*r, received(r)) for r in rows], COLUMNS + ", received string")
    return [tuple(r) for r in jobs.manifest_proofs(table.repartition(3)).collect()]


def test_proofs_match_a_recursive_tree(spark):
    rng = random.Random(4)
    sizes = {"web": 700, "É": 257, "books": 256, "a": 17, "b": 16, "z": 1, "": 2, None: 3}
    sizes |= {f"s{i}": 1 for i in range(12)}
    rows = [(i, rng.choice(["Some Text é", "plain", "", None, "ÀB"]), rng.choice(["en", None]), source, rng.choice([3, None]))
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [rows[5], rows[5], (None, "No Id", "en", "web", 5)]
    rng.shuffle(rows)
    key = lambda r: (r[0] is not None, r)
    got = proofs(spark, rows)
    assert sorted(got, key=key) == sorted(expected(rows), key=key)
    assert {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("n", [0, 1])
def test_tiny_tables(spark, n):
    rows = [(2, "One Row", "en", "web", 7)][:n]
    assert proofs(spark, rows) == expected(rows) if n else proofs(spark, rows) == []


def test_columns_with_the_names_of_the_tree_are_left_alone(spark):
    rows = spark.range(40).selectExpr("id", "'x' as tree", "id as pos", "3 as n", "'y' as digest", "4 as path", "id % 2 as part")
    out = manifest.merkle_paths(rows, manifest.row_digest(F.col("id")), "part", "id", [F.col("id"), F.col("pos")]).collect()
    assert sorted(r.id for r in out) == [r.pos for r in sorted(out, key=lambda r: r.id)] == list(range(40))
    assert len({r.subroot for r in out}) == 2 and len({r.root for r in out}) == 1
