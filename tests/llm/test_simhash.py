"""SimHash groups against brute force. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from massmine.llm import simhash

ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (4, "One"), (None, "one"), (5, "two words"), (6, "é\xa0A 日本 \U0001f600 " * 400), (7, "x" * 50000)]


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """The smallest member that links lead to, for each value."""
    values = sorted(set(prints))
    array, seen, group = np.array(values, np.uint64), set(), {}
    for v in values:
        if v in seen:
            continue
        todo, members = [v], {v}
        while todo:
            near = array[np.bitwise_count(array ^ np.uint64(todo.pop())) <= 3].tolist()
            todo += set(near) - members
            members |= set(near)
        seen |= members
        group |= dict.fromkeys(members, frozenset(members))
    return group


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = list(ODD)
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([2, 5, 40, 300, 1200]))
        for _ in range(5):
            rows.append((len(rows) + 100, " ".join(words)))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
    prints = [slow_fingerprint(t) for _, t in rows]
    group = slow_groups(prints)
    first = {}
    for (i, _), p in zip(rows, prints):
        if i is not None:
            first[group[p]] = min(i, first.get(group[p], i))
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as cell", "2 as fingerprint", "3 as label")
    got = simhash.simhash_groups(table).collect()
    key = lambda r: (r[0] is not None, r)
    assert sorted(map(tuple, got), key=key) == sorted(((i, f"{p:016x}", first.get(group[p])) for (i, _), p in zip(rows, prints)), key=key)


@pytest.mark.parametrize("homes", [8192, 7])
def test_links_connect_crowded_and_sparse_regions(spark, homes):
    """One dense cloud, chains of three-bit steps and lone values, with anchors whole and cut into blocks."""
    rng = random.Random(5)
    flip = lambda v, n: v ^ sum(1 << b for b in rng.sample(range(64), n))
    centre = rng.getrandbits(64)
    prints = {flip(centre, rng.randrange(0, 4)) for _ in range(1500)} | {rng.getrandbits(64) for _ in range(500)}
    for _ in range(100):
        at = rng.getrandbits(64)
        for _ in range(6):
            at = flip(at, rng.choice([3, 3, 4]))
            prints.add(at)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    df = spark.createDataFrame([(signed(v),) for v in prints], "fingerprint long").repartition(5)
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(df, homes_per_block=homes).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {v: v for v in prints}

    def find(v):
        while root[v] != v:
            root[v] = v = root[root[v]]
        return v
    for a, b in links:
        root[find(a)] = find(b)
    expected = slow_groups(prints)
    assert len({find(v) for v in prints}) == len(set(expected.values()))
    assert all(find(v) == find(min(expected[v])) for v in prints)


def test_anchors_cover_every_value_within_one_bit():
    values = np.random.default_rng(1).integers(0, 1 << 31, 2000, dtype=np.uint64)
    home, (at, other) = simhash.anchors(values)
    assert (np.bitwise_count(values ^ home) <= 1).all() and (np.bitwise_count(values[at.astype(int)] ^ other) == 2).all()
    for bit in range(31):
        moved = values ^ np.uint64(1 << bit)
        near = {(int(i), int(a)) for i, a in zip(at, other)} | set(enumerate(home.tolist()))
        assert all((i, a) in near for i, a in enumerate(simhash.anchors(moved)[0].tolist()))


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_cells_longer_than_what_is_held_at_once(monkeypatch):
    """A cell that arrives in many pieces links every visitor to those at home."""
    monkeypatch.setattr(simhash, "ROWS_AT_ONCE", 64)
    rng = np.random.default_rng(3)
    cell, away = np.repeat([3, 5, 9], [40, 900, 5]), np.concatenate([np.arange(n) >= 20 for n in (40, 900, 5)])
    values = rng.integers(0, 1 << 63, 945, dtype=np.uint64)
    values[40:940] = values[40] ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    batches = [pa.RecordBatch.from_arrays([pa.array(x[i:i + 10]) for x in (cell, cell * 0, values.view(np.int64), away)], list("cbva"))
               for i in range(0, 945, 10)]
    links = {(a, b) for out in simhash._links(3)(batches) for a, b in zip(*(np.asarray(c).view(np.uint64).tolist() for c in out.columns))}
    group = {v: {v} for v in set(values[40:940].tolist())}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            group |= dict.fromkeys(group[b], group[a])
    assert group[int(values[40])] == set(values[40:940].tolist())
    assert len(links) < 4000
