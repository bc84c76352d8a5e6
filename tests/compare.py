"""Order-insensitive comparison of Spark results with DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["corpus_lines", "number_lines", "vector_lines", "points", "centers",
          "assignments", "basket_lines", "run_log", "observations"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _key(v):
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else float(f"{v:.6g}"))
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return ("l", tuple(_key(x) for x in v))
    if v is None:
        return ("n", "")
    return ("v", repr(v))


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def rows_of(df) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in df.collect()]


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> None:
    a = sorted((tuple(_plain(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_plain(v) for v in r) for r in right), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"{x} != {y}"
