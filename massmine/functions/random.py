"""Deterministic per-row randomness.

``rand(seed)`` depends on how rows fall into partitions, so a retried or
re-planned job could draw differently.  These draws hash the seed, a round
number and the row key instead, so every run and every partitioning agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK52 = (1 << 52) - 1
_TWO52 = float(1 << 52)


def uniform(seed: int | Column, round_no: int | Column, key: Column) -> Column:
    """A uniform draw in (0, 1) from a hash of (seed, round, key)."""
    rnd = round_no if isinstance(round_no, Column) else F.lit(int(round_no))
    sd = seed if isinstance(seed, Column) else F.lit(int(seed))
    h = F.xxhash64(sd, rnd, key)
    return (h.bitwiseAND(F.lit(_MASK52)).cast("double") + F.lit(0.5)) / F.lit(_TWO52)


def bucket(key: Column, n: int | Column, salt: int = 0) -> Column:
    """A block number in [0, n) from a hash of the key."""
    nn = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(F.xxhash64(F.lit(int(salt)), key), nn).cast("int")
