"""Distance expressions over ``array<double>`` columns.

Sums run left to right from 0.0 over the coordinates, so a squared distance
is the same double in every engine and kernel that adds in that order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def l2_dist(a: Column, b: Column) -> Column:
    return F.sqrt(sq_dist(a, b))


def minkowski(a: Column, b: Column, r: float = 2.0) -> Column:
    """Minkowski distance of order r (1, 2, any r >= 1, or infinity)."""
    if r == 2:
        return l2_dist(a, b)
    diffs = F.zip_with(a, b, lambda x, y: F.abs(x - y))
    if math.isinf(r):
        return F.coalesce(F.array_max(diffs), F.lit(0.0))
    if r == 1:
        return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    total = F.aggregate(diffs, F.lit(0.0).cast("double"),
                        lambda acc, x: acc + F.pow(x, F.lit(float(r))))
    return F.pow(total, F.lit(1.0 / float(r)))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def sq_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)


def angle(a: Column, b: Column) -> Column:
    """Angle in [0, pi] between two non-zero vectors.

    Both are scaled to length 1; the angle is then 2 atan2(|u - v|, |u + v|),
    which is exact near 0, so vectors on one ray have angle 0.
    """
    def scaled(x: Column) -> Column:
        length = F.sqrt(sq_norm(x))
        return F.transform(x, lambda e: e / length)

    u, v = scaled(a), scaled(b)
    apart, along = sq_norm(F.zip_with(u, v, lambda x, y: x - y)), sq_norm(F.zip_with(u, v, lambda x, y: x + y))
    # below this, a difference is only what scaling rounds off
    return 2 * F.atan2(F.sqrt(F.when(apart < 1e-30, 0.0).otherwise(apart)), F.sqrt(along))


def nearest(v: Column, centers: Column) -> Column:
    """Nearest of ``centers`` (array<struct<idx, coords>>) to ``v``.

    Returns struct<d2 double, idx>; ties go to the lowest idx because structs
    compare field by field.
    """
    return F.array_min(F.transform(
        centers,
        lambda c: F.struct(sq_dist(v, c["coords"]).alias("d2"), c["idx"].alias("idx")),
    ))


def min_sq_dist(v: Column, coords_list: Column) -> Column:
    """Smallest squared distance from ``v`` to an array of coordinate arrays."""
    return F.array_min(F.transform(coords_list, lambda c: sq_dist(v, c)))


def centers_literal(rows: list[tuple[int, list[float]]]) -> Column:
    """A literal array<struct<idx, coords>> built from a small list of centres."""
    return F.array(*[
        F.struct(F.lit(int(i)).cast("long").alias("idx"),
                 F.array(*[F.lit(float(x)) for x in c]).cast("array<double>").alias("coords"))
        for i, c in rows
    ])


def coords_literal(rows: list[list[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]).cast("array<double>")
                     for c in rows])
