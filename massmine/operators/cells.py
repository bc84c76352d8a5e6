"""Cells of neighbouring points: boxes that a tree of median cuts makes of the space.

The cuts come from a bounded sample, so all points are read only to be labelled.
Operators use the boxes to rule out points that are too far apart to matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from massmine.operators.blocks import matrix

#: Points that decide where the space is cut.
SAMPLE_POINTS = 50_000


class Cuts(NamedTuple):
    """A full binary tree in level order: a point goes right where its coordinate ``dim`` is above ``at``."""

    dim: np.ndarray
    at: np.ndarray

    def cell(self, x: np.ndarray) -> np.ndarray:
        """The number of the cell that each row lies in."""
        node = np.zeros(len(x), np.int64)
        for _ in range(len(self.dim).bit_length()):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.dim[node]] > self.at[node])
        return node - len(self.dim)


def median_cuts(x: np.ndarray, n_cells: int) -> Cuts:
    """Cuts the widest side at the median until there are ``n_cells`` cells, rounded up to a power of two."""
    inner = (1 << max(n_cells - 1, 0).bit_length()) - 1
    dim, at = np.zeros(inner, np.int64), np.zeros(inner)
    rows = {0: np.arange(len(x))}
    for node in range(inner):
        own = rows.pop(node)
        if len(own):
            dim[node] = np.argmax(np.ptp(x[own], axis=0))
            side = x[own, dim[node]]
            at[node] = np.median(side)
            right = side > at[node]
            rows[2 * node + 1], rows[2 * node + 2] = own[~right], own[right]
        else:
            rows[2 * node + 1] = rows[2 * node + 2] = own
    return Cuts(dim, at)


def sampled(points: DataFrame, n: int, id_col: str, coords: str) -> np.ndarray:
    """About SAMPLE_POINTS of the ``n`` points, always the same ones."""
    every = max(n // SAMPLE_POINTS, 1)
    rows = points.where(F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(every)) == 0) if every > 1 else points
    return matrix(rows.select(coords).toPandas()[coords])


def with_cells(points: DataFrame, cuts: Cuts, coords: str) -> DataFrame:
    """Adds ``cell``, the number of the cell that each point lies in."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(cell=cuts.cell(matrix(pdf[coords])) if len(pdf) else np.zeros(0, np.int64))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema)
    return points.mapInPandas(run, f"{schema}, cell long")
