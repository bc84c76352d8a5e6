"""Idempotent table writes for batch jobs that may be stopped and rerun.

Tables live in folders under a shared root.  A job writes each new version
of its state into a fresh folder and then appends one row to a commit log;
a version without a commit-log row is ignored, so a stop at any point leaves
the last committed state intact and a rerun resumes from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch", T.StringType()),
])


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a table folder with the rows of ``df`` (a rerun replaces it)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_rows(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Append rows to a log folder without rewriting earlier files."""
    df.write.mode("append").format(fmt).save(path)


class CommittedState:
    """Versioned state folders with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _log_path(self) -> str:
        return os.path.join(self.root, _COMMITS)

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._log_path())
        except AnalysisException:
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)

    def last(self) -> tuple[int, list[str]]:
        """(last committed version or -1, committed batch names)."""
        rows = self.commits().collect()
        if not rows:
            return -1, []
        return max(r.version for r in rows), [r.batch for r in rows]

    def path(self, version: int, name: str) -> str:
        return os.path.join(self.root, f"v{version:06d}", name)

    def read(self, version: int, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(version, name))

    def write(self, version: int, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(version, name))

    def commit(self, version: int, batch: str) -> None:
        row = self.spark.createDataFrame([(int(version), str(batch))], _COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._log_path())


def merge_by_key(spark: SparkSession, target: str, updates: DataFrame, key: list[str],
                 prefer: str = "existing") -> DataFrame:
    """Upsert ``updates`` into the table at ``target`` by ``key``; returns the merged rows.

    With ``prefer='existing'`` a key already stored keeps its row (loading the
    same rows again changes nothing); with ``'new'`` the update wins.  The
    merged table is written as a new version through :class:`CommittedState`.
    """
    state = CommittedState(spark, target)
    version, _ = state.last()
    if version >= 0:
        current = state.read(version, "table")
        if prefer == "existing":
            merged = current.unionByName(updates.join(current.select(*key), key, "left_anti"))
        else:
            merged = updates.unionByName(current.join(updates.select(*key), key, "left_anti"))
    else:
        merged = updates
    state.write(version + 1, "table", merged)
    state.commit(version + 1, "merge")
    return state.read(version + 1, "table")
