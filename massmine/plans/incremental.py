"""Incremental word counts: merge batches of newly loaded lines into a stored table.

Each batch takes the lines loaded up to a cut-off that are not yet recorded
as processed (late lines are picked up by whichever batch first sees them),
counts them, and merges the counts into the stored table.  The new counts
and the batch's line ids are written as a new version, and only then is the
version committed.  A restart, or a later load, reads the last committed version
and counts the lines it has not seen, so no line is missed or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from massmine.functions.text import words
from massmine.sources.store import CommittedState

_COUNT_SCHEMA = "word string, n long, n_lines long"


def _batch_counts(lines: DataFrame) -> DataFrame:
    per_line = (lines.select("line_id", F.explode(words(F.col("text"))).alias("word"))
                .groupBy("line_id", "word").agg(F.count(F.lit(1)).alias("n")))
    return per_line.groupBy("word").agg(F.sum("n").cast("long").alias("n"),
                                        F.count(F.lit(1)).cast("long").alias("n_lines"))


def merge_word_counts(spark: SparkSession, lines: DataFrame, state_root: str,
                      cutoffs: list[dt.datetime], stop_after: int | None = None) -> DataFrame:
    """Run (or resume) the batched merge; returns the committed word-count table.

    ``cutoffs`` are ascending ``loaded_at`` limits, one batch each; the last
    batch always takes every remaining line.  ``stop_after`` ends the run
    after that many new batches, as a stop would.
    """
    state = CommittedState(spark, state_root)
    version, _ = state.last()
    names = [c.isoformat() for c in cutoffs] + ["rest"]
    limits = list(cutoffs) + [None]
    ran = 0
    for name, limit in zip(names, limits):
        if stop_after is not None and ran >= stop_after:
            break
        batch = lines.select("line_id", "text", "loaded_at")
        if limit is not None:
            batch = batch.where(F.col("loaded_at") <= F.lit(limit))
        if version >= 0:
            seen = spark.read.parquet(*[state.path(v, "lines") for v in range(version + 1)])
            batch = batch.join(seen, "line_id", "left_anti")
        if batch.isEmpty():
            continue
        batch = batch.dropDuplicates(["line_id"])
        new_ids = batch.select("line_id")
        new_counts = _batch_counts(batch)
        if version >= 0:
            old = state.read(version, "counts")
            merged = (old.join(new_counts.withColumnsRenamed({"n": "n2", "n_lines": "l2"}),
                               "word", "full_outer")
                      .select("word",
                              (F.coalesce("n", F.lit(0)) + F.coalesce("n2", F.lit(0))).alias("n"),
                              (F.coalesce("n_lines", F.lit(0)) + F.coalesce("l2", F.lit(0))).alias("n_lines")))
        else:
            merged = new_counts
        state.write(version + 1, "lines", new_ids)
        state.write(version + 1, "counts", merged)
        state.commit(version + 1, name)
        version += 1
        ran += 1
    if version < 0:
        return spark.createDataFrame([], _COUNT_SCHEMA)
    return state.read(version, "counts")


def even_cutoffs(lines: DataFrame, n_batches: int, column: str = "loaded_at") -> list[dt.datetime]:
    """``n_batches - 1`` cut-offs spreading the column's range evenly."""
    lo, hi = lines.agg(F.min(column), F.max(column)).first()
    if lo is None or n_batches <= 1:
        return []
    step = (hi - lo) / n_batches
    return [lo + step * i for i in range(1, n_batches)]
