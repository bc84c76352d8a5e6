"""A training corpus in stages: each reads what the one before it wrote.

``run`` applies the stages to the documents of a data folder.  Every stage but
the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from massmine.llm import decontaminate, encode, line_dedup, near_duplicates, toxicity
from massmine.llm.jobs import sentencepiece_model
from massmine.session import cut_lineage, read_table, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that score 0.5 or more; the model learns from the labelled ones among them."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages that an earlier document has; a document may be left empty."""
    cut = line_dedup.remove_repeated_runs(docs)
    return _count_chars(cut.select(*(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, the first by ``doc_id``, also where rows share an id or have none."""
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    # written out, as the numbers have to be the same each time they are read
    rows = cut_lineage(ordered.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return rows.join(groups.where("kept").select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of the benchmark out of the texts."""
    return _count_chars(decontaminate.remove_overlaps(docs, read_table(spark, sf_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, which decode to it again: (doc_id, ids, n_tokens, round_trip)."""
    return encode.encode(docs, sentencepiece_model())


def _count_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over ``<sf_dir>/documents.parquet``; each result is written to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
