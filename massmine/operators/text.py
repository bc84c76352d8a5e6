"""Word counts, per-document term counts and top-k words.

All tokenising is done with built-in regex functions, so the plans stay in
whole-stage code generation: scan -> generate -> partial hash aggregate ->
exchange -> final aggregate.  The partial aggregate combines a hot word
inside each map task, so a word that makes up a large share of the corpus
never sends more than one row per task through the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from massmine.functions.random import bucket
from massmine.functions.text import space_pieces, words


def line_letter_counts(lines: DataFrame, text: str = "text",
                       letters: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Count rows and the rows whose text contains each letter (case-sensitive)."""
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    aggs += [F.count_if(F.col(text).contains(x)).cast("long").alias(f"n_{x}") for x in letters]
    return lines.agg(*aggs)


def word_count(lines: DataFrame, text: str = "text") -> DataFrame:
    """Corpus count of whitespace-separated words: (word, n)."""
    return (lines.select(F.explode(words(F.col(text))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def doc_term_counts(lines: DataFrame, doc_id: str = "line_id", text: str = "text") -> DataFrame:
    """Count of each word within each document: (doc_id, word, n)."""
    return (lines.select(F.col(doc_id), F.explode(words(F.col(text))).alias("word"))
            .groupBy(doc_id, "word").agg(F.count(F.lit(1)).alias("n")))


def word_document_counts(lines: DataFrame, text: str = "text", file: str = "file") -> DataFrame:
    """Occurrences of each word, and the lines and files that contain it: (word, n, n_docs, n_files).

    A line's words are sorted where the line is read, so the first of each run
    of equal words marks the line, and no line id has to be shuffled.
    """
    ordered = F.sort_array(words(F.col(text)))
    marked = F.transform(F.col("_words"), lambda w, i: F.struct(
        w.alias("word"), ((i == 0) | (F.get("_words", i - 1) != w)).cast("long").alias("first")))
    per_file = (lines.select(file, ordered.alias("_words")).select(file, F.explode(marked).alias("w"))
                .groupBy("w.word", file).agg(F.count("*").alias("n"), F.sum("w.first").alias("n_docs")))
    return per_file.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.count("*").alias("n_files"))


def default_buckets(n_rows: int) -> int:
    return max(1, int(round(math.sqrt(max(n_rows, 1)))))


def word_count_salted(lines: DataFrame, buckets: int | None = None,
                      doc_id: str = "line_id", text: str = "text") -> DataFrame:
    """Word count in two explicit stages: per (salt, word), then per word.

    The salt hashes the document id and the word's position, so even a word
    repeated through one very long line is spread over ``buckets`` groups in
    the first stage.  The bucket count never changes the result.
    """
    if buckets is None:
        buckets = default_buckets(lines.count())
    if buckets < 1:
        raise ValueError("buckets must be >= 1")
    tokens = lines.select(F.col(doc_id), F.posexplode(words(F.col(text))).alias("pos", "word"))
    salted = tokens.withColumn("salt", bucket(F.struct(F.col(doc_id), F.col("pos")), buckets))
    partial = salted.groupBy("salt", "word").agg(F.count(F.lit(1)).alias("n"))
    return partial.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def word_count_space(lines: DataFrame, text: str = "text") -> DataFrame:
    """Counts after trimming each text and cutting it at single spaces."""
    return (lines.select(F.explode(space_pieces(F.col(text))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def top_k_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words, ties by word ascending, with rank 1..k.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own k
    best rows, so no full sort of the counts happens.  The rank is added over
    the k surviving rows only.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "n")


def word_count_report(lines: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """Document count, full space-cut word counts, and the top-k words."""
    n_docs = lines.count()
    counts = word_count_space(lines, text)
    return top_k_words(counts, k).withColumn("n_docs", F.lit(n_docs).cast("long"))
