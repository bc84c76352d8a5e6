"""Text jobs over the ``corpus_lines`` and ``number_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from massmine.operators import text as ops
from massmine.plans.incremental import even_cutoffs, merge_word_counts
from massmine.session import read_table, scratch_path
from massmine.sources.parse import number_square_sum


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def line_letter_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, and lines containing 'a' and 'b'."""
    return ops.line_letter_counts(corpus(spark, data_dir).select("text"))


def number_square_sum_job(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Sum of squares of the well-formed numbers in the number lines."""
    return number_square_sum(read_table(spark, data_dir, "number_lines").select("line"),
                             strict=strict)


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_count(corpus(spark, data_dir).select("text"))


def doc_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.doc_term_counts(corpus(spark, data_dir).select("line_id", "text"))


def word_count_salted_job(spark: SparkSession, data_dir: str,
                          buckets: int | None = None) -> DataFrame:
    return ops.word_count_salted(corpus(spark, data_dir).select("line_id", "text"), buckets)


def word_count_space_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_count_space(corpus(spark, data_dir).select("text"))


def word_count_report_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Document count and the k most frequent space-cut words."""
    return ops.word_count_report(corpus(spark, data_dir).select("text"), k)


def word_count_merge_job(spark: SparkSession, data_dir: str, n_batches: int = 6,
                         state_root: str | None = None) -> DataFrame:
    """Word counts kept current by merging loaded_at batches into a stored table."""
    lines = corpus(spark, data_dir).select("line_id", "text", "loaded_at")
    root = state_root or scratch_path(spark, "word_count_merge")
    return merge_word_counts(spark, lines, root, even_cutoffs(lines, n_batches))


# DuckDB statements of the same results, used as test oracles.
_WORD = r"[^\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_EDGE = (r"^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
         r"|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$")

LINE_LETTER_COUNTS_SQL = """
SELECT count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE contains(text, 'a'))::BIGINT AS n_a,
       count(*) FILTER (WHERE contains(text, 'b'))::BIGINT AS n_b
FROM corpus_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '{_WORD}')) AS word FROM corpus_lines)
GROUP BY word
"""

DOC_TERM_COUNTS_SQL = f"""
SELECT line_id, word, count(*)::BIGINT AS n
FROM (SELECT line_id, unnest(regexp_extract_all(text, '{_WORD}')) AS word FROM corpus_lines)
GROUP BY line_id, word
"""

WORD_COUNT_SPACE_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(regexp_replace(text, '{_EDGE}', '', 'g'), ' ')) AS word
      FROM corpus_lines WHERE text IS NOT NULL)
GROUP BY word
"""

WORD_COUNT_REPORT_SQL = WORD_COUNT_SPACE_SQL.replace("SELECT word, count(*)::BIGINT AS n", """
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INTEGER AS rank, word, count(*)::BIGINT AS n,
       (SELECT count(*) FROM corpus_lines)::BIGINT AS n_docs""", 1) + " ORDER BY n DESC, word LIMIT 10"

WORD_COUNT_MERGE_SQL = f"""
SELECT word, sum(n)::BIGINT AS n, count(*)::BIGINT AS n_lines
FROM ({DOC_TERM_COUNTS_SQL}) GROUP BY word
"""

NUMBER_SQUARE_SUM_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(line, '[, ]')) AS t FROM number_lines WHERE line IS NOT NULL)
SELECT count(*) FILTER (WHERE regexp_full_match(t, '[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?'))::BIGINT AS n_values,
       sum(CASE WHEN regexp_full_match(t, '[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                THEN t::DOUBLE * t::DOUBLE END) AS sum_squares,
       count(*) FILTER (WHERE t <> '' AND NOT regexp_full_match(t, '[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?'))::BIGINT
           AS n_skipped
FROM t
"""


def corpus_near_duplicates_job(spark: SparkSession, data_dir: str, t: float = 0.2) -> DataFrame:
    """Pairs of lines whose distinct-word sets are within Jaccard distance t."""
    from pyspark.sql import functions as F

    from massmine.functions.text import words
    from massmine.operators.simjoin import jaccard_join
    sets = corpus(spark, data_dir).select("line_id", F.array_distinct(words(F.col("text"))).alias("items"))
    pairs = jaccard_join(sets, t, "line_id")
    return pairs.select(F.col("id_a").alias("line_id_a"), F.col("id_b").alias("line_id_b"), "distance")


CORPUS_NEAR_DUPLICATES_SQL = f"""
WITH s AS (SELECT line_id, list_distinct(regexp_extract_all(text, '{_WORD}')) AS s FROM corpus_lines),
q AS (SELECT * FROM s WHERE len(s) > 0),
p AS (SELECT a.line_id AS line_id_a, b.line_id AS line_id_b, len(list_intersect(a.s, b.s)) AS i,
             len(a.s) + len(b.s) AS t
      FROM q a JOIN q b ON a.line_id < b.line_id)
SELECT line_id_a, line_id_b, 1.0 - i / (t - i) AS distance FROM p WHERE 5 * (t - 2 * i) <= t - i
"""
