"""Jobs over folders of text files, and document search in the ``corpus_lines`` table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from massmine.functions.text import WORD_PATTERN
from massmine.operators import text as ops
from massmine.operators.docsearch import similar_documents
from massmine.session import read_table
from massmine.sources.readers import read_lines

log = logging.getLogger(__name__)


def text_folder_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts each word's occurrences, lines and files in a folder of text files; logs the number of lines."""
    lines = read_lines(spark, folder)
    log.info("%d documents read from %s", lines.count(), folder)
    return ops.word_document_counts(lines)


def similar_documents_job(spark: SparkSession, data_dir: str, query_ids: list[int] | None = None, k: int = 10) -> DataFrame:
    """The lines most similar to given ones; by default to the first line with a word of every file."""
    lines = read_table(spark, data_dir, "corpus_lines").select("line_id", "file_name", "text")
    if query_ids is None:
        asked = lines.where(F.col("text").rlike(WORD_PATTERN)).groupBy("file_name").agg(F.min("line_id").alias("line_id")).select("line_id")
    else:
        asked = spark.createDataFrame([(i,) for i in query_ids], "line_id long")
    return similar_documents(lines, asked, k)
