"""Documents most similar to given ones, by the angle between word-count vectors.

An inverted index joins queries with documents on shared words.  Common words
would pair every query with most of the corpus, so each query first looks at
documents that share its rarest words.  The angle of the k-th best of these is a
bound: a document that shares only words which together make up too little of
the query's length can't beat it, so those words are left out of the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from massmine.operators.text import doc_term_counts
from massmine.session import cut_lineage

SEED_DOCS = 50


def _whole(x: Column) -> Column:
    return x.cast("decimal(19,0)")


def _products(pairs: DataFrame, terms: DataFrame, queries: DataFrame) -> DataFrame:
    """The inner product of each (query_id, doc) pair: (query_id, doc, dot)."""
    # the pair's document has its words once; only those of the query match
    return (pairs.join(terms, "doc").join(queries.select("query_id", "word", F.col("n").alias("q")), ["query_id", "word"])
            .groupBy("query_id", "doc").agg(F.sum(F.col("n") * F.col("q")).alias("dot")))


def _closeness(dots: DataFrame, lengths: DataFrame, query_lengths: DataFrame) -> DataFrame:
    """Adds ``near``, dot^2 / |doc|^2, which orders a query's documents as their angles do.

    Both are whole numbers, so documents at equal angles get the same quotient.
    """
    both = dots.join(lengths, "doc").join(F.broadcast(query_lengths), "query_id")
    return both.withColumn("near", F.col("dot").cast("double") * F.col("dot") / F.col("square"))


def similar_documents(lines: DataFrame, query_ids: DataFrame, k: int = 10, doc_id: str = "line_id", text: str = "text") -> DataFrame:
    """The ``k`` documents at the smallest angle to each query: (query_id, rank, doc_id, angle).

    ``query_ids`` has one column with ids of ``lines``.  Only documents that share
    a word with the query are ranked; ties go to the lowest id.  The angle is in
    radians, and exactly 0 for equal or proportional counts.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    terms = cut_lineage(doc_term_counts(lines, doc_id, text).select(F.col(doc_id).alias("doc"), "word", "n"))
    lengths = cut_lineage(terms.groupBy("doc").agg(F.sum(F.col("n") * F.col("n")).alias("square")))
    asked = query_ids.toDF("query_id").distinct()
    own = terms.join(asked.withColumnRenamed("query_id", "doc"), "doc", "left_semi").withColumnRenamed("doc", "query_id")
    spread = terms.groupBy("word").agg(F.count("*").alias("n_docs"))
    rarest = Window.partitionBy("query_id").orderBy("n_docs", "word")
    before, after = rarest.rowsBetween(Window.unboundedPreceding, -1), rarest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # the query itself is always among the documents of its words
    queries = cut_lineage(own.join(spread, "word").select(
        "query_id", "word", "n", F.coalesce(F.sum("n_docs").over(before), F.lit(0)).alias("docs_before"),
        F.sum(F.col("n") * F.col("n")).over(after).alias("square_from")))
    query_lengths = lengths.join(asked, lengths["doc"] == asked["query_id"]).select("query_id", F.col("square").alias("query_square"))

    def ranked(words: DataFrame) -> DataFrame:
        pairs = (words.select("query_id", "word").join(terms.select("doc", "word"), "word")
                 .where(F.col("doc") != F.col("query_id")).select("query_id", "doc").distinct())
        close = _closeness(_products(pairs, terms, queries), lengths, query_lengths)
        order = Window.partitionBy("query_id").orderBy(F.desc("near"), "doc")
        return close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = ranked(queries.where(F.col("docs_before") < SEED_DOCS + k))
    bound = first.where(F.col("rank") == k).select("query_id", F.col("near").alias("bound"))
    # the words from here on reach at most this squared length along any document; a little less for rounding
    needed = queries.join(F.broadcast(bound), "query_id", "left").where(
        F.col("bound").isNull() | (F.col("square_from") >= F.col("bound") * (1 - 1e-9)))
    best = ranked(cut_lineage(needed))
    apart = _whole(F.col("square")) * _whole(F.col("query_square")) - _whole(F.col("dot")) * _whole(F.col("dot"))
    angle = F.atan2(F.sqrt(apart.cast("double")), F.col("dot").cast("double"))
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("doc").alias(doc_id), angle.alias("angle"))
