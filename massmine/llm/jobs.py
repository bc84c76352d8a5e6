"""Corpus jobs of (spark, data_dir): each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from massmine.llm import (decontaminate, encode, fingerprints, host_trust, line_dedup, manifest, near_duplicates, page_text, secrets,
                          simhash, token_counts, toxicity)
from massmine.session import read_table


def _held_out():
    """One document in five is kept from training, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for toxicity: (doc_id, held_out, score, predicted, n_passages)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.where(~_held_out()))
    return (toxicity.score_toxicity(docs, model).select("doc.doc_id", "score", "n_passages")
            .select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_passages"))


def sentencepiece_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents_job(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again: (doc_id, ids, n_tokens, round_trip)."""
    docs = read_table(spark, data_dir, "documents")
    coded = encode.encode(docs, model_file or sentencepiece_model())
    return coded.select("doc_id", "ids", "n_tokens", "round_trip")


def token_counts_job(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Counts the tokens of every document: (doc_id, n_pretokens, n_tokens)."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), model_file or sentencepiece_model())


def secret_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports secrets per document: (doc_id, n_assign, n_access, n_hex, base_sha256, spans).

    ``spans`` lists all as kind:start:end, comma-joined; ``base_sha256`` is the checksum of those that patterns found.
    """
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges the url of every page: (page_id, host, path, rule, verdict, distrust)."""
    return host_trust.judge_urls(read_table(spark, data_dir, "pages"), host_trust.rules_table(spark))


def edited_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints every document and an edited form of it; see :func:`fingerprints.compare_with_edited`."""
    return fingerprints.compare_with_edited(read_table(spark, data_dir, "documents"))


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts the main text of every page: (page_id, url, text, n_chars)."""
    return page_text.extract_text(read_table(spark, data_dir, "pages"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes repeated runs of lines from every document: (doc_id, text, n_runs, n_removed characters)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_runs(docs).select(
        "doc.doc_id", "text", "n_runs", F.coalesce(F.length("doc.text") - F.length("text"), F.lit(0)).cast("long").alias("n_removed"))


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups near-duplicate documents: (doc_id, n_shingles, component_id, kept)."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports benchmark passages per document: (doc_id, n_words, n_hit, n_items, items_sha256, contaminated).

    ``items_sha256`` is the checksum of the sorted ids of the items found, comma-joined.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (marked.select("doc.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def manifest_proofs(docs: DataFrame) -> DataFrame:
    """Proves every document, as received, against the Merkle root of the documents as published.

    ``docs`` has the columns of the documents table and ``received``, the text
    that is verified.  Returns (doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified); a document whose text has changed is not verified.
    """
    leaf = lambda text: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.when(~F.col("received").eqNullSafe(F.col("text")), leaf(F.col("received")))
    proofs = manifest.merkle_paths(docs, leaf(F.col("text")), "source", "doc_id", [F.col("doc_id"), changed.alias("changed")])
    folded = manifest.fold(F.coalesce("changed", "leaf"), F.col("path"))
    return (proofs.select("doc_id", "leaf", "subroot", "root", manifest.digest(manifest.siblings(F.col("path"))).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def simhash_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents with nearly equal SimHash fingerprints: (doc_id, fingerprint, component_id)."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))
