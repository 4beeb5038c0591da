"""Whole jobs over the document tables of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.llm import (chunk_digests, decontaminate, exact_copies, jaccard, language, packing, prefix_counts, quality,
                           records, secrets, shards)
from sporeline.llm.encode import tokenizer_path
from sporeline.llm.stages import fold
from sporeline.session import scratch_path
from sporeline.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its score and the passage."""
    return decontaminate.find_benchmark_leaks(read_table(spark, data_dir, "documents"),
                                              read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    return secrets.secret_digest(secrets.find_secrets(read_table(spark, data_dir, "documents")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(fold("doc_id", 4) != 2))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of documents with nearly the same word triples that each document belongs to."""
    return jaccard.near_duplicate_components(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, whether it passes 2048, and how much of it stays within that."""
    counts = prefix_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"),
                                        budget=2048, keep_steps=False)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"), "n_chars_within")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.where(fold("doc_id", 5) != 0))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, each of at most 64 MiB of text."""
    return shards.assign_shards(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return chunk_digests.compare_with_edits(read_table(spark, data_dir, "documents"))


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and report what the files hold."""
    folder = scratch_path(spark, "token-records")
    records.write_token_records(read_table(spark, data_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return records.read_token_records(spark, folder, with_ids=False)


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of each group of documents with equal texts stays."""
    return exact_copies.find_exact_copies(read_table(spark, data_dir, "documents"))
