"""Queries that run each corpus operator with default settings on a full table in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, size

from wakemap.llm.documents import join_spans, bytes_outside_spans
from wakemap.llm.embeddings import near_duplicate_vectors
from wakemap.llm.language import identify_languages, train_language_profiles
from wakemap.llm.mixing import WORD_COUNT, mix_sources
from wakemap.llm.near_duplicates import near_duplicate_classes
from wakemap.llm.passages import near_duplicate_spans
from wakemap.llm.perplexity import score_documents
from wakemap.llm.repeats import repeated_spans
from wakemap.llm.scratch import materialize_result
from wakemap.llm.segmentation import load_vocabulary, sample_segmentations
from wakemap.llm.tables import read_documents, read_embeddings


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given fold, using a CRC32 of its id so any tool can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_documents(spark, folder).withColumn("held_out", in_fold(0, 5))
    profiles = train_language_profiles(docs.filter("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a mixture the size of the corpus with flatter source weights, returning one row per document draw."""
    token_counts = read_documents(spark, folder).selectExpr(
        "doc_id", "source", f"nvl({WORD_COUNT}, 0L) AS n_tokens"
    )
    return mix_sources(materialize_result(token_counts), tokens="n_tokens")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep from each cluster."""
    return near_duplicate_classes(read_documents(spark, folder))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three distinct tokenizations per document for subword regularization, each with a round-trip check."""
    return sample_segmentations(
        read_documents(spark, folder), load_vocabulary()
    ).withColumn("n_tokens", size("ids"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping only the first occurrence of each.

    Returns per-document removal statistics and a SHA-256 hash of the remaining bytes.
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    return join_spans(docs, repeated_spans(docs)).select(
        "row.doc_id",
        expr("nvl(octet_length(row.text), 0L)").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(
            bytes_outside_spans("row.text", "spans", whole_characters=False), 256
        ).alias("kept_sha256"),
    )


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its connected component, and whether it is the one to keep."""
    return near_duplicate_vectors(read_embeddings(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's passages that nearly duplicate an earlier document, and its text with them removed."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    kept_text = (
        bytes_outside_spans("row.text", "spans").cast("string").alias("kept_text")
    )
    return (
        join_spans(docs, near_duplicate_spans(docs))
        .select("row.*", "spans", kept_text)
        .selectExpr(
            "doc_id",
            "size(spans) > 0 AS has_repeat",
            "CAST(size(spans) AS long) AS n_spans",
            "nvl(octet_length(text), 0L) AS n_bytes",
            "nvl(octet_length(text), 0L) - octet_length(kept_text) AS n_removed",
            "spans",
            "kept_text",
        )
    )


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model of the corpus. One seventh of them are ``held_out`` of training."""
    return score_documents(read_documents(spark, folder), held_out=in_fold(2, 7))
