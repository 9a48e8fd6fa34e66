"""Predefined corpus jobs over a directory of tables. Each job takes ``(spark, data_dir)``.

The directory contains ``documents``, raw web ``pages``, ``benchmark`` test items, and ``labels`` for some documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)
from pyspark.sql.types import StructType
from captionmill.llm.html_text import extract_main_text
from captionmill.llm.language import identify_languages, train_language_model
from captionmill.llm.licenses import scan_licenses
from captionmill.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from captionmill.llm.quality import evaluate_quality
from captionmill.llm.repeats import deduplicate_substrings
from captionmill.llm.sentence_pieces import encode_pieces
from captionmill.llm.token_files import read_token_files, write_token_files
from captionmill.llm.toxicity import (
    sample_labelled_documents,
    score_toxicity,
    train_toxicity_model,
)
from captionmill.sources import files
from captionmill.sources.catalog import table_path
from captionmill.sources.scratch import scratch_path

END_OF_DOCUMENT_ID = 2

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema, regardless of the type widths it was written with."""
    return spark.read.parquet(files.escape_glob(table_path(data_dir, name))).to(
        StructType.fromDDL(TABLE_SCHEMAS[name])
    )


def _is_held_out() -> Column:
    """Flag the holdout set excluded from training: a deterministic 20% of documents, plus any with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    pages = extract_main_text(load_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = load_table(spark, data_dir, "documents")
    train_labels = load_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored = score_toxicity(
        docs, train_toxicity_model(sample_labelled_documents(docs, train_labels))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "worst_word"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the original text."""
    encoded = encode_pieces(load_table(spark, data_dir, "documents"), verify=True)
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to compressed token files, then read them back to list each one's location and checksum."""
    output_dir = scratch_path(spark, "token-files")
    write_token_files(
        load_table(spark, data_dir, "documents"), output_dir, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses quoted in each document and their most restrictive category."""
    scanned = scan_licenses(load_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "containment")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the document- and host-level quality filters."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(
        load_table(spark, data_dir, "documents"), host="source"
    )
    return evaluated.select(
        "doc_id", *stat_columns, "base_failed", "kept", "host", "host_failure_rate"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained without the ``held_out`` documents."""
    docs = load_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using an 80% Jaccard similarity threshold on word bigrams."""
    return find_near_duplicates(
        load_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, min_percent=80),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text in spans of 100+ bytes, with a hash of the remainder."""
    deduplicated = deduplicate_substrings(
        load_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=100
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


JOBS = (
    page_texts,
    document_languages,
    document_quality,
    document_toxicity,
    document_licenses,
    near_duplicate_classes,
    repeated_passages,
    piece_ids,
    token_file_index,
)
