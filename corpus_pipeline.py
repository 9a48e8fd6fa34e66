"""Pipeline from raw documents to training tokens: filter by language, deduplicate twice, decontaminate and tokenize.

Each stage takes the previous stage's output and, except for the last, returns documents with the same columns.
All stages handle nulls, empty or very long texts and empty tables. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, nullif, size

from captionmill.llm.decontamination import flag_contaminated
from captionmill.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from captionmill.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from captionmill.llm.queries import load_table
from captionmill.llm.repeats import deduplicate_substrings
from captionmill.llm.sentence_pieces import encode_pieces
from captionmill.llm.tables import keep, materialize_with_cleanup

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language ID model trained on the corpus, including all that contain no letters.

    A missing ``lang`` is filled in with the prediction. Duplicate rows are preserved.
    """
    predictions = identify_languages(docs.select(COLUMNS), train_language_model(docs))
    lang = coalesce("lang", nullif("lang_pred", lit(UNDETERMINED)))
    return predictions.filter(~col("rejected")).withColumn("lang", lang).select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the smallest id.

    Rows with the same id are deduplicated. Rows with no id or no words are preserved.
    """
    return drop_near_duplicates(
        docs.select(COLUMNS), SimilarityConfig(shingle_words=5, min_percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more, keeping the first occurrence, and recompute ``n_chars``.

    Documents left blank by this are dropped. Rows are deduplicated by id; rows with no id or no text are preserved.
    """
    deduplicated = deduplicate_substrings(docs.select(COLUMNS), min_bytes=100)
    retained_docs = deduplicated.filter(
        (size("removed") == 0) | col("text").rlike(r"\S")
    )
    return retained_docs.withColumn("n_chars", length("text").cast("long")).select(
        COLUMNS
    )


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is an exact or fuzzy match for an item of the ``benchmark`` table in ``sf_dir``."""
    flagged = flag_contaminated(
        docs.select(COLUMNS), load_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~col("contaminated")).select(COLUMNS)


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's SentencePiece ``ids``, token count and round-trip decoding flag. Null text has no ids."""
    encoded = encode_pieces(docs.select(COLUMNS), verify=True)
    return encoded.select(
        *COLUMNS, "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the cluster's shared directory; only the final output is retained.
    """

    def apply_stages() -> DataFrame:
        docs = load_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = keep(stage(spark, docs, sf_dir), name)
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, "corpus", apply_stages)
