"""DataFrame helpers shared by the corpus operators: materialisation, lookup joins, row keys and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from captionmill.operators.sizing import is_broadcastable
from captionmill.sources.scratch import scratch_path, scratch_scope
from captionmill.sources.tables import write_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table, and let Spark clean up the shuffle files that are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_table(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` in the cluster's shared scratch directory, so that it survives executor loss."""
    return save(df, scratch_path(df.sparkSession, purpose))


def materialize_with_cleanup(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``compute`` and delete the intermediate tables it created."""
    path = scratch_path(spark, purpose)
    with scratch_scope(spark):
        return save(compute(), path)


def join_materialized(
    df: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a narrow ``table`` materialised by ``keep``, broadcasting the table if its files are small.

    Otherwise both sides are shuffled. Because the table is materialised, adaptive query execution can split skewed keys.
    """
    return df.join(broadcast(table) if is_broadcastable(table) else table, on, how)


def column_named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def other_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns of ``df`` except those in ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [column_named(name) for name in df.columns if name.lower() not in excluded]


def row_key() -> Column:
    """Return the join key for per-row results. Unlike ``doc_id``, it is never null and distinguishes different texts."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to the materialised ``results`` table on ``row_key``. Unmatched rows get nulls."""
    result_cols = [name for name in results.columns if name != "row_key"]
    packed = docs.select(
        row_key().alias("row_key"),
        struct(*other_columns(docs, result_cols)).alias("document"),
    )
    return join_materialized(packed, results, "row_key", "left").select(
        "document.*", *result_cols
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping one row with the greatest text. All rows with a null id are kept.

    Duplicates are found by counting ids alone, so only the texts of duplicate ids are aggregated.
    """
    counts = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = keep(
        counts.filter(col("count") > 1).select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    packed = docs.select("doc_id", struct("*").alias("document"))
    max_doc = max_by(
        "document", struct("document.text", col("document").cast("string"))
    )
    deduped = (
        join_materialized(packed, duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_doc.alias("document"))
    )
    return (
        join_materialized(packed, duplicate_ids, "doc_id", "anti")
        .unionByName(deduped)
        .select("document.*")
    )


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, stratified about equally across the non-null values of ``label_col``.

    Rows are selected by content hash, so the sample is independent of row order and partitioning.
    """
    labelled = df.filter(col(label_col).isNotNull())
    counts = keep(
        labelled.groupBy(label_col).agg(count("*").alias("_size")), "label-sizes"
    )
    quota = max_rows / max(1, counts.count())
    score = shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53 * col("_size")
    selected = (
        join_materialized(labelled, counts, label_col)
        .select(*df.columns, score.alias("_draw"))
        .filter(col("_draw") < quota)
    )
    sample = keep(selected.distinct(), "sample")
    cutoff_row = sample.select("_draw").orderBy("_draw").offset(max_rows).first()
    return sample.filter(col("_draw") < (cutoff_row[0] if cutoff_row else quota)).drop(
        "_draw"
    )
