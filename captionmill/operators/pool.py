"""Build the pool of URLs to caption from URL metadata (``shard, row_no, url``).

*Source order* is by shard name, then row number. URLs are deduplicated on their raw text and stripped only afterwards,
so the pool can contain both ``" a"`` and ``"a"``. Set ``strip_first`` to treat them as duplicates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    explode,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from captionmill.functions.text import is_blank, strip_text
from captionmill.functions.urls import KEY_BY_ID, cache_key, extract_image_id, url_host
from captionmill.operators.grouping import first_per_key
from captionmill.operators.ordering import add_row_index_with_totals

SOURCE_ORDER = ("shard", "row_no")
POOL_TARGET = 15_000_000


class PoolCounts(NamedTuple):
    """Counts of metadata rows, rows with a non-blank URL, and distinct non-blank URLs."""

    loaded: int
    non_blank: int
    n_unique: int


def union_shards(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union metadata tables, prefixing shard names so that source order follows the argument order."""
    prefix_width = len(str(len(other_dfs)))
    combined_df = None
    for index, metadata_df in enumerate((first_df, *other_dfs)):
        prefixed_df = metadata_df.select(
            concat(lit(f"{index:0{prefix_width}}/"), "shard").alias("shard"),
            "row_no",
            "url",
        )
        combined_df = (
            prefixed_df if combined_df is None else combined_df.unionByName(prefixed_df)
        )
    return combined_df


def drop_blank_urls(df: DataFrame) -> DataFrame:
    """Drop null, empty and whitespace-only URLs without stripping the rest."""
    return df.filter(~is_blank("url"))


def strip_urls(df: DataFrame) -> DataFrame:
    """Drop blank URLs and strip surrounding whitespace from the rest."""
    return drop_blank_urls(df).withColumn("url", strip_text("url"))


def distinct_urls(df: DataFrame) -> DataFrame:
    """Return the distinct stripped, non-blank ``url`` values."""
    return strip_urls(df).select("url").distinct()


def aggregate_first_occurrences(
    metadata_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per ``url`` with the ``shard`` and ``row_no`` of its first occurrence, plus any ``aggregates``."""
    return first_per_key(
        metadata_df.select("url", *SOURCE_ORDER), ["url"], SOURCE_ORDER, *aggregates
    )


def aggregate_first_positions(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the minimum ``place`` (list position) per ``url``, falling back to source order, then the URL itself."""
    if "place" not in df.columns:
        order_by = SOURCE_ORDER if set(SOURCE_ORDER) <= set(df.columns) else ["url"]
        df = df.withColumn("place", struct(*order_by))
    # Numeric positions aggregate without a sort. For other types, a leading hash speeds it up as in first_per_key.
    by_url = df.groupBy(xxhash64("url").alias("_hash"), "url")
    return by_url.agg(F.min("place").alias("place"), *aggregates).drop("_hash")


def build_ordered_pool(metadata_df: DataFrame, strip_first: bool = False) -> DataFrame:
    """Return distinct non-blank URLs as ``pos, url, shard, row_no``, indexed from 0 in order of first occurrence."""
    return build_pool_with_counts(metadata_df, strip_first)[0]


def build_pool_with_counts(
    metadata_df: DataFrame, strip_first: bool = False
) -> tuple[DataFrame, PoolCounts]:
    """Return the result of ``build_ordered_pool`` and its counts in a single pass over the metadata."""
    # Blank URLs collapse into a single null row, which is counted and then sorted last.
    url = when(~is_blank("url"), strip_text("url") if strip_first else col("url"))
    deduped_df = aggregate_first_occurrences(
        metadata_df.withColumn("url", url), count("*").alias("rows")
    )
    has_url = col("url").isNotNull()
    measures = [col("rows"), when(has_url, col("rows")), has_url.cast("int")]
    indexed_df, totals = add_row_index_with_totals(
        deduped_df, [asc_nulls_last(when(has_url, col("shard"))), "row_no"], measures
    )
    return indexed_df.filter(has_url).drop("rows"), PoolCounts(*totals)


def filter_first_n(pool_df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows of an ordered pool. Unlike ``limit``, filtering on ``pos`` keeps them distributed."""
    if n < 0:
        raise ValueError(f"cannot take {n} URLs")
    return pool_df.filter(col("pos") < n)


def count_url_variants(metadata_df: DataFrame) -> DataFrame:
    """Return each stripped URL's first position, ``occurrences`` and number of whitespace variants (``spellings``)."""
    variants_df = aggregate_first_occurrences(
        drop_blank_urls(metadata_df), count("*").alias("rows")
    )
    counts = [F.sum("rows").alias("occurrences"), count("*").alias("spellings")]
    return first_per_key(
        variants_df.withColumn("url", strip_text("url")), ["url"], SOURCE_ORDER, *counts
    ).drop("rows")


def pool_funnel(metadata_df: DataFrame, target_size: int = POOL_TARGET) -> DataFrame:
    """Return one row with the count after each pool-building stage and a flag for falling short of ``target_size``."""
    non_blank_url = when(~is_blank("url"), col("url"))
    counts_df = metadata_df.agg(
        count("*").alias("loaded"),
        count(non_blank_url).alias("non_blank"),
        count_distinct(non_blank_url).alias("n_unique"),
    )
    return counts_df.withColumns(
        {
            "selected": least("n_unique", lit(target_size)),
            "is_short": col("n_unique") < target_size,
        }
    )


def shard_yield(metadata_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Count, per shard, the rows read, the URLs absent from earlier shards (``n_new``) and the cumulative pool size."""
    non_blank_url = when(~is_blank("url"), col("url")).alias("url")
    url_counts_df = metadata_df.groupBy("shard", non_blank_url).count()
    read_counts_df = url_counts_df.groupBy("shard").agg(
        F.sum("count").alias("loaded"),
        F.sum(when(col("url").isNotNull(), col("count"))).alias("non_blank"),
        count("url").alias("n_unique"),
    )
    first_seen_df = first_per_key(
        drop_blank_urls(metadata_df).select("url", "shard"), ["url"], ["shard"]
    )
    counts_df = read_counts_df.unionByName(
        first_seen_df.groupBy("shard").agg(count("*").alias("n_new")),
        allowMissingColumns=True,
    )
    shard_stats_df = (
        counts_df.unionByName(
            manifest_df.select(col("filename").alias("shard")), allowMissingColumns=True
        )
        .groupBy("shard")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("loaded", "non_blank", "n_unique", "n_new")
            ]
        )
    )
    # The unpartitioned window is safe because only one row per file remains.
    return shard_stats_df.withColumn(
        "pool_size", F.sum("n_new").over(Window.orderBy("shard"))
    )


def validate_url_tasks(df: DataFrame, key_by: str = KEY_BY_ID) -> DataFrame:
    """Add ``image_id``, ``cache_key`` and, for URLs that will not be fetched, ``error_kind``.

    A blank URL is flagged ``empty_url`` and has no id. A URL without a file stem is flagged ``no_id`` and is used as
    its own id so that it can be found in the results. Neither has a cache key.
    """
    stripped_df = df.withColumn("_url", when(~is_blank("url"), strip_text("url")))
    url, stem = col("_url"), col("_stem")
    # The explode blocks predicate pushdown, which would otherwise inline the whole expression into every filter.
    validated_df = stripped_df.withColumn(
        "_stem", explode(array(extract_image_id(url)))
    ).withColumns(
        {
            "image_id": when(stem == "", url).otherwise(stem),
            "error_kind": when(stem.isNull(), "empty_url").when(stem == "", "no_id"),
            "cache_key": when(stem != "", cache_key(url, stem, key_by)),
        }
    )
    return validated_df.drop("_url", "_stem")


def get_fetchable_urls(df: DataFrame, key_by: str = KEY_BY_ID) -> DataFrame:
    """Return ``url, cache_key`` for each distinct stripped URL that has an image id."""
    validated_df = validate_url_tasks(distinct_urls(df), key_by)
    return validated_df.filter(col("error_kind").isNull()).select("url", "cache_key")


def find_image_id_collisions(metadata_df: DataFrame) -> DataFrame:
    """Find image ids shared by multiple URLs, which therefore also share a cache entry and a name in the results."""
    valid_df = validate_url_tasks(
        aggregate_first_occurrences(strip_urls(metadata_df))
    ).filter(col("error_kind").isNull())
    id_stats_df = valid_df.groupBy("image_id").agg(
        count("*").alias("n_urls"),
        count_distinct(url_host("url")).alias("n_hosts"),
        min_by("url", struct(*SOURCE_ORDER)).alias("first_url"),
    )
    return id_stats_df.filter(col("n_urls") > 1)
