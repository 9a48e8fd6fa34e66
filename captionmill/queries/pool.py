"""Queries that profile the collection's URLs before captioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from captionmill.operators import estimates, pool, redirects
from captionmill.queries.inputs import recorded_web
from captionmill.sources.catalog import load_table


def distinct_stripped_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate URLs after trimming whitespace, so that none is captioned twice."""
    return pool.count_url_variants(load_table(spark, data_dir, "url_metadata"))


def first_n_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first half of the distinct URLs in source order. This limit is too large for a single task."""
    ordered_urls = pool.build_ordered_pool(load_table(spark, data_dir, "url_metadata"))
    return pool.filter_first_n(ordered_urls, (ordered_urls.count() + 1) // 2)


def pool_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the URLs remaining after each stage of building the pool, and flag a pool below the target size."""
    return pool.pool_funnel(load_table(spark, data_dir, "url_metadata"))


def shard_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new URLs each shard adds, to determine how many shards a pool needs."""
    return pool.shard_yield(
        load_table(spark, data_dir, "url_metadata"),
        load_table(spark, data_dir, "shard_manifest"),
    )


def validate_url_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image id and cache key, or the validation error, for each metadata row."""
    validated = pool.validate_url_tasks(load_table(spark, data_dir, "url_metadata"))
    return validated.select("shard", "row_no", "image_id", "error_kind", "cache_key")


def image_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find image ids shared by multiple distinct URLs."""
    return pool.find_image_id_collisions(load_table(spark, data_dir, "url_metadata"))


def estimate_pool_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URL and image id counts, per shard and overall."""
    return estimates.estimate_pool_size(load_table(spark, data_dir, "url_metadata"))


def estimate_live_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of URLs that can still be downloaded by probing a sample."""
    return estimates.estimate_live_share(
        load_table(spark, data_dir, "url_metadata"), recorded_web(spark, data_dir)
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirect chains to their final URLs, exposing loops and URLs that lead to the same placeholder."""
    urls = pool.distinct_urls(load_table(spark, data_dir, "url_metadata"))
    return redirects.resolve_redirects(
        urls, redirects.get_redirect_edges(load_table(spark, data_dir, "web_responses"))
    )
