"""Queries for image downloads and the download cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from captionmill.functions.blobs import fingerprint_columns
from captionmill.functions.labels import get_bulk_labels, failure_label
from captionmill.operators import cache
from captionmill.operators.pool import distinct_urls, get_fetchable_urls
from captionmill.plans import cache as upkeep
from captionmill.queries.inputs import load_latest_cache_entries, recorded_web
from captionmill.sources.catalog import load_table
from captionmill.sources.scratch import scratch_path


def fetch_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each distinct URL once and return the body's size and digest, or the failure in both label formats."""
    urls = distinct_urls(load_table(spark, data_dir, "url_metadata"))
    responses = recorded_web(spark, data_dir).fetch(
        urls, keep=lambda body: struct(*fingerprint_columns(body))
    )
    error_columns = col("error_kind"), col("error_detail")
    return responses.select(
        "url",
        "http_status",
        "error_kind",
        failure_label(*error_columns, get_bulk_labels()).alias("label"),
        failure_label(*error_columns, get_bulk_labels(http_labels=True)).alias(
            "http_label"
        ),
        "content.*",
    )


def lookup_image_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each URL as a cache hit or miss and, for hits, identify the worker whose copy is used."""
    urls = get_fetchable_urls(load_table(spark, data_dir, "url_metadata"))
    lookups = cache.lookup_cache(
        urls, cache.get_latest_fingerprints(load_table(spark, data_dir, "image_cache"))
    )
    return lookups.select(
        "url", "cache_key", "cache_hit", "instance", "n_bytes", "sha256"
    )


def update_image_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the pool's cache misses into the shared cache and return all its entries."""
    cache_dir = scratch_path(spark, "cache")
    upkeep.import_worker_caches(load_table(spark, data_dir, "image_cache"), cache_dir)
    upkeep.prefetch(
        load_table(spark, data_dir, "url_metadata"),
        cache_dir,
        recorded_web(spark, data_dir),
    )
    origin = when(col("source_url").isNull(), "kept").otherwise("added")
    entries = upkeep.shared_cache(spark, cache_dir).read()
    return entries.select(
        "cache_key",
        origin.alias("origin"),
        "source_url",
        *fingerprint_columns("content"),
    )


def consolidate_worker_caches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge worker caches into a shared cache, excluding corrupt entries, and return the copy selected per key."""
    root = scratch_path(spark, "consolidation")
    entries = load_table(spark, data_dir, "image_cache")
    return upkeep.consolidate_worker_caches(entries, f"{root}/cache", f"{root}/damaged")


def rekey_cache_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate cache keys from file stems to URL hashes and return the outcome for each entry."""
    metadata = load_table(spark, data_dir, "url_metadata")
    return upkeep.rekey_by_url(
        load_latest_cache_entries(spark, data_dir),
        metadata,
        scratch_path(spark, "cache"),
    )


def audit_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the content of each cache hit matches the response body for its URL."""
    urls = get_fetchable_urls(load_table(spark, data_dir, "url_metadata"))
    fingerprints = cache.get_latest_fingerprints(
        load_table(spark, data_dir, "image_cache")
    )
    return cache.audit_cache_hits(urls, fingerprints, recorded_web(spark, data_dir))


def worker_cache_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disk usage, redundant bytes and growth rate of each worker's local cache."""
    return cache.compute_disk_usage(load_table(spark, data_dir, "image_cache"))
