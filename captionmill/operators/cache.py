"""Download cache operations.

A *cache* has one row per ``cache_key`` with its ``content``. *Worker caches* are the files on each machine's local
disk, where a key has one copy per ``instance``, each with its own ``stored_at``. Operations use keys or digests
wherever possible to avoid shuffling the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from captionmill.functions.blobs import byte_count, digest, fingerprint_columns
from captionmill.functions.clock import descending_time_key, seconds_between
from captionmill.functions.urls import url_key
from captionmill.imaging.decoders import Decoder, decode_png
from captionmill.operators.grouping import first_per_key
from captionmill.operators.images import inspect_images
from captionmill.operators.joins import lookup_join, filter_images_by_keys
from captionmill.sources.scratch import store
from captionmill.sources.web import Web


def _latest_copy_order() -> list[Column]:
    return [descending_time_key("stored_at"), col("instance")]


def _get_latest_per_key(copies: DataFrame) -> DataFrame:
    return first_per_key(copies, ["cache_key"], _latest_copy_order())


def select_latest_copies(worker_caches: DataFrame) -> DataFrame:
    """Return ``cache_key, instance`` for each key's latest copy, even if corrupt. The lowest instance name wins ties."""
    return _get_latest_per_key(
        worker_caches.select("cache_key", "instance", "stored_at")
    ).drop("stored_at")


def newest_copies(worker_caches: DataFrame) -> DataFrame:
    """Return the copies chosen by ``select_latest_copies`` with their content. Selection uses metadata only."""
    return filter_images_by_keys(
        worker_caches, store(select_latest_copies(worker_caches), "newest-copies")
    )


def get_latest_fingerprints(worker_caches: DataFrame) -> DataFrame:
    """Like ``newest_copies``, but return ``n_bytes`` and ``sha256`` instead of the content."""
    return _get_latest_per_key(
        worker_caches.select(
            "cache_key", "instance", "stored_at", *fingerprint_columns("content")
        )
    )


def lookup_cache(tasks: DataFrame, cache: DataFrame) -> DataFrame:
    """Left-join tasks to the cache on ``cache_key`` and add a ``cache_hit`` flag."""
    joined = lookup_join(tasks, cache.withColumn("cache_hit", lit(True)), "cache_key")
    return joined.fillna({"cache_hit": False})


def compute_disk_usage(worker_caches: DataFrame) -> DataFrame:
    """Compute each machine's file and byte counts, potential savings from a shared cache, and disk growth rate.

    A copy is *redundant* if another machine has a newer one. Entries are never evicted, so ``bytes_per_hour``, measured
    between a machine's first and last file, predicts when its disk will fill up.
    """
    copies = worker_caches.select(
        "cache_key", "instance", "stored_at", byte_count("content").alias("n_bytes")
    )
    hours = seconds_between(F.min("stored_at"), F.max("stored_at")) / 3600
    total_usage = copies.groupBy("instance").agg(
        count("*").alias("files"),
        F.sum("n_bytes").alias("n_bytes"),
        hours.alias("hours"),
    )
    latest_by_instance = _get_latest_per_key(copies).groupBy("instance")
    deduplicated_usage = latest_by_instance.agg(
        count("*").alias("kept"), F.sum("n_bytes").alias("bytes")
    )
    return total_usage.join(deduplicated_usage, "instance", "left").select(
        "instance",
        "files",
        "n_bytes",
        (col("files") - zeroifnull("kept")).alias("redundant_files"),
        (col("n_bytes") - zeroifnull("bytes")).alias("redundant_bytes"),
        try_divide("n_bytes", "hours").alias("bytes_per_hour"),
    )


def validate_copies(
    worker_caches: DataFrame, decoder: Decoder = decode_png
) -> DataFrame:
    """Replace each copy's content with its ``sha256`` and ``damage``, the decode error kind (null if it decodes)."""
    inspected = inspect_images(
        worker_caches.withColumn("sha256", digest("content")), decoder
    )
    return inspected.select(
        "cache_key",
        "instance",
        "stored_at",
        "sha256",
        col("error_kind").alias("damage"),
    )


def select_valid_copies(validated_copies: DataFrame) -> DataFrame:
    """Count each key's copies, distinct versions and corrupt copies, and select its latest valid copy, if any."""
    is_valid = col("damage").isNull()
    latest_valid = min_by(
        struct("instance", "sha256"), when(is_valid, struct(*_latest_copy_order()))
    )
    per_key = validated_copies.groupBy("cache_key").agg(
        count("*").alias("copies"),
        count_distinct("sha256").alias("versions"),
        count("damage").alias("damaged"),
        latest_valid.alias("kept"),
    )
    return per_key.withColumns(
        {"kept_instance": col("kept.instance"), "sha256": col("kept.sha256")}
    ).drop("kept")


def plan_rekeying(cache: DataFrame, urls: DataFrame) -> DataFrame:
    """Plan the migration of an id-keyed cache to URL keys, given the distinct ``url, cache_key`` pairs.

    An entry that matches exactly one URL is ``moved`` to that URL's ``url_key``. An entry with no match is an
    ``orphan``. One with multiple matches is ``ambiguous``, since the image's source URL cannot be determined.
    """
    key_urls = first_per_key(
        urls.select("cache_key", "url"),
        ["cache_key"],
        ["url"],
        count("*").alias("n_urls"),
    )
    n_urls = zeroifnull("n_urls")
    source_url = when(n_urls == 1, col("url"))
    return cache.join(key_urls, "cache_key", "left").withColumns(
        {
            "n_urls": n_urls,
            "verdict": when(n_urls == 0, "orphan")
            .when(n_urls == 1, "moved")
            .otherwise("ambiguous"),
            "url": source_url,
            "url_key": url_key(source_url),
        }
    )


def audit_cache_hits(
    urls: DataFrame, fingerprints: DataFrame, web_client: Web
) -> DataFrame:
    """Classify each cache hit against the live response as ``same``, ``truncated``, ``different`` or ``unreachable``.

    Only the cached length and digest are used. The cached content is a prefix of the response body if the body's first
    ``n_bytes`` bytes have the same digest.
    """
    cached = store(
        fingerprints.select("cache_key", "n_bytes", "sha256"), "fingerprints"
    )
    hits = store(lookup_join(urls, cached, "cache_key", "inner"), "cache-hits")
    is_prefix = digest(substr("content", lit(1), col("n_bytes").cast("int"))) == col(
        "sha256"
    )
    verdict = (
        when(col("error_kind").isNotNull(), "unreachable")
        .when(~is_prefix, "different")
        .when(byte_count("content") == col("n_bytes"), "same")
        .otherwise("truncated")
    )
    return web_client.fetch(hits).select("url", "cache_key", verdict.alias("verdict"))
