"""Shared download cache maintenance: populating it, merging in worker caches, and rekeying."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from captionmill.functions.blobs import digest
from captionmill.functions.text import strip_text
from captionmill.functions.urls import KEY_BY_ID
from captionmill.imaging.decoders import Decoder, decode_png
from captionmill.operators import captioning
from captionmill.operators.cache import (
    validate_copies,
    select_valid_copies,
    select_latest_copies,
    plan_rekeying,
)
from captionmill.operators.captioning import RESULT_COLUMNS, BulkSetup
from captionmill.operators.joins import join_images, lookup_join, filter_images_by_keys
from captionmill.operators.pool import (
    get_fetchable_urls,
    aggregate_first_positions,
    strip_urls,
)
from captionmill.sources.scratch import store, stored_briefly
from captionmill.sources.tables import BatchTable, replace_table
from captionmill.sources.web import Web

# Lookups read whole files; this many images is roughly 100 MB per file.
PICTURES_PER_FILE = 1024


def shared_cache(spark: SparkSession, path: str) -> BatchTable:
    """Return the append-only cache table at ``path``, with one row per key. ``source_url`` is null if unknown."""
    return BatchTable(
        spark,
        path,
        "cache_key string, source_url string, content binary",
        (),
        PICTURES_PER_FILE,
    )


class JobCache:
    """A single job's view of the shared cache.

    Downloads are appended, but lookups read a snapshot of the batches before ``first_new_batch`` (by default, all
    existing batches). Otherwise URLs that share a key would get different captions depending on processing order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_by: str = KEY_BY_ID,
        first_new_batch: int | None = None,
    ):
        self.table = shared_cache(spark, path)
        self.key_by = key_by
        self.first_new_batch = (
            max(self.table.batches(), default=-1) + 1
            if first_new_batch is None
            else first_new_batch
        )
        snapshot = self.table.history().filter(col("batch") < self.first_new_batch)
        self.at_start = snapshot.select(
            "cache_key", "content", col("_metadata.file_name").alias("cache_file")
        )

    def route(self, urls: DataFrame) -> DataFrame:
        """Look up distinct, stripped URLs (each with its ``place``) in the cache and materialize the result."""
        return store(
            captioning.route_urls(urls, self.at_start, self.key_by), "routed-urls"
        )

    def add(self, downloads: DataFrame) -> None:
        """Cache the successful downloads of routed URLs. ``downloads`` must already be materialized."""
        added_keys = (
            self.table.history()
            .filter(col("batch") >= self.first_new_batch)
            .select("cache_key")
        )
        self.table.append(captioning.build_cache_entries(downloads, added_keys))

    @contextmanager
    def captions(
        self, routed_urls: DataFrame, setup: BulkSetup, deadline: float = math.inf
    ) -> Iterator[DataFrame]:
        """Download and cache the misses, then yield all captions. Write the DataFrame before leaving the context."""
        with stored_briefly(
            captioning.download_cache_misses(routed_urls, setup.web, deadline),
            "downloads",
        ) as downloads:
            self.add(downloads)
            yield captioning.caption_routed_urls(
                routed_urls, downloads, self.at_start, setup, deadline
            )

    def caption_urls(self, df: DataFrame, setup: BulkSetup) -> DataFrame:
        """Strip each row's ``url`` and add its result columns. Duplicate and blank URLs are allowed.

        Captions are materialized eagerly, so reusing the result does not repeat downloads or inference.
        """
        stripped = df.withColumn("url", coalesce(strip_text("url"), lit("")))
        with self.captions(
            self.route(aggregate_first_positions(stripped)), setup
        ) as captions:
            return lookup_join(
                stripped, store(captions.select(*RESULT_COLUMNS), "captions"), "url"
            )


def _append_missing_entries(
    worker_caches: DataFrame, selected_copies: DataFrame, cache_dir: str
) -> None:
    cache = shared_cache(worker_caches.sparkSession, cache_dir)
    missing = store(
        selected_copies.join(cache.read(), "cache_key", "anti"), "missing-copies"
    )
    cache.append(filter_images_by_keys(worker_caches, missing))


def import_worker_caches(worker_caches: DataFrame, cache_dir: str) -> None:
    """Add the latest copy of each key missing from the shared cache, without checking for corruption."""
    _append_missing_entries(
        worker_caches, select_latest_copies(worker_caches), cache_dir
    )


def consolidate_worker_caches(
    worker_caches: DataFrame,
    cache_dir: str,
    report_path: str,
    decoder: Decoder = decode_png,
) -> DataFrame:
    """Add each key's latest *valid* copy to the shared cache, and report corrupt copies at ``report_path``.

    Returns the selection for each key. Any existing report is overwritten.
    """
    validated = store(validate_copies(worker_caches, decoder), "checked-copies")
    selected_copies = store(select_valid_copies(validated), "chosen-copies")
    replace_table(
        validated.filter(col("damage").isNotNull()).select(
            "cache_key", "instance", "damage"
        ),
        report_path,
    )
    _append_missing_entries(
        worker_caches,
        selected_copies.select("cache_key", col("kept_instance").alias("instance")),
        cache_dir,
    )
    return selected_copies


def prefetch(
    metadata: DataFrame, cache_dir: str, web_client: Web, key_by: str = KEY_BY_ID
) -> None:
    """Download and cache the pool's cache misses. If URLs share a key, the first in source order takes precedence."""
    cache = JobCache(metadata.sparkSession, cache_dir, key_by)
    routed_urls = cache.route(aggregate_first_positions(strip_urls(metadata)))
    with stored_briefly(
        captioning.download_cache_misses(routed_urls, web_client), "downloads"
    ) as downloads:
        cache.add(downloads)


def rekey_by_url(
    old_cache: DataFrame, metadata: DataFrame, new_cache_dir: str
) -> DataFrame:
    """Copy entries that map to exactly one URL into a cache keyed by URL, leaving the old cache unchanged.

    Returns ``cache_key, n_urls, verdict`` for every old entry, plus ``url_key`` and ``sha256`` for migrated entries.
    """
    new_cache = shared_cache(old_cache.sparkSession, new_cache_dir)
    plan = store(
        plan_rekeying(old_cache.select("cache_key"), get_fetchable_urls(metadata)),
        "rekeying",
    )
    existing_keys = new_cache.read().select(col("cache_key").alias("url_key"))
    to_migrate = plan.filter(col("verdict") == "moved").join(
        existing_keys, "url_key", "anti"
    )
    key_mapping = to_migrate.select("cache_key", "url_key", "url")
    entries = join_images(
        old_cache.select("cache_key", "content"), key_mapping, ["cache_key"]
    )
    new_cache.append(
        entries.select(
            col("url_key").alias("cache_key"), col("url").alias("source_url"), "content"
        )
    )

    digests = new_cache.read().select(
        col("cache_key").alias("url_key"), digest("content").alias("sha256")
    )
    with_digests = plan.join(digests, "url_key")
    skipped = plan.filter(col("verdict") != "moved")
    return with_digests.unionByName(skipped, allowMissingColumns=True).select(
        "cache_key", "n_urls", "verdict", "url_key", "sha256"
    )
