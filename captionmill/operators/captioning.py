"""Captioning pipeline stages: route each URL to the cache or the web, download it, and generate a caption.

Each distinct URL is downloaded once and each cached image is captioned once, however often it is requested. Image
bytes go directly to the model; only the captions are joined back to the requests.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from captionmill.functions.labels import BULK_LABELS, result_label, result_outcome
from captionmill.functions.urls import KEY_BY_ID
from captionmill.operators.grouping import first_per_key
from captionmill.operators.images import Captioner, generate_captions
from captionmill.operators.joins import join_images, lookup_join, filter_images_by_keys
from captionmill.operators.pool import validate_url_tasks
from captionmill.operators.python_stage import EXECUTION_INFO_TYPE
from captionmill.sources.scratch import store
from captionmill.sources.web import Web

RESULT_COLUMNS = (
    "url",
    "image_id",
    "cache_hit",
    "error_kind",
    "caption",
    "result",
    "outcome",
)
NOT_STARTED = "not_started"


@dataclass(frozen=True)
class BulkSetup:
    """Pluggable components and options for a bulk run.

    See ``functions.urls.cache_key`` for ``key_by``. HTTP errors are reported as unavailable URLs unless
    ``http_labels`` is set, in which case the label includes the status code.
    """

    web: Web
    captioner: Captioner
    key_by: str = KEY_BY_ID
    http_labels: bool = False


def route_urls(urls: DataFrame, cache: DataFrame, key_by: str = KEY_BY_ID) -> DataFrame:
    """Validate distinct, stripped URLs and look up their cache keys without reading any cached content.

    Adds ``cache_hit``, the ``cache_file`` containing each hit, and ``shares_key`` for URLs that share a cache key.
    The validated URLs are materialized because the lookup reads them three times.
    """
    tasks = store(validate_url_tasks(urls, key_by), "url-tasks")
    shared_keys = (
        tasks.groupBy("cache_key").count().filter(col("count") > 1).select("cache_key")
    )
    shared_or_cached_keys = shared_keys.unionByName(
        cache.select("cache_key", "cache_file"), allowMissingColumns=True
    )
    key_lookup = shared_or_cached_keys.groupBy("cache_key").agg(
        F.max("cache_file").alias("cache_file"),
        bool_or(isnull("cache_file")).alias("shares_key"),
    )
    routed = lookup_join(tasks, key_lookup, "cache_key").fillna({"shares_key": False})
    return routed.withColumn("cache_hit", isnotnull("cache_file"))


def download_cache_misses(
    routed: DataFrame, web_client: Web, deadline: float = math.inf
) -> DataFrame:
    """Download the routed URLs that have an id and are not cached. Each is requested once, without retries."""
    misses = routed.filter(col("error_kind").isNull() & ~col("cache_hit"))
    return web_client.fetch_until(misses.drop("error_kind"), deadline)


def build_cache_entries(
    downloads: DataFrame, newly_cached_keys: DataFrame
) -> DataFrame:
    """Build one ``cache_key, source_url, content`` row per missed key, keeping the download with the lowest ``place``.

    ``downloads`` must be materialized. ``newly_cached_keys`` holds the keys cached since the lookup, which are skipped.
    The rows to exclude are identified without reading any content.
    """
    successful = downloads.filter(
        isnull("error_kind") & isnotnull("http_status") & ~col("cache_hit")
    )
    entries = successful.filter(isnotnull("cache_key")).withColumnRenamed(
        "url", "source_url"
    )
    candidates = entries.select("cache_key", "source_url", "place")
    conflicts = entries.filter("shares_key").select(candidates.columns)
    duplicates = conflicts.join(
        first_per_key(conflicts, ["cache_key"], ["place", "source_url"]),
        "source_url",
        "anti",
    )
    already_cached = candidates.join(newly_cached_keys, "cache_key", "semi")
    excluded_urls = store(
        duplicates.unionByName(already_cached).select("source_url"), "losing-urls"
    )
    return join_images(
        entries.select("cache_key", "source_url", "content"),
        excluded_urls,
        ["source_url"],
        "anti",
    )


def read_cached_images(hits: DataFrame, cache: DataFrame) -> DataFrame:
    """Read ``cache_key, content`` for routed cache hits, scanning only the files that contain a hit."""
    # This collects one name per file, which is no more than Spark itself needs to plan the scan.
    hit_files = [
        row.cache_file for row in hits.select("cache_file").distinct().collect()
    ]
    pruned_cache = cache.filter(col("cache_file").isin(hit_files)).select(
        "cache_key", "content"
    )
    return filter_images_by_keys(pruned_cache, hits.select("cache_key").distinct())


def caption_downloads(
    downloads: DataFrame, captioner: Captioner, deadline: float | None = None
) -> DataFrame:
    """Replace ``content`` with ``caption``. Failed downloads keep their ``error_kind`` and ``error_detail``."""
    error = struct("error_kind", "error_detail")
    with_errors = downloads.withColumn(
        "_failure", when(col("error_kind").isNotNull(), error)
    )
    captioned = generate_captions(
        with_errors.drop("error_kind", "error_detail"), captioner, deadline=deadline
    )
    first_error = coalesce("_failure", error)
    merged = captioned.withColumns(
        {name: first_error[name] for name in ("error_kind", "error_detail")}
    )
    return merged.drop("_failure")


def caption_routed_urls(
    routed: DataFrame,
    downloads: DataFrame,
    cache: DataFrame,
    setup: BulkSetup,
    deadline: float = math.inf,
) -> DataFrame:
    """Add ``caption``, ``result``, ``outcome`` and execution info columns to every routed URL, including failures.

    A URL is ``pending`` if the deadline interrupts it, and ``not_started`` if the deadline passes before it starts.
    """
    hits = routed.filter("cache_hit").drop("error_kind")
    captions = generate_captions(
        read_cached_images(hits, cache), setup.captioner, deadline=deadline
    )
    from_cache = lookup_join(hits, captions, "cache_key")

    requested = downloads.withColumnRenamed("stamp", "request").withColumn(
        "arrived", isnotnull("content")
    )
    submitted_at = col("request.submitted_at")
    execution_info = struct(
        coalesce("stamp.instance", "request.instance"),
        submitted_at,
        "stamp.finished_at",
    ).cast(EXECUTION_INFO_TYPE)
    from_web = caption_downloads(requested, setup.captioner, deadline).withColumn(
        "stamp", when(col("arrived"), execution_info).otherwise(col("request"))
    )

    rejected_info = struct(lit(None), current_timestamp(), current_timestamp()).cast(
        EXECUTION_INFO_TYPE
    )
    rejected = routed.filter(col("error_kind").isNotNull()).withColumn(
        "stamp", rejected_info
    )
    tasks = from_cache.unionByName(from_web, allowMissingColumns=True).unionByName(
        rejected, allowMissingColumns=True
    )

    if not setup.http_labels:
        tasks = tasks.replace("http", "unavailable", "error_kind")
    result = result_label(
        col("caption"), col("error_kind"), col("error_detail"), BULK_LABELS
    )
    outcome = (
        when(isnull("submitted_at"), NOT_STARTED)
        .when(isnull("finished_at"), "pending")
        .otherwise(result_outcome(col("result")))
    )
    return tasks.select(
        *routed.columns, "caption", result.alias("result"), "stamp.*"
    ).withColumn("outcome", outcome)
