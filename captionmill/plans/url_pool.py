"""Prepare a run by building the list of URLs to caption from the metadata shards."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from captionmill.functions.text import strip_text
from captionmill.operators.pool import build_pool_with_counts, filter_first_n
from captionmill.sources import files
from captionmill.sources.shards import (
    URL_COLUMN,
    raise_on_bad_shards,
    read_shards,
    stage_shards,
)
from captionmill.sources.url_lists import write_url_list
from captionmill.sources.web import RETRIES, Web

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UrlPool:
    """The pool's ``urls`` (``pos, url, shard, row_no``) and row counts. ``written`` is 0 if the list already existed."""

    urls: DataFrame
    loaded: int
    non_blank: int
    n_unique: int
    written: int


def publish_pool(
    metadata: DataFrame,
    output_path: str,
    count: int | None = None,
    strip_first: bool = False,
) -> UrlPool:
    """Write all distinct URLs in ``metadata``, or the first ``count``, to ``output_path`` unless the list exists."""
    sorted_urls, (n_loaded, n_non_blank, n_unique) = build_pool_with_counts(
        metadata, strip_first
    )
    urls = (
        sorted_urls if count is None else filter_first_n(sorted_urls, count)
    ).withColumn("url", strip_text("url"))
    was_written = write_url_list(urls, output_path, is_sorted=True)
    files.require_exists(metadata.sparkSession, output_path, "URL list")

    count = n_unique if count is None else count
    pool = UrlPool(
        urls,
        n_loaded,
        n_non_blank,
        n_unique,
        min(n_unique, count) if was_written else 0,
    )
    log.info(
        "%d URLs loaded, %d not blank, %d distinct, %d written",
        n_loaded,
        n_non_blank,
        n_unique,
        pool.written,
    )
    if not was_written:
        log.info("%s exists and was left as it is", output_path)
    if n_unique < count:
        log.warning(
            "the shards hold only %d of the %d distinct URLs asked for", n_unique, count
        )
    return pool


def build_url_pool(
    spark: SparkSession,
    shard_dir: str,
    output_path: str,
    count: int | None = None,
    url_column: str = URL_COLUMN,
    strip_first: bool = False,
) -> UrlPool:
    """Build and publish the URL pool from all shards in a directory."""
    return publish_pool(
        read_shards(spark, shard_dir, url_column), output_path, count, strip_first
    )


def prepare_url_pool(
    manifest: DataFrame,
    web_client: Web,
    shard_dir: str,
    output_path: str,
    count: int | None = None,
    url_column: str = URL_COLUMN,
    strip_first: bool = False,
    retries: int = RETRIES,
    skip_unavailable: bool = False,
) -> UrlPool:
    """Download the manifest's missing shards and publish the URL pool. Idempotent: a rerun modifies no files.

    A failed shard download aborts the job before the list is written, unless ``skip_unavailable`` is set.
    """
    staged = stage_shards(manifest, shard_dir, web_client, retries)
    is_failed = col("status") == "failed"
    if not skip_unavailable:
        raise_on_bad_shards(staged.filter(is_failed), "could not download")
    # Safe to collect: one name per file is no more than the driver already needs to plan the scan.
    available_files = {
        row.filename for row in staged.filter(~is_failed).select("filename").collect()
    }
    metadata = read_shards(
        manifest.sparkSession, shard_dir, url_column, only=available_files
    )
    return publish_pool(metadata, output_path, count, strip_first)
