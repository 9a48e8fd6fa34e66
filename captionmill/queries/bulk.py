"""End-to-end bulk runs, from URL metadata to results, using recorded HTTP responses."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from captionmill.functions.blobs import digest
from captionmill.functions.labels import FINISHED_OUTCOMES, OUTCOMES
from captionmill.functions.urls import KEY_BY_URL
from captionmill.operators.captioning import NOT_STARTED
from captionmill.operators.joins import lookup_join
from captionmill.operators.pool import POOL_TARGET, distinct_urls, validate_url_tasks
from captionmill.plans import bulk
from captionmill.plans.cache import JobCache, rekey_by_url, shared_cache
from captionmill.plans.url_pool import publish_pool
from captionmill.queries.inputs import (
    build_bulk_setup,
    load_latest_cache_entries,
    create_shared_cache,
)
from captionmill.queries.runs import run_summary
from captionmill.sources.catalog import load_table
from captionmill.sources.scratch import scratch_path, store


def _prepare_run(
    spark: SparkSession, data_dir: str, count: int | None = None
) -> Callable[..., bulk.BulkRun]:
    """Write a list of all URLs, or the first ``count``, and return a callable that captions it with a given cache."""
    root = scratch_path(spark, "run")
    publish_pool(load_table(spark, data_dir, "url_metadata"), f"{root}/urls", count)
    config = build_bulk_setup(spark, data_dir)
    return partial(
        bulk.caption_url_list,
        spark,
        f"{root}/urls",
        output_dir=f"{root}/output",
        setup=config,
    )


def caption_url_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the caption or failure for each line of the pool's URL list."""
    return _prepare_run(spark, data_dir, POOL_TARGET)(
        create_shared_cache(spark, data_dir)
    ).results


def caption_after_rekeying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caption each distinct URL after rekeying the cache by URL, so key collisions cannot serve the wrong image."""
    metadata = load_table(spark, data_dir, "url_metadata")
    cache_dir = scratch_path(spark, "cache")
    rekey_by_url(load_latest_cache_entries(spark, data_dir), metadata, cache_dir)
    config = replace(build_bulk_setup(spark, data_dir), key_by=KEY_BY_URL)
    return (
        JobCache(spark, cache_dir, KEY_BY_URL)
        .caption_urls(distinct_urls(metadata), config)
        .drop("result")
    )


def caption_within_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome counts and sustained throughput of a run over all URLs with a one-day time budget."""
    run = _prepare_run(spark, data_dir)(
        create_shared_cache(spark, data_dir), budget_hours=bulk.BUDGET_HOURS
    )
    return run.summary.select(
        "submitted",
        *OUTCOMES,
        NOT_STARTED,
        "budget_hours",
        "seconds",
        "per_sec",
        "per_hour",
    )


def rerun_with_warm_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise two runs over the same URL list, where the second uses the cache warmed by the first."""
    run_job = _prepare_run(spark, data_dir, POOL_TARGET)
    cache_dir = create_shared_cache(spark, data_dir)

    def run_and_summarise(pass_no: int) -> DataFrame:
        summary = run_job(cache_dir).summary
        n_cache_keys = (
            shared_cache(spark, cache_dir)
            .read()
            .select(count_distinct("cache_key"))
            .first()[0]
        )
        count_columns = ("submitted", "cache_hits", "cache_misses", *FINISHED_OUTCOMES)
        return summary.select(
            lit(pass_no).alias("pass_no"),
            *count_columns,
            lit(n_cache_keys).cast("bigint").alias("cache_keys"),
        )

    return run_and_summarise(1).unionByName(run_and_summarise(2))


def summarise_logged_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caption all URLs and compute the outcome counts from that run's own task log."""
    log_dir = scratch_path(spark, "log")
    _prepare_run(spark, data_dir)(create_shared_cache(spark, data_dir), log_dir=log_dir)
    return run_summary(spark, log_dir)


def resume_caption_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per URL, captioning only the URLs that have no result in the task log."""
    results = bulk.resume_captioning(
        load_table(spark, data_dir, "url_metadata"),
        load_table(spark, data_dir, "task_log"),
        create_shared_cache(spark, data_dir),
        scratch_path(spark, "results"),
        build_bulk_setup(spark, data_dir),
    )
    return results.select("url", "origin", "outcome", "caption")


def retry_unavailable_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the URLs that were unavailable in earlier runs and return the results."""
    task_log = load_table(spark, data_dir, "task_log")
    return bulk.retry_unavailable(
        task_log,
        scratch_path(spark, "latest-results"),
        build_bulk_setup(spark, data_dir),
    )


def finish_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per URL after resuming and then retrying, with the digest of its current cache entry."""
    tables = load_table(spark, data_dir, "url_metadata"), load_table(
        spark, data_dir, "task_log"
    )
    cache_dir = create_shared_cache(spark, data_dir)
    results = bulk.finish_collection(
        *tables,
        cache_dir,
        scratch_path(spark, "results"),
        build_bulk_setup(spark, data_dir),
    )
    digests = (
        shared_cache(spark, cache_dir)
        .read()
        .select("cache_key", digest("content").alias("cached_sha256"))
    )
    with_digests = lookup_join(
        validate_url_tasks(results), store(digests, "digests"), "cache_key"
    )
    return with_digests.select("url", "origin", "outcome", "caption", "cached_sha256")
