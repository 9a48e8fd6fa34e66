"""Load query inputs, such as the web client, cache and model, from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from captionmill.imaging.models import PhraseModel
from captionmill.operators.cache import newest_copies
from captionmill.operators.captioning import BulkSetup
from captionmill.operators.images import Captioner
from captionmill.plans.cache import import_worker_caches
from captionmill.sources.catalog import load_table, table_path
from captionmill.sources.scratch import scratch_path
from captionmill.sources.web import RecordedWeb


def recorded_web(spark: SparkSession, data_dir: str) -> RecordedWeb:
    return RecordedWeb(load_table(spark, data_dir, "web_responses"))


def load_phrase_captioner(spark: SparkSession, data_dir: str) -> Captioner:
    return Captioner(
        PhraseModel.stored_at(spark, table_path(data_dir, "caption_model"))
    )


def build_bulk_setup(spark: SparkSession, data_dir: str) -> BulkSetup:
    return BulkSetup(
        recorded_web(spark, data_dir), load_phrase_captioner(spark, data_dir)
    )


def load_latest_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_copies(load_table(spark, data_dir, "image_cache"))


def create_shared_cache(spark: SparkSession, data_dir: str) -> str:
    """Populate a shared cache in scratch space from the worker caches and return its directory."""
    cache_dir = scratch_path(spark, "cache")
    import_worker_caches(load_table(spark, data_dir, "image_cache"), cache_dir)
    return cache_dir


def metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metric samples without their ingestion timestamp, which is not part of the time series."""
    return load_table(spark, data_dir, "metric_samples").drop("received_at")
