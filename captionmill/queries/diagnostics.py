"""Task log diagnostics for hosts, errors, stragglers and workers, plus predictions from models trained on the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from captionmill.operators import diagnostics, forecasts
from captionmill.operators.pool import distinct_urls
from captionmill.queries.inputs import recorded_web
from captionmill.sources.catalog import load_table
from captionmill.sources.scratch import scratch_path, store
from captionmill.sources.url_lists import write_url_list
from captionmill.sources.web import no_body


def pool_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shard's captioned, failed, pending and untried URLs across all runs."""
    metadata = load_table(spark, data_dir, "url_metadata")
    return diagnostics.compute_pool_coverage(
        metadata, load_table(spark, data_dir, "task_log")
    )


def host_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL unavailability rate for each image host."""
    return diagnostics.compute_host_availability(
        load_table(spark, data_dir, "task_log")
    )


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise task failures by error kind and cause."""
    return diagnostics.summarise_errors(load_table(spark, data_dir, "task_log"))


def url_availability_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts at which a URL became unavailable or recovered."""
    return diagnostics.detect_availability_changes(
        load_table(spark, data_dir, "task_log")
    )


def slowest_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest tasks of each run."""
    return diagnostics.find_slowest_tasks(load_table(spark, data_dir, "task_log"))


def peak_tasks_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's peak task concurrency, to check that it saturated the cluster."""
    return diagnostics.peak_tasks_in_flight(load_table(spark, data_dir, "task_log"))


def worker_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's workers by task count and mean duration of successful tasks."""
    return diagnostics.compute_worker_throughput(
        load_table(spark, data_dir, "task_log")
    )


def task_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail task latencies per run and outcome."""
    return diagnostics.compute_latency_percentiles(
        load_table(spark, data_dir, "task_log")
    )


def frequent_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently generated captions."""
    caption_counts = diagnostics.find_frequent_captions(
        load_table(spark, data_dir, "task_log")
    )
    return caption_counts.withColumnRenamed("count", "est_count")


def predict_url_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each untried URL's probability of being unavailable, with the actual request outcome in ``fails``."""
    task_log = load_table(spark, data_dir, "task_log")
    untried = forecasts.untried_urls(
        distinct_urls(load_table(spark, data_dir, "url_metadata")), task_log
    )
    scored = forecasts.predict_availability(
        forecasts.train_availability_model(task_log), untried
    )
    responses = recorded_web(spark, data_dir).fetch(scored, keep=no_body)
    return responses.select(
        "url", "p_unavailable", col("error_kind").isNotNull().alias("fails")
    )


def prioritise_untried_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the list of untried URLs in descending order of predicted availability."""
    task_log = load_table(spark, data_dir, "task_log")
    untried = forecasts.untried_urls(
        distinct_urls(load_table(spark, data_dir, "url_metadata")), task_log
    )
    ranked = forecasts.rank_by_availability(
        forecasts.train_availability_model(task_log), untried
    )
    write_url_list(ranked, scratch_path(spark, "urls"), is_sorted=True)
    return ranked


def predict_task_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted durations for the last 20% of each run's successful tasks, training on the rest."""
    tasks = store(
        forecasts.build_task_duration_dataset(load_table(spark, data_dir, "task_log")),
        "split-tasks",
    )
    model = forecasts.train_task_duration_model(tasks.filter(~col("held_out")))
    predictions = model.score(tasks.filter("held_out"), "predicted_seconds")
    return predictions.select("task_id", "run_id", "seconds", "predicted_seconds")
