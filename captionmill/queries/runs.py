"""Queries that produce summaries, reports and result files for past bulk runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, unix_seconds

from captionmill.functions import reports
from captionmill.operators import runs
from captionmill.plans import results
from captionmill.sources.catalog import load_table
from captionmill.sources.results_csv import read_results_csv, write_results_csv
from captionmill.sources.scratch import scratch_path


def _load_task_log_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "task_log"), load_table(
        spark, data_dir, "caption_runs"
    )


def classify_task_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each task's outcome as success, URL unavailable, other error or pending."""
    return runs.distinct_tasks(
        load_table(spark, data_dir, "task_log"), "run_id", "outcome"
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final task counts by outcome."""
    return runs.run_summary(*_load_task_log_and_runs(spark, data_dir))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's successful tasks per second and per hour of wall-clock time."""
    throughput = runs.compute_run_throughput(*_load_task_log_and_runs(spark, data_dir))
    return throughput.select("run_id", "success", "seconds", "per_sec", "per_hour")


def run_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's final report as text and return its duration and throughput lines."""
    run_stats = results.write_run_reports(
        *_load_task_log_and_runs(spark, data_dir), scratch_path(spark, "reports")
    )
    return run_stats.select(
        "run_id",
        reports.requested_line().alias("requested_line"),
        reports.actual_line().alias("actual_line"),
        reports.throughput_line().alias("throughput_line"),
    )


def run_progress_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's task counts, in-flight tasks and cumulative rate at 30-second intervals."""
    return runs.compute_progress_ticks(*_load_task_log_and_runs(spark, data_dir)).drop(
        "elapsed"
    )


def run_progress_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each run's progress log, with one line per 30-second interval."""
    ticks = runs.compute_progress_ticks(*_load_task_log_and_runs(spark, data_dir))
    return ticks.select("run_id", "t", reports.format_progress_line().alias("line"))


def progress_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's finished task count and ratio as text-format metrics, and return the values."""
    return results.publish_progress_gauges(
        load_table(spark, data_dir, "task_log"), scratch_path(spark, "gauges")
    )


def cut_at_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each run's tasks as of the end of its time budget."""
    snapshot = runs.snapshot_at_deadline(*_load_task_log_and_runs(spark, data_dir))
    return runs.distinct_tasks(snapshot, "run_id", "finished_at", "result", "outcome")


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of all runs to CSV and read them back."""
    path = scratch_path(spark, "results-csv")
    write_results_csv(
        runs.select_result_records(load_table(spark, data_dir, "task_log")), path
    )
    return read_results_csv(spark, path)


def merge_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the task log into one table in two chronological batches and return the best result per URL."""
    task_log = load_table(spark, data_dir, "task_log")
    table_dir = scratch_path(spark, "captions")
    submitted_seconds = unix_seconds("submitted_at")
    is_first_batch = submitted_seconds <= lit(
        task_log.select(avg(submitted_seconds)).first()[0]
    )
    for batch in (task_log.filter(is_first_batch), task_log.filter(~is_first_batch)):
        results.merge_run_results(batch, table_dir)
    return results.caption_table(spark, table_dir).read()


def publish_captioned_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the captioned collection by shard and read it back.

    Each metadata row has its best caption, or a status explaining why it has none.
    """
    tables = load_table(spark, data_dir, "url_metadata"), load_table(
        spark, data_dir, "task_log"
    )
    return results.publish_collection(*tables, scratch_path(spark, "collection"))
