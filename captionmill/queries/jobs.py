"""Queries that derive upload job state from job events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from captionmill.operators import jobs
from captionmill.plans.uploads import rebuild_job_store, record_job_audit
from captionmill.sources.catalog import load_table
from captionmill.sources.scratch import scratch_path


def job_task_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's filename, result and display state."""
    return jobs.get_task_results(load_table(spark, data_dir, "job_events"))


def job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's task counts, status, percent complete and time to completion."""
    return jobs.compute_job_progress(load_table(spark, data_dir, "job_events")).drop(
        "created_at", "last_progress_at"
    )


def job_results_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the job store from the events and return each job's results page."""
    return rebuild_job_store(
        load_table(spark, data_dir, "job_events"), scratch_path(spark, "job-store")
    )


def answer_job_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the point-in-time response to each results page request."""
    return jobs.build_poll_responses(load_table(spark, data_dir, "job_events"))


def lookup_polled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polled job ID with its poll count and, if the job exists, its current status."""
    events = load_table(spark, data_dir, "job_events")
    poll_counts = jobs.polls(events).groupBy("job_id").agg(count("*").alias("polls"))
    job_statuses = jobs.compute_job_progress(events).select("job_id", "status")
    return jobs.lookup_jobs(poll_counts, job_statuses).select(
        "job_id", "polls", "found", "status"
    )


def job_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of job submissions, failures, completions and page requests."""
    return record_job_audit(
        load_table(spark, data_dir, "job_events"), scratch_path(spark, "job-audit")
    )


def stalled_job_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stalled tasks to resubmit, whose jobs would otherwise stay in processing indefinitely."""
    return jobs.find_stalled_tasks(load_table(spark, data_dir, "job_events"))
