"""Queries on upload requests, from file validation to captioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from captionmill.functions.filenames import safe_filename
from captionmill.operators import uploads
from captionmill.plans.uploads import UploadStore, record_upload_audit
from captionmill.queries.inputs import load_phrase_captioner
from captionmill.sources.catalog import load_table
from captionmill.sources.scratch import scratch_path


def _load_requests_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "upload_requests"), load_table(
        spark, data_dir, "upload_files"
    )


def screen_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file, returning ``accepted`` or the reason it is skipped."""
    return uploads.validate_files(load_table(spark, data_dir, "upload_files")).select(
        "request_id", "part_no", "verdict"
    )


def admit_upload_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, returning its job's task count or the rejection reason."""
    return uploads.validate_requests(*_load_requests_and_files(spark, data_dir)).drop(
        "received_at"
    )


def safe_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise each uploaded file's name for storage and display."""
    files = load_table(spark, data_dir, "upload_files")
    return files.select(
        "request_id", "part_no", safe_filename(col("filename")).alias("safe_name")
    )


def caption_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caption all admitted requests, store the tasks, jobs and rejections, and return the tasks."""
    store = UploadStore(spark, scratch_path(spark, "uploads"))
    store.process(
        *_load_requests_and_files(spark, data_dir),
        load_phrase_captioner(spark, data_dir),
    )
    return store.tasks.read()


def upload_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return the audit log of upload requests and their skipped files."""
    return record_upload_audit(
        *_load_requests_and_files(spark, data_dir), scratch_path(spark, "upload-audit")
    )


def upload_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate upload traffic and rejections by hour."""
    return uploads.aggregate_traffic_by_hour(
        uploads.validate_requests(*_load_requests_and_files(spark, data_dir))
    )
