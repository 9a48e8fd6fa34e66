"""Validation, admission and captioning of upload requests (``request_id, received_at, content_length``) and files."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    explode,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from captionmill.functions.clock import HOUR, floor_div, period_start
from captionmill.functions.filenames import (
    ALLOWED_EXTENSIONS,
    has_allowed_extension,
    derive_job_id,
    safe_filename,
)
from captionmill.functions.labels import UPLOAD_LABELS, log_level, result_label
from captionmill.operators.images import Captioner, generate_captions
from captionmill.operators.joins import lookup_join, filter_images_by_keys
from captionmill.operators.ordering import add_running_totals
from captionmill.sources.scratch import store

MAX_REQUEST_BYTES = 100 * 1024 * 1024

# Files are indexed in blocks of this many parts, which bounds the window partition size for large requests.
_PARTS_PER_BLOCK = 4096


@dataclass(frozen=True)
class UploadRules:
    extensions: Collection[str] = ALLOWED_EXTENSIONS
    max_request_bytes: int = MAX_REQUEST_BYTES


def validate_files(uploads: DataFrame, rules: UploadRules = UploadRules()) -> DataFrame:
    """Add each file's ``verdict``: ``unnamed``, ``type_not_allowed``, ``empty_file`` or ``accepted``.

    Only the original filename and the size are checked; the content is not inspected.
    """
    filename = col("filename")
    verdict = (
        when(filename.isNull() | (filename == ""), "unnamed")
        .when(~has_allowed_extension(filename, rules.extensions), "type_not_allowed")
        .when(col("size") > 0, "accepted")
        .otherwise("empty_file")
    )
    return uploads.withColumn("verdict", verdict)


def validate_requests(
    requests: DataFrame, uploads: DataFrame, rules: UploadRules = UploadRules()
) -> DataFrame:
    """Admit or reject each request.

    Returns ``request_id, received_at, n_files, request_bytes, reject_reason, total_tasks``. ``reject_reason`` is the
    first match among ``too_large``, ``no_file_part``, ``no_selection`` (the first file has no name, as when an empty
    form is submitted) and ``no_valid_files``, or null. A null ``content_length`` falls back to the total file size.
    """
    file_stats = (
        validate_files(uploads, rules)
        .groupBy("request_id")
        .agg(
            count("*").alias("n_files"),
            F.sum("size").alias("file_bytes"),
            count_if(col("verdict") == "accepted").alias("n_accepted"),
            min_by(col("verdict") == "unnamed", "part_no").alias("first_unnamed"),
        )
    )
    request_bytes = coalesce("content_length", "file_bytes", lit(0))
    reject_reason = (
        when(request_bytes > rules.max_request_bytes, "too_large")
        .when(col("n_files").isNull(), "no_file_part")
        .when(col("first_unnamed"), "no_selection")
        .when(col("n_accepted") == 0, "no_valid_files")
    )
    return requests.join(file_stats, "request_id", "left").select(
        "request_id",
        "received_at",
        zeroifnull("n_files").alias("n_files"),
        request_bytes.alias("request_bytes"),
        reject_reason.alias("reject_reason"),
        when(reject_reason.isNull(), col("n_accepted"))
        .otherwise(0)
        .alias("total_tasks"),
    )


def accepted_files(
    admissions: DataFrame, uploads: DataFrame, rules: UploadRules = UploadRules()
) -> DataFrame:
    """Materialize and return ``request_id, part_no, filename`` for the accepted files of admitted requests."""
    accepted = validate_files(uploads, rules).filter(col("verdict") == "accepted")
    admitted_ids = admissions.filter(col("reject_reason").isNull()).select("request_id")
    file_metadata = accepted.select("request_id", "part_no", "filename")
    return store(
        lookup_join(file_metadata, admitted_ids, "request_id", "semi"), "accepted-files"
    )


def get_skipped_files(
    admissions: DataFrame, uploads: DataFrame, rules: UploadRules = UploadRules()
) -> DataFrame:
    """Return the named files that were skipped, with their ``reason``, excluding requests rejected by an earlier check.

    Files of a disallowed type are reported under their original name, and empty files under their sanitized name.
    """
    verdict = col("verdict")
    name = col("filename")
    reject_reason = col("reject_reason")
    skipped = validate_files(uploads, rules).filter(
        verdict.isin("type_not_allowed", "empty_file")
    )
    eligible = admissions.filter(
        reject_reason.isNull() | (reject_reason == "no_valid_files")
    ).select("request_id", "received_at")
    return lookup_join(
        skipped.select("request_id", "part_no", name, verdict),
        eligible,
        "request_id",
        "inner",
    ).select(
        "request_id",
        "received_at",
        "part_no",
        when(verdict == "empty_file", safe_filename(name))
        .otherwise(name)
        .alias("filename"),
        verdict.alias("reason"),
    )


def with_task_index(accepted: DataFrame) -> DataFrame:
    """Add ``task_idx``, each file's zero-based index among its request's accepted files."""
    block = floor_div(col("part_no"), _PARTS_PER_BLOCK)
    indexed = add_running_totals(
        accepted, ["request_id"], ["part_no"], block, {"task_idx": lit(1)}
    )
    return indexed.withColumn("task_idx", (col("task_idx") - 1).cast("int"))


def caption_uploads(
    admissions: DataFrame,
    uploads: DataFrame,
    captioner: Captioner,
    rules: UploadRules = UploadRules(),
) -> DataFrame:
    """Return one captioned task per accepted file of an admitted request.

    Filenames and task indexes are processed separately from the image bytes, then joined to the captions.
    """
    accepted = accepted_files(admissions, uploads, rules)
    images = filter_images_by_keys(
        uploads.drop("filename"), accepted.select("request_id", "part_no")
    )
    captions = generate_captions(images, captioner, "empty_data")
    return (
        with_task_index(accepted)
        .join(captions, ["request_id", "part_no"])
        .select(
            "request_id",
            "task_idx",
            derive_job_id(col("request_id")).alias("job_id"),
            safe_filename(col("filename")).alias("filename"),
            "error_kind",
            "caption",
            result_label(
                col("caption"), col("error_kind"), col("error_detail"), UPLOAD_LABELS
            ).alias("result"),
        )
    )


def job_events(admissions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build a ``created`` event per job and a ``finished`` event per task, in the schema the ``jobs`` operators expect.

    ``event_id`` is a hash of the job ID and task index, so it is deterministic across reruns.
    """
    timed_tasks = lookup_join(
        tasks, admissions.select("request_id", "received_at"), "request_id", "inner"
    )
    filenames = sort_array(collect_list(struct("task_idx", "filename")))["filename"]
    created = timed_tasks.groupBy("job_id", col("received_at").alias("ts")).agg(
        filenames.alias("filenames")
    )
    finished_at = greatest("received_at", current_timestamp()).alias("ts")
    finished = timed_tasks.select(
        "job_id", finished_at, "task_idx", col("result").alias("detail")
    )
    kind = when(col("task_idx").isNull(), "created").otherwise("finished")
    events = created.unionByName(finished, allowMissingColumns=True)
    return events.withColumns(
        {"kind": kind, "event_id": xxhash64("job_id", "task_idx")}
    )


def build_request_outcomes(admissions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each request's ``status`` (``complete`` or the rejection reason) and its captions in task order."""
    task_summary = tasks.groupBy("request_id").agg(
        count("error_kind").alias("failed_tasks"),
        sort_array(collect_list(struct("task_idx", "caption")))["caption"].alias(
            "captions"
        ),
    )
    return admissions.join(task_summary, "request_id", "left").select(
        "request_id",
        coalesce("reject_reason", lit("complete")).alias("status"),
        "total_tasks",
        zeroifnull("failed_tasks").alias("failed_tasks"),
        coalesce("captions", array().cast("array<string>")).alias("captions"),
    )


def build_upload_audit_entries(
    admissions: DataFrame, uploads: DataFrame, rules: UploadRules = UploadRules()
) -> DataFrame:
    """Build audit log entries, keyed by ``entry_id``, for each request and each skipped file."""
    reject_reason = col("reject_reason")
    event = col("event")
    has_job_id = reject_reason.isNull() | ~reject_reason.isin(
        "too_large", "no_file_part"
    )
    event_names = array(
        lit("received"),
        when(has_job_id, "job_id_assigned"),
        coalesce(reject_reason, lit("tasks_submitted")),
    )
    request_events = admissions.withColumn(
        "event", explode(array_compact(event_names))
    ).select(
        "request_id",
        "received_at",
        event,
        when(event == "tasks_submitted", col("total_tasks")).alias("n_tasks"),
    )
    file_events = get_skipped_files(admissions, uploads, rules).withColumnRenamed(
        "reason", "event"
    )
    return request_events.unionByName(file_events, allowMissingColumns=True).select(
        concat_ws("/", "request_id", event, "part_no").alias("entry_id"),
        "request_id",
        col("received_at").alias("ts"),
        log_level(event).alias("level"),
        event,
        "part_no",
        "filename",
        "n_tasks",
    )


def aggregate_traffic_by_hour(admissions: DataFrame) -> DataFrame:
    """Aggregate requests, files, bytes and tasks by hour and ``verdict`` (``admitted`` or the rejection reason)."""
    return admissions.groupBy(
        period_start("received_at", HOUR).alias("hour_start"),
        coalesce("reject_reason", lit("admitted")).alias("verdict"),
    ).agg(
        count("*").alias("requests"),
        *[
            F.sum(name).alias(name)
            for name in ("n_files", "request_bytes", "total_tasks")
        ],
    )
