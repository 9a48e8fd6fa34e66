"""Upload job state, reconstructed from the event log.

Events may be late, duplicated or arrive before their job, so they are ordered by event time, then by ``event_id``.
A job is defined by its earliest ``created`` event that lists files, with one task per file. A task's result is its
earliest ``finished`` or ``failed`` event. Failed tasks count as completed; cancelled tasks do not.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from captionmill.functions.clock import (
    MINUTE,
    micros,
    micros_between,
    period_index,
    seconds_between,
)
from captionmill.functions.labels import UPLOAD_LABELS, display_state, log_level
from captionmill.operators.grouping import first_per_key
from captionmill.operators.joins import lookup_join
from captionmill.operators.ordering import add_running_totals
from captionmill.sources.scratch import store

STALL_TIMEOUT = timedelta(minutes=10)
EVENT_ORDER = ("ts", "event_id")


def is_creation_event() -> Column:
    return (col("kind") == "created") & (size("filenames") > 0)


def is_result_event() -> Column:
    return col("kind").isin("finished", "failed") & (col("task_idx") >= 0)


def get_creation_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each job's earliest creation event as ``job_id, ts, event_id`` and ``columns``."""
    creations = events.filter(is_creation_event())
    return first_per_key(
        creations.select("job_id", *EVENT_ORDER, *columns), ["job_id"], EVENT_ORDER
    )


def get_result_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each task's earliest result event as ``job_id, task_idx, ts, event_id, failed`` and ``columns``."""
    results = events.filter(is_result_event())
    failed = (col("kind") == "failed").alias("failed")
    task_keys = ["job_id", "task_idx"]
    return first_per_key(
        results.select(*task_keys, *EVENT_ORDER, failed, *columns),
        task_keys,
        EVENT_ORDER,
    )


def _build_tasks(events: DataFrame, *result_columns: Column) -> DataFrame:
    """Return one row per task: ``task_idx, filename``, its job's ``created_at, total``, and ``done_at, failed`` if done."""
    jobs = get_creation_events(events, "filenames", size("filenames").alias("total"))
    tasks = jobs.select(
        "job_id",
        col("ts").alias("created_at"),
        "total",
        posexplode("filenames").alias("task_idx", "filename"),
    )
    results = (
        get_result_events(events, *result_columns)
        .withColumnRenamed("ts", "done_at")
        .drop("event_id")
    )
    return tasks.join(results, ["job_id", "task_idx"], "left")


def polls(events: DataFrame) -> DataFrame:
    """Return deduplicated results page requests as ``event_id, job_id, ts``."""
    return (
        events.filter(col("kind") == "polled")
        .select("event_id", "job_id", "ts")
        .distinct()
    )


def job_status() -> Column:
    return when(col("completed") == col("total"), "complete").otherwise("processing")


def _percent_done() -> Column:
    """Compute percent complete as the results page does: divide, multiply, then truncate, so 29 of 50 gives 57."""
    return floor(try_divide("completed", "total") * 100).cast("int")


def is_stalled(now: Column, timeout: timedelta = STALL_TIMEOUT) -> Column:
    """Return true for an unfinished job whose ``last_progress_at`` is more than ``timeout`` before ``now``."""
    return (col("completed") < col("total")) & (
        micros_between("last_progress_at", now) > micros(timeout)
    )


def get_task_results(events: DataFrame) -> DataFrame:
    """Join each job's file names to their ``result`` by position and add each task's display ``state``."""
    detail = coalesce("detail", lit(""))
    result = when(
        col("kind") == "failed", format_string(UPLOAD_LABELS["task"], detail)
    ).otherwise(detail)
    return _build_tasks(events, result.alias("result")).select(
        "job_id",
        "task_idx",
        "filename",
        "result",
        display_state(col("result")).alias("state"),
    )


def compute_job_progress(events: DataFrame) -> DataFrame:
    """Compute each job's counts, ``status``, percent ``progress``, ``last_progress_at`` and ``seconds`` to completion."""
    return _aggregate_progress(_build_tasks(events))


def _aggregate_progress(tasks: DataFrame) -> DataFrame:
    counts = tasks.groupBy("job_id", "created_at").agg(
        count("*").alias("total"),
        count("done_at").alias("completed"),
        count_if("failed").alias("failed"),
        F.max(greatest("created_at", "done_at")).alias("last_progress_at"),
    )
    seconds = when(
        job_status() == "complete", seconds_between("created_at", "last_progress_at")
    )
    return counts.withColumns(
        {"status": job_status(), "progress": _percent_done(), "seconds": seconds}
    )


def build_results_pages(events: DataFrame) -> DataFrame:
    """Build each job's results page: ``status, progress`` and the parallel arrays ``filenames, results``.

    Events are deduplicated to one per task first, so the arrays are no longer than the job's original file list.
    """
    sorted_tasks = sort_array(collect_list(struct("task_idx", "filename", "result")))
    jobs = (
        get_task_results(events)
        .groupBy("job_id")
        .agg(
            count("*").alias("total"),
            count("result").alias("completed"),
            sorted_tasks.alias("tasks"),
        )
    )
    return jobs.select(
        "job_id",
        job_status().alias("status"),
        _percent_done().alias("progress"),
        col("tasks.filename").alias("filenames"),
        col("tasks.result").alias("results"),
    )


def page_lines(events: DataFrame) -> DataFrame:
    """Return one results page row per task, with its ``state`` and ``caption`` and its job's counts and progress."""
    tasks = store(get_task_results(events), "page-lines")
    state = col("state")
    jobs = tasks.groupBy("job_id").agg(
        count("*").alias("total"),
        count("result").alias("completed"),
        count_if(state == "error").alias("errors"),
    )
    headers = jobs.select(
        "job_id",
        "total",
        "errors",
        job_status().alias("status"),
        _percent_done().alias("progress"),
    )
    with_caption = tasks.withColumn("caption", when(state == "caption", col("result")))
    return lookup_join(with_caption, store(headers, "page-heads"), "job_id", "inner")


def lookup_jobs(job_ids: DataFrame, jobs: DataFrame) -> DataFrame:
    """Left-join ``jobs`` on ``job_id`` and add a ``found`` flag."""
    return lookup_join(job_ids, jobs.withColumn("found", lit(True)), "job_id").fillna(
        {"found": False}
    )


def build_poll_responses(events: DataFrame) -> DataFrame:
    """Return the point-in-time job state for each results page request.

    Creations, results and polls are unioned into one timeline per job, with running task counts. Polls are never
    joined to results, so the cost of a large, frequently polled job scales with their sum rather than their product.
    """
    first_task_created_at = when(col("task_idx") == 0, col("created_at"))
    deltas = array(
        struct(
            first_task_created_at.alias("ts"), col("total"), lit(0).alias("completed")
        ),
        struct(
            col("done_at").alias("ts"), lit(0).alias("total"), lit(1).alias("completed")
        ),
    )
    changes = (
        _build_tasks(events)
        .select("job_id", inline(deltas))
        .filter(col("ts").isNotNull())
    )
    timeline = changes.unionByName(polls(events), allowMissingColumns=True)
    increments = {name: zeroifnull(name) for name in ("total", "completed")}
    running_totals = add_running_totals(
        timeline, ["job_id"], ["ts"], period_index("ts", MINUTE), increments
    )
    found = col("total") > 0
    return running_totals.filter(col("event_id").isNotNull()).select(
        "event_id",
        "job_id",
        found.alias("found"),
        when(found, col("completed")).alias("completed"),
        when(found, job_status()).alias("status"),
        when(found, _percent_done()).alias("progress"),
    )


def build_job_audit_entries(events: DataFrame) -> DataFrame:
    """Build audit log entries for submissions, failures, completions and polls, keyed by ``entry_id``."""

    def make_entry(event: str, ts: Column) -> Column:
        return struct(ts.alias("ts"), lit(event).alias("event"))

    completed_at = when(col("status") == "complete", col("last_progress_at"))
    job_entries = compute_job_progress(events).select(
        "job_id",
        inline(
            array(
                make_entry("tasks_submitted", col("created_at")),
                make_entry("job_complete", completed_at),
            )
        ),
    )
    failures = _build_tasks(events).filter("failed")
    task_entries = failures.select(
        "job_id",
        col("done_at").alias("ts"),
        lit("task_failed").alias("event"),
        "task_idx",
        "filename",
    )
    creations = get_creation_events(events).select(
        "job_id", col("ts").alias("created_at")
    )
    not_found_at = when(
        col("created_at").isNull() | (col("created_at") > col("ts")), col("ts")
    )
    poll_entries = lookup_join(polls(events), creations, "job_id").select(
        "job_id",
        "event_id",
        inline(
            array(
                make_entry("results_requested", col("ts")),
                make_entry("job_not_found", not_found_at),
            )
        ),
    )
    entries = job_entries.unionByName(
        task_entries, allowMissingColumns=True
    ).unionByName(poll_entries, allowMissingColumns=True)
    return entries.filter(col("ts").isNotNull()).select(
        concat_ws("/", "event", "task_idx", "event_id", "job_id").alias("entry_id"),
        "job_id",
        "ts",
        log_level(col("event")).alias("level"),
        "event",
        "task_idx",
        "filename",
    )


def find_stalled_tasks(
    events: DataFrame, timeout: timedelta = STALL_TIMEOUT
) -> DataFrame:
    """Return the ``cancelled`` or ``lost`` tasks of jobs with no progress within ``timeout`` of the latest event."""
    now = events.select(F.max("ts")).scalar()
    tasks = store(_build_tasks(events), "job-tasks")
    stalled = store(
        _aggregate_progress(tasks)
        .filter(is_stalled(now, timeout))
        .select("job_id", "last_progress_at"),
        "stalled-jobs",
    )
    unfinished_tasks = lookup_join(
        tasks.filter(col("done_at").isNull()), stalled, "job_id", "inner"
    )
    cancelled = (
        events.filter(col("kind") == "cancelled")
        .select("job_id", "task_idx", "kind")
        .distinct()
    )
    return unfinished_tasks.join(cancelled, ["job_id", "task_idx"], "left").select(
        "job_id",
        "task_idx",
        "filename",
        coalesce("kind", lit("lost")).alias("reason"),
        "last_progress_at",
    )
