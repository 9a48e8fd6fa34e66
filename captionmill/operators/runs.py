"""Outcome counts, throughput and progress of bulk runs, computed from the task log and the runs table.

The log has at-least-once delivery, so it may contain duplicates. Each operator selects only the columns it needs
before deduplicating, so URLs and captions are rarely shuffled.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from captionmill.functions.clock import (
    HOUR,
    floor_div,
    micros,
    micros_between,
    descending_time_key,
    seconds_between,
)
from captionmill.functions.labels import (
    FINISHED_OUTCOMES,
    OUTCOMES,
    outcome_counts,
    task_outcome,
)
from captionmill.functions.text import is_blank, strip_text
from captionmill.operators.grouping import first_per_key
from captionmill.operators.joins import lookup_join
from captionmill.operators.pool import drop_blank_urls, validate_url_tasks
from captionmill.sources.scratch import store

PROGRESS_INTERVAL = timedelta(seconds=30)
PROGRESS_COUNTS = ("submitted", *FINISHED_OUTCOMES)

_TICKS_PER_ARRAY = 10_000


def with_outcome(task_log_df: DataFrame) -> DataFrame:
    """Add ``outcome``: ``success``, ``url_unavailable``, ``other_error`` or ``pending``."""
    return task_log_df.withColumn(
        "outcome", task_outcome(col("finished_at"), col("url"), col("result"))
    )


def distinct_tasks(task_log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per task with ``task_id`` and the given ``columns``, which may reference ``outcome``."""
    return with_outcome(task_log_df).select("task_id", *columns).distinct()


def finished(task_log_df: DataFrame) -> DataFrame:
    return task_log_df.filter(col("finished_at").isNotNull())


def filter_successful_tasks(task_log_df: DataFrame) -> DataFrame:
    return with_outcome(finished(task_log_df)).filter(col("outcome") == "success")


def run_summary(task_log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Count ``submitted`` tasks and each outcome per run, for runs that appear in either table."""
    tasks_df = distinct_tasks(task_log_df, "run_id", "outcome").unionByName(
        runs_df.select("run_id"), allowMissingColumns=True
    )
    return tasks_df.groupBy("run_id").agg(
        count("outcome").alias("submitted"), *outcome_counts()
    )


def with_throughput(counts_df: DataFrame) -> DataFrame:
    """Add ``per_sec`` and ``per_hour`` from ``success`` and ``seconds``; null unless ``seconds`` is positive."""
    per_sec = when(col("seconds") > 0, try_divide("success", "seconds"))
    return counts_df.withColumns({"per_sec": per_sec, "per_hour": per_sec * 3600})


def compute_run_throughput(task_log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add task counts, wall-clock duration in ``seconds`` and successful-task throughput to each row of ``runs_df``."""
    counts_df = runs_df.join(
        run_summary(task_log_df, runs_df.limit(0)), "run_id", "left"
    ).fillna(0, ["submitted", *OUTCOMES])
    return with_throughput(
        counts_df.withColumn("seconds", seconds_between("started_at", "ended_at"))
    )


def compute_progress_gauges(task_log_df: DataFrame) -> DataFrame:
    """Return the count and fraction of finished tasks per run, regardless of outcome."""
    tasks_df = distinct_tasks(
        task_log_df, "run_id", col("finished_at").isNotNull().alias("done")
    )
    return tasks_df.groupBy("run_id").agg(
        count_if("done").alias("progression_number"),
        (count_if("done") / count("*")).alias("progression_ratio"),
    )


def to_progress_events(tasks_df: DataFrame) -> DataFrame:
    """Explode each task into ``ts, outcome`` events: a ``submitted`` event, and a completion event if it finished."""
    events = array(
        struct(col("submitted_at").alias("ts"), lit("submitted").alias("outcome")),
        struct(col("finished_at").alias("ts"), col("outcome")),
    )
    return tasks_df.select("task_id", "run_id", inline(events)).filter(
        col("ts").isNotNull()
    )


def tasks_in_flight() -> Column:
    """Return submitted minus finished tasks, computed from the ``PROGRESS_COUNTS`` columns."""
    return (
        col("submitted") - col("success") - col("url_unavailable") - col("other_error")
    )


def compute_progress_ticks(
    task_log_df: DataFrame, runs_df: DataFrame, interval: timedelta = PROGRESS_INTERVAL
) -> DataFrame:
    """Compute each run's progress at every ``interval`` from its start through the first tick after its last event.

    A tick ``t`` counts the events strictly before it; ``rate`` is successes per ``elapsed`` second. Events are
    aggregated per tick before the running sums, so the window size scales with run duration rather than task count.
    """
    events_df = to_progress_events(
        distinct_tasks(task_log_df, "run_id", "submitted_at", "finished_at", "outcome")
    )
    run_events_df = lookup_join(
        events_df, runs_df.select("run_id", "started_at"), "run_id", "inner"
    )
    next_tick = greatest(
        floor_div(micros_between("started_at", "ts"), micros(interval)) + 1, lit(1)
    )
    tick_counts_df = run_events_df.groupBy(
        "run_id", "started_at", next_tick.alias("tick")
    ).agg(*outcome_counts(PROGRESS_COUNTS))

    run_window = Window.partitionBy("run_id").orderBy("tick")
    totals_df = tick_counts_df.withColumns(
        {
            **{name: F.sum(name).over(run_window) for name in PROGRESS_COUNTS},
            "first_quiet_tick": when(
                lag("tick").over(run_window).isNull(), 1
            ).otherwise(col("tick")),
            "last_quiet_tick": coalesce(lead("tick").over(run_window) - 1, "tick"),
        }
    )
    # Forward-fill ticks without events. Exploding in two steps keeps array sizes bounded however long the gap is.
    chunk_starts = sequence(
        "first_quiet_tick", "last_quiet_tick", lit(_TICKS_PER_ARRAY)
    )
    chunk_ticks = sequence(
        "stretch", least(col("stretch") + _TICKS_PER_ARRAY - 1, "last_quiet_tick")
    )
    ticks_df = totals_df.withColumnRenamed("tick", "busy_tick").withColumn(
        "stretch", explode(chunk_starts)
    )
    has_started = (col("tick") >= col("busy_tick")).cast("int")
    ticks_df = ticks_df.withColumn("tick", explode(chunk_ticks)).withColumns(
        {name: col(name) * has_started for name in PROGRESS_COUNTS}
    )
    elapsed = col("tick") * interval.total_seconds()
    return ticks_df.select(
        "run_id",
        timestamp_micros(
            unix_micros("started_at") + col("tick") * micros(interval)
        ).alias("t"),
        *PROGRESS_COUNTS,
        tasks_in_flight().alias("active"),
        (col("success") / elapsed).alias("rate"),
        elapsed.alias("elapsed"),
    )


def snapshot_at_deadline(task_log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the log as of the end of each run's time budget, dropping later tasks and nulling later results."""
    budgets_df = runs_df.select(
        "run_id",
        "started_at",
        F.round(col("budget_hours") * micros(HOUR)).alias("budget_micros"),
    )

    def is_before_deadline(ts_col: str) -> Column:
        return micros_between("started_at", ts_col) < col("budget_micros")

    submitted_df = lookup_join(task_log_df, budgets_df, "run_id", "inner").filter(
        is_before_deadline("submitted_at")
    )
    masked_cols = {
        name: when(is_before_deadline("finished_at"), col(name))
        for name in ("finished_at", "result")
    }
    return submitted_df.withColumns(masked_cols).select(*task_log_df.columns)


def select_result_records(task_log_df: DataFrame) -> DataFrame:
    """Return ``task_id, run_id, image_id, result`` for each task that belongs in a results file."""
    results_df = drop_blank_urls(finished(task_log_df)).filter(
        col("result").isNotNull()
    )
    return distinct_tasks(
        validate_url_tasks(results_df), "run_id", "image_id", "result"
    )


def latest_first_order() -> list[Column]:
    """Return sort keys that order finished tasks from latest to earliest."""
    return [descending_time_key("finished_at"), bitwise_not("task_id")]


def best_first_order() -> list[Column]:
    """Return sort keys that order finished tasks with successes first, then from latest to earliest."""
    return [col("outcome") != "success", *latest_first_order()]


def select_url_results(task_log_df: DataFrame) -> DataFrame:
    """Return finished tasks with a non-blank URL, as candidates for a table with one result per URL."""
    candidates_df = with_outcome(finished(task_log_df).filter(~is_blank("url")))
    return candidates_df.select(
        "url", "task_id", "run_id", "finished_at", "result", "outcome"
    )


def latest_results(task_log_df: DataFrame) -> DataFrame:
    """Return ``url, result`` from each URL's latest task with a non-null result, including failure labels."""
    results_df = (
        select_url_results(task_log_df)
        .filter(col("result").isNotNull())
        .drop("run_id", "outcome")
    )
    return first_per_key(results_df, ["url"], latest_first_order()).select(
        "url", "result"
    )


def join_best_captions(metadata_df: DataFrame, task_log_df: DataFrame) -> DataFrame:
    """Join each metadata row to its URL's best task, adding ``status``, ``caption``, ``run_id`` and ``finished_at``.

    The status is that task's outcome, or the reason no finished task exists: ``no_url``, ``untried`` or ``pending``.
    """
    tasks_df = with_outcome(task_log_df).select(
        "url", "task_id", "run_id", "finished_at", "result", "outcome"
    )
    is_pending = col("outcome") == "pending"
    best_df = first_per_key(
        tasks_df.filter(~is_blank("url")), ["url"], [is_pending, *best_first_order()]
    )
    keyed_df = metadata_df.withColumn("stripped", strip_text("url"))
    return lookup_join(
        keyed_df,
        store(best_df.withColumnRenamed("url", "stripped"), "best-tasks"),
        "stripped",
    ).select(
        *metadata_df.columns,
        when(is_blank("url"), "no_url")
        .otherwise(coalesce("outcome", lit("untried")))
        .alias("status"),
        when(col("outcome") == "success", col("result")).alias("caption"),
        when(~is_pending, col("run_id")).alias("run_id"),
        "finished_at",
    )
