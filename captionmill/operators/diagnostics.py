"""Failure and latency diagnostics for bulk runs, by host, error, URL, task and worker."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from captionmill.functions.clock import micros_between, period_index, seconds_between
from captionmill.functions.labels import (
    FINISHED_OUTCOMES,
    outcome_counts,
    parse_failure,
)
from captionmill.functions.urls import url_host
from captionmill.operators.grouping import first_per_key
from captionmill.operators.ordering import collapse_streaks
from captionmill.operators.pool import strip_urls
from captionmill.operators.runs import (
    distinct_tasks,
    finished,
    filter_successful_tasks,
    with_outcome,
)

# Time bucket size for partitioning a run's or URL's log rows, regardless of how many there are.
_BLOCK_DURATION = timedelta(seconds=10)

# Ordered from worst to best. A URL takes the best state it reached in any run.
_COVERAGE_STATES = ("untried", "pending", "failed", "captioned")


def compute_pool_coverage(metadata: DataFrame, task_log: DataFrame) -> DataFrame:
    """Count ``captioned``, ``failed``, ``pending`` and ``untried`` URLs by the first shard they appear in."""
    urls = first_per_key(
        strip_urls(metadata).select("url", "shard"), ["url"], ["shard"]
    )
    outcome = col("outcome")
    level = (
        when(outcome == "success", _COVERAGE_STATES.index("captioned"))
        .when(outcome == "pending", _COVERAGE_STATES.index("pending"))
        .otherwise(_COVERAGE_STATES.index("failed"))
    )
    url_levels = with_outcome(task_log).groupBy("url").agg(F.max(level).alias("level"))
    counts = [
        count_if(zeroifnull("level") == _COVERAGE_STATES.index(name)).alias(name)
        for name in reversed(_COVERAGE_STATES)
    ]
    return (
        urls.join(url_levels, "url", "left")
        .groupBy("shard")
        .agg(count("*").alias("n_urls"), *counts)
    )


def compute_host_availability(task_log: DataFrame) -> DataFrame:
    """Count each host's finished tasks by outcome, its URLs, and its ``dead_urls`` (unavailable on every attempt)."""
    per_url = (
        distinct_tasks(finished(task_log), "url", "outcome")
        .groupBy("url")
        .agg(count("*").alias("tasks"), *outcome_counts(FINISHED_OUTCOMES))
    )
    per_host = per_url.groupBy(url_host("url").alias("host")).agg(
        *[F.sum(name).alias(name) for name in ("tasks", *FINISHED_OUTCOMES)],
        count("*").alias("n_urls"),
        count_if(col("url_unavailable") == col("tasks")).alias("dead_urls"),
    )
    return per_host.withColumn(
        "unavailable_share", col("url_unavailable") / col("tasks")
    )


def summarise_errors(task_log: DataFrame) -> DataFrame:
    """Group failures by ``error_kind`` and ``detail``, with task, run and URL counts and first and last timestamps."""
    failed = with_outcome(finished(task_log)).filter(col("outcome") != "success")
    tasks = distinct_tasks(failed, "run_id", "url", "finished_at", "result")
    failure = parse_failure(col("result"))
    return tasks.groupBy(
        failure["error_kind"].alias("error_kind"), failure["detail"].alias("detail")
    ).agg(
        count("*").alias("tasks"),
        count_distinct("run_id").alias("n_runs"),
        count_distinct("url").alias("n_urls"),
        F.min("finished_at").alias("first_at"),
        F.max("finished_at").alias("last_at"),
    )


def detect_availability_changes(task_log: DataFrame) -> DataFrame:
    """Return the tasks at which a URL ``died`` or ``recovered``, with the length of the preceding ``streak``.

    Only ``success`` and ``url_unavailable`` outcomes indicate availability, so other tasks are ignored.
    """
    conclusive_tasks = with_outcome(finished(task_log)).filter(
        col("outcome").isin("success", "url_unavailable")
    )
    attempts = distinct_tasks(
        conclusive_tasks,
        "url",
        "finished_at",
        (col("outcome") == "success").alias("alive"),
    )
    streaks = collapse_streaks(
        attempts,
        ["url"],
        ["finished_at", "task_id"],
        period_index("finished_at", _BLOCK_DURATION),
        "alive",
    )
    return streaks.filter(col("next").isNotNull()).select(
        "next.task_id",
        "url",
        "next.finished_at",
        when(col("alive"), "died").otherwise("recovered").alias("change"),
        col("last.task_id").alias("previous_task_id"),
        col("length").alias("streak"),
    )


def find_slowest_tasks(task_log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each run's ``top_n`` slowest finished tasks. Spark applies the limit per partition before the shuffle."""
    seconds = seconds_between("submitted_at", "finished_at").alias("seconds")
    tasks = distinct_tasks(
        finished(task_log), "run_id", "url", "instance", "result", seconds
    )
    rank = row_number().over(
        Window.partitionBy("run_id").orderBy(desc("seconds"), "task_id")
    )
    ranked = tasks.select(
        "run_id", rank.alias("place"), "task_id", "url", "instance", "result", "seconds"
    )
    return ranked.filter(col("place") <= top_n)


def peak_tasks_in_flight(task_log: DataFrame) -> DataFrame:
    """Return each run's peak task concurrency and the time it was first reached.

    Runs a sweep line over submit and finish events separately for each time bucket, then combines the buckets using
    only their net change and local peak.
    """
    tasks = distinct_tasks(task_log, "run_id", "submitted_at", "finished_at")
    in_flight_delta = coalesce(
        col("finished_at") > col("submitted_at"), lit(True)
    ).cast("int")
    changes = array(
        struct(
            col("submitted_at").alias("ts"),
            in_flight_delta.alias("change"),
            lit(1).alias("tasks"),
        ),
        struct(
            col("finished_at").alias("ts"),
            (-in_flight_delta).alias("change"),
            lit(0).alias("tasks"),
        ),
    )
    sum_aggs = [F.sum("change").alias("change"), F.sum("tasks").alias("tasks")]
    deltas = (
        tasks.select("run_id", inline(changes))
        .filter(col("ts").isNotNull())
        .groupBy("run_id", "ts")
        .agg(*sum_aggs)
        .withColumn("block", period_index("ts", _BLOCK_DURATION))
    )
    peak_aggs = [
        F.max("level").alias("level"),
        min_by("ts", struct(-col("level"), "ts")).alias("ts"),
    ]
    block_window = Window.partitionBy("run_id", "block").orderBy("ts")
    blocks = (
        deltas.withColumn("level", F.sum("change").over(block_window))
        .groupBy("run_id", "block")
        .agg(*sum_aggs, *peak_aggs)
    )

    block_offset = F.sum("change").over(
        Window.partitionBy("run_id").orderBy("block")
    ) - col("change")
    runs = (
        blocks.withColumn("level", col("level") + block_offset)
        .groupBy("run_id")
        .agg(*sum_aggs, *peak_aggs)
    )
    return runs.select(
        "run_id",
        "tasks",
        col("level").alias("peak"),
        when(col("level") > 0, col("ts")).alias("peak_at"),
    )


def compute_worker_throughput(task_log: DataFrame) -> DataFrame:
    """Compute each worker's ``share`` of a run's tasks, mean successful task duration, and ratio to the run's mean."""
    success_micros = when(
        col("outcome") == "success", micros_between("submitted_at", "finished_at")
    )
    assigned_tasks = finished(task_log).filter(col("instance").isNotNull())
    worker_stats = (
        distinct_tasks(
            assigned_tasks, "run_id", "instance", success_micros.alias("micros")
        )
        .groupBy("run_id", "instance")
        .agg(
            count("*").alias("tasks"),
            count("micros").alias("success"),
            F.sum("micros").alias("micros"),
        )
    )
    run_window = Window.partitionBy("run_id")
    mean_micros = try_divide("micros", "success")
    run_mean_micros = try_divide(
        F.sum("micros").over(run_window), F.sum("success").over(run_window)
    )
    return worker_stats.select(
        "run_id",
        "instance",
        "tasks",
        "success",
        (col("tasks") / F.sum("tasks").over(run_window)).alias("share"),
        (mean_micros / 1e6).alias("mean_seconds"),
        try_divide(mean_micros, run_mean_micros).alias("slowdown"),
    )


def compute_latency_percentiles(task_log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p95 and p99 latency per run and outcome, using mergeable sketches with rank error ``1 / accuracy``."""
    seconds = seconds_between("submitted_at", "finished_at").alias("seconds")
    tasks = distinct_tasks(finished(task_log), "run_id", "outcome", seconds)
    quantiles = percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy)
    return tasks.groupBy("run_id", "outcome").agg(
        count("*").alias("n"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p95", "p99"))
        ],
    )


def find_frequent_captions(task_log: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return captions making up at least ``min_share`` of all successes, with their exact ``count`` and the ``total``.

    Frequent captions indicate placeholder images or repetitive model output.
    """
    counts = (
        distinct_tasks(
            filter_successful_tasks(task_log), col("result").alias("caption")
        )
        .groupBy("caption")
        .count()
    )
    with_total = counts.withColumn("total", counts.select(F.sum("count")).scalar())
    return with_total.filter(col("count") >= min_share * col("total"))
