"""Resource utilisation and machine capacity estimates for bulk runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from captionmill.functions.clock import (
    MINUTE,
    ceil_div,
    floor_div,
    micros,
    period_end,
    period_index,
)
from captionmill.operators.joins import lookup_join
from captionmill.operators.runs import distinct_tasks, filter_successful_tasks
from captionmill.operators.series import LOOKBACK, STEP
from captionmill.operators.usage import cpu_usage, compute_usage_panels
from captionmill.sources.scratch import store

_STEPS_PER_CELL = 40


def _aggregate_usage_cells(samples: DataFrame) -> DataFrame:
    """Aggregate usage into single-step and wide *cells*: time buckets of ``width`` steps from step ``start``."""
    step = period_index("t", STEP)
    cpu, ram = (when(col("panel") == panel, col("pct")) for panel in ("cpu", "ram"))
    return (
        compute_usage_panels(samples)
        .filter(col("pct").isNotNull())
        .withColumn("width", explode(lit([1, _STEPS_PER_CELL])))
        .groupBy("instance", "width", (step - pmod(step, col("width"))).alias("start"))
        .agg(
            F.sum(cpu).alias("cpu_sum"),
            count(cpu).alias("cpu_steps"),
            F.max(ram).alias("ram_peak"),
        )
    )


def _cells_covering(begin: Column, end: Column) -> Column:
    """Return the cells covering steps ``[begin, end)``: wide cells where they fit, single-step cells at the edges."""

    def build_cells(first: Column, stop: Column, width: int) -> Column:
        starts = when(
            first < stop, sequence(first, stop - 1, lit(width).cast("bigint"))
        ).otherwise(array())
        return transform(
            starts,
            lambda start: struct(lit(width).alias("width"), start.alias("start")),
        )

    wide_begin = least(ceil_div(begin, _STEPS_PER_CELL) * _STEPS_PER_CELL, end)
    wide_end = greatest(floor_div(end, _STEPS_PER_CELL) * _STEPS_PER_CELL, wide_begin)
    return concat(
        build_cells(begin, wide_begin, 1),
        build_cells(wide_begin, wide_end, _STEPS_PER_CELL),
        build_cells(wide_end, end, 1),
    )


def run_utilisation(
    runs: DataFrame, task_log: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute each run's success count and the mean CPU and peak RAM usage of its machines during the run.

    A killed run is treated as ending at its last result. The range join between run intervals and steps is implemented
    as an equi-join on pre-aggregated time buckets, which avoids a per-machine cross join of runs and steps.
    """
    tasks = distinct_tasks(
        task_log,
        "run_id",
        "instance",
        "finished_at",
        (col("outcome") == "success").alias("ok"),
    )
    machine_stats = tasks.groupBy("run_id", "instance").agg(
        count_if("ok").alias("success"), F.max("finished_at").alias("finished_at")
    )
    ended_at = coalesce(
        "ended_at", F.max("finished_at").over(Window.partitionBy("run_id"))
    )
    run_intervals = store(
        runs.join(machine_stats, "run_id", "left").withColumn("ended_at", ended_at),
        "stints",
    )

    monitored = samples.groupBy("instance").agg(
        F.min("ts").alias("since"), (F.max("ts") + LOOKBACK).alias("until")
    )
    begin = ceil_div(unix_micros(greatest("started_at", "since")), micros(STEP))
    end = period_index(least("ended_at", "until"), STEP) + 1
    overlaps = lookup_join(
        run_intervals, store(monitored, "watched-machines"), "instance"
    ).withColumns(
        {
            "begin": begin,
            "end": when(isnotnull("ended_at") & isnotnull("until"), end).otherwise(
                begin
            ),
        }
    )
    run_cells = overlaps.select(
        "run_id",
        "instance",
        "success",
        inline_outer(_cells_covering(col("begin"), col("end"))),
    )
    aggs = [
        F.sum("cpu_sum").alias("cpu_sum"),
        F.sum("cpu_steps").alias("cpu_steps"),
        F.max("ram_peak").alias("ram"),
    ]
    per_machine = (
        run_cells.join(
            _aggregate_usage_cells(samples), ["instance", "width", "start"], "left"
        )
        .groupBy("run_id", "instance", "success")
        .agg(*aggs)
    )
    return per_machine.groupBy("run_id").agg(
        zeroifnull(F.sum("success")).alias("success"),
        count("instance").alias("machines"),
        count("cpu_steps").alias("monitored"),
        try_divide(F.sum("cpu_sum"), F.sum("cpu_steps")).alias("mean_cpu_pct"),
        F.max("ram").alias("peak_ram_pct"),
    )


def estimate_machine_capacity(task_log: DataFrame, samples: DataFrame) -> DataFrame:
    """Regress each machine's CPU usage on its successes per minute, and extrapolate to 100% CPU as ``max_per_hour``.

    Machines with constant throughput are omitted because the regression is undefined.
    """
    successes = distinct_tasks(
        filter_successful_tasks(task_log),
        "instance",
        period_end("finished_at", MINUTE).alias("t"),
    )
    points = cpu_usage(samples, MINUTE).join(
        successes.groupBy("instance", "t").count(), ["instance", "t"], "left"
    )
    per_minute = zeroifnull("count")
    regressions = points.groupBy("instance").agg(
        count("*").alias("n_points"),
        regr_slope("pct", per_minute).alias("slope"),
        regr_intercept("pct", per_minute).alias("intercept"),
        (F.min(per_minute) < F.max(per_minute)).alias("varies"),
    )
    max_per_hour = when(
        F.round("slope", 6) > 0, try_divide(60 * (100 - col("intercept")), "slope")
    )
    return (
        regressions.filter("varies")
        .drop("varies")
        .withColumn("max_per_hour", max_per_hour)
    )
