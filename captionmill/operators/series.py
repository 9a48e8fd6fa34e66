"""Time series operations on a regular grid of steps ``t``, the multiples of ``step`` since the epoch.

Samples have ``ts`` and ``value``; all other columns form the series key. A *reading* is a sample with a finite value.
Duplicates for a series and timestamp must have the same value; use ``deduplicate_by_max_value`` to ensure this.

Each step depends only on a fixed lookback window. Each series is therefore split into blocks of steps, readings just
before a block are replicated into it, and the blocks are processed independently, so no task sorts a whole series.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from captionmill.functions.clock import HOUR, MINUTE, ceil_div, floor_div, micros

STEP = timedelta(seconds=15)
LOOKBACK = timedelta(minutes=5)

# A block spans this many lookback windows, so about one in this many readings is replicated.
_WINDOWS_PER_BLOCK = 12


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. The result is never null."""
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def readings(samples_df: DataFrame) -> DataFrame:
    return samples_df.filter(is_finite(col("value")))


def get_series_key_columns(samples_df: DataFrame) -> list[str]:
    return [name for name in samples_df.columns if name not in ("ts", "value")]


def deduplicate_by_max_value(samples_df: DataFrame) -> DataFrame:
    """Keep the maximum finite value for each series and timestamp."""
    return (
        readings(samples_df)
        .groupBy(*get_series_key_columns(samples_df), "ts")
        .agg(F.max("value").alias("value"))
    )


def select_series(
    samples_df: DataFrame,
    metric: str,
    labels: Mapping[str, str] | None = None,
    duration: timedelta = HOUR,
    end: datetime | None = None,
) -> DataFrame:
    """Return the distinct samples of ``metric`` that match ``labels`` and fall in ``[end - duration, end]``.

    ``end`` defaults to the timestamp of the latest sample across all metrics.
    """
    if end is None:
        in_range = col("ts") >= samples_df.select(F.max("ts") - duration).scalar()
    else:
        in_range = col("ts").between(end - duration, end)
    selected_df = samples_df.filter((col("metric") == metric) & in_range)
    for name, value in (labels or {}).items():
        selected_df = selected_df.filter(col(name) == value)
    return selected_df.distinct()


def _explode_to_blocks(
    readings_df: DataFrame, step: timedelta, lookback: timedelta
) -> DataFrame:
    """Replicate each reading into every ``_block`` that has a step in ``[ts, ts + lookback)``.

    ``_first`` and ``_last`` are the indices of the first and last such steps that fall within that block.
    """
    steps_per_block = _WINDOWS_PER_BLOCK * -(-lookback // step)
    first_step = col("_first")
    last_step = col("_last")
    block = col("_block")
    step_ranges_df = readings_df.withColumns(
        {
            "_first": ceil_div(unix_micros("ts"), micros(step)),
            "_last": ceil_div(unix_micros("ts") + micros(lookback), micros(step)) - 1,
        }
    )
    blocks = when(
        first_step <= last_step,
        sequence(
            floor_div(first_step, steps_per_block),
            floor_div(last_step, steps_per_block),
        ),
    )
    return step_ranges_df.withColumn("_block", explode(blocks)).withColumns(
        {
            "_first": greatest(first_step, block * steps_per_block),
            "_last": least(last_step, (block + 1) * steps_per_block - 1),
        }
    )


def _explode_to_steps(readings_df: DataFrame, step: timedelta) -> DataFrame:
    """Explode each reading into one row per step ``t`` from ``_first`` to ``_last``."""
    step_indices = when(col("_first") <= col("_last"), sequence("_first", "_last"))
    exploded_df = readings_df.withColumn("t", explode(step_indices))
    return exploded_df.withColumn("t", timestamp_micros(col("t") * micros(step)))


def align_samples(
    samples_df: DataFrame, step: timedelta = STEP, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """As-of join to the grid: return each series' latest reading in ``(t - lookback, t]`` as ``t, sample_ts, value``."""
    series_keys = get_series_key_columns(samples_df)
    latest_per_step_df = (
        readings(samples_df)
        .groupBy(
            *series_keys, ceil_div(unix_micros("ts"), micros(step)).alias("_first")
        )
        .agg(F.max("ts").alias("ts"), max_by("value", "ts").alias("value"))
    )
    superseded_at = lead("_first").over(
        Window.partitionBy("_block", *series_keys).orderBy("ts")
    )
    valid_ranges_df = _explode_to_blocks(latest_per_step_df, step, lookback).withColumn(
        "_last", least("_last", superseded_at - 1)
    )
    return _explode_to_steps(valid_ranges_df, step).select(
        *series_keys, "t", col("ts").alias("sample_ts"), "value"
    )


def compute_series_ratio(
    aligned_df: DataFrame, numerator: str, denominator: str, group_by: list[str]
) -> DataFrame:
    """Divide one aligned metric by another at each step, matching on the ``group_by`` labels.

    Series with the same values for those labels are averaged first. Steps missing either metric are dropped, and a zero
    denominator gives a null ``ratio``.
    """
    operands = {"above": numerator, "below": denominator}
    means_df = (
        aligned_df.filter(col("metric").isin(numerator, denominator))
        .groupBy(*group_by, "t")
        .agg(
            *[
                avg(when(col("metric") == metric, col("value"))).alias(alias)
                for alias, metric in operands.items()
            ]
        )
    )
    matched_df = means_df.filter(col("above").isNotNull() & col("below").isNotNull())
    return matched_df.select(
        *group_by, "t", try_divide("above", "below").alias("ratio")
    )


def compute_counter_rate(
    samples_df: DataFrame, step: timedelta = STEP, lookback: timedelta = MINUTE
) -> DataFrame:
    """Compute each counter's ``increase`` and per-second ``rate`` over its ``n`` readings in ``(t - lookback, t]``.

    A decrease is treated as a counter reset. For the rate, the increase is extrapolated to the range boundaries, but
    only by half a sampling interval where the series appears to start or end, and never back past the time when the
    counter would have been zero. Steps with fewer than two readings are omitted.
    """
    series_keys = get_series_key_columns(samples_df)
    block_window = Window.partitionBy("_block", *series_keys).orderBy("ts")
    prev_value = lag("value").over(block_window)
    lagged_df = _explode_to_blocks(
        readings(samples_df).distinct(), step, lookback
    ).withColumns(
        {
            "lost": when(col("value") < prev_value, prev_value),
            "previous_ts": lag("ts").over(block_window),
        }
    )
    range_start = unix_micros("t") - micros(lookback)
    reset_correction = when(unix_micros("previous_ts") > range_start, col("lost"))
    # Including the block in the grouping key lets Spark reuse the window's partitioning.
    range_stats_df = (
        _explode_to_steps(lagged_df, step)
        .groupBy("_block", *series_keys, "t")
        .agg(
            count("*").cast("int").alias("n"),
            F.min(unix_micros("ts")).alias("first_micros"),
            F.max(unix_micros("ts")).alias("last_micros"),
            min_by("value", "ts").alias("first_value"),
            max_by("value", "ts").alias("last_value"),
            zeroifnull(F.sum(reset_correction)).alias("lost"),
        )
        .filter(col("n") >= 2)
    )

    increase = col("last_value") - col("first_value") + col("lost")
    sampled_seconds = (col("last_micros") - col("first_micros")) / 1e6
    avg_interval = sampled_seconds / (col("n") - 1)

    def get_extrapolation_seconds(micros_to_boundary: Column) -> Column:
        seconds = micros_to_boundary / 1e6
        return when(seconds >= 1.1 * avg_interval, avg_interval / 2).otherwise(seconds)

    first_value = col("first_value")
    seconds_since_zero = when(
        (increase > 0) & (first_value >= 0),
        try_divide(sampled_seconds * first_value, increase),
    )
    seconds_before = least(
        get_extrapolation_seconds(col("first_micros") - range_start), seconds_since_zero
    )
    seconds_after = get_extrapolation_seconds(unix_micros("t") - col("last_micros"))
    rate = (
        increase
        * (sampled_seconds + seconds_before + seconds_after)
        / sampled_seconds
        / lookback.total_seconds()
    )
    return range_stats_df.select(
        *series_keys, "t", "n", increase.alias("increase"), rate.alias("rate")
    )
