"""CPU and memory usage per machine, computed from samples with at least ``metric, instance, mode, ts, value``.

Overload episodes and outages are detected in two passes. The first is partitioned by time block. Boundary rows then
get a null ``block``, which groups them per machine for the second pass, so no task sorts a machine's full history.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    lag,
    lead,
    lit,
    when,
)

from captionmill.functions.clock import (
    HOUR,
    micros,
    micros_between,
    period_index,
    period_start,
    seconds_between,
)
from captionmill.functions.labels import CRITICAL_THRESHOLD_PCT, threshold_band
from captionmill.operators.series import (
    STEP,
    align_samples,
    compute_counter_rate,
    readings,
    get_series_key_columns,
    compute_series_ratio,
)

# Metric names as published by the node exporters.
CPU_SECONDS = "node_cpu_seconds_total"
MEMORY_AVAILABLE = "node_memory_MemAvailable_bytes"
MEMORY_TOTAL = "node_memory_MemTotal_bytes"

# Three missed samples.
MIN_OUTAGE = timedelta(seconds=15)

_BLOCK_DURATION = HOUR


def filter_cpu_counters(samples: DataFrame) -> DataFrame:
    return samples.filter(col("metric") == CPU_SECONDS).drop("metric")


def filter_panel_samples(samples: DataFrame) -> DataFrame:
    """Return the readings required by the CPU and RAM panels."""
    metric = col("metric")
    is_idle_counter = (metric == CPU_SECONDS) & (col("mode") == "idle")
    return readings(samples).filter(
        is_idle_counter | metric.isin(MEMORY_AVAILABLE, MEMORY_TOTAL)
    )


def cpu_usage(
    samples: DataFrame,
    step: timedelta = STEP,
    critical_pct: float = CRITICAL_THRESHOLD_PCT,
) -> DataFrame:
    """Compute each machine's non-idle CPU percentage over the last minute as ``instance, t, n_series, pct, band``."""
    idle_counters = (
        filter_cpu_counters(samples).filter(col("mode") == "idle").drop("mode")
    )
    usage = (
        compute_counter_rate(idle_counters, step)
        .groupBy("instance", "t")
        .agg(
            count("*").cast("int").alias("n_series"),
            (100 - 100 * avg("rate")).alias("pct"),
        )
    )
    return usage.withColumn("band", threshold_band(col("pct"), critical_pct))


def memory_usage(
    samples: DataFrame,
    step: timedelta = STEP,
    critical_pct: float = CRITICAL_THRESHOLD_PCT,
) -> DataFrame:
    """Compute the percentage of each machine's memory that is unavailable as ``instance, t, pct, band``."""
    available = compute_series_ratio(
        align_samples(samples, step), MEMORY_AVAILABLE, MEMORY_TOTAL, ["instance"]
    )
    usage = available.select("instance", "t", (100 * (1 - col("ratio"))).alias("pct"))
    return usage.withColumn("band", threshold_band(col("pct"), critical_pct))


def compute_usage_panels(
    samples: DataFrame,
    step: timedelta = STEP,
    critical_pct: float = CRITICAL_THRESHOLD_PCT,
) -> DataFrame:
    """Compute the ``cpu`` and ``ram`` dashboard panels as ``panel, instance, t, pct, band``."""
    columns = ("instance", "t", "pct", "band")
    cpu = cpu_usage(samples, step, critical_pct).select(
        lit("cpu").alias("panel"), *columns
    )
    return cpu.unionByName(
        memory_usage(samples, step, critical_pct).select(
            lit("ram").alias("panel"), *columns
        )
    )


def pivot_panels(panels: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot ``pct`` to one row per ``instance`` and ``t``. ``columns`` maps each panel to its output column."""
    values = [
        F.max(when(col("panel") == panel, col("pct"))).alias(name)
        for panel, name in columns.items()
    ]
    return panels.groupBy("instance", "t").agg(*values)


def find_overload_episodes(panels: DataFrame, step: timedelta = STEP) -> DataFrame:
    """Find runs of consecutive steps in the ``red`` band for each panel and machine."""

    def merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
        # Gaps and islands: the step index minus the running count of red steps is constant within an episode.
        running_steps = F.sum("n_steps").over(
            Window.partitionBy("panel", "instance", "block").orderBy("last_t")
        )
        with_episode = intervals.withColumn(
            "episode", period_index("last_t", step) - running_steps
        )
        return with_episode.groupBy("panel", "instance", "block", "episode").agg(
            F.min("first_t").alias("first_t"),
            F.max("last_t").alias("last_t"),
            F.sum("n_steps").alias("n_steps"),
            F.max("peak_pct").alias("peak_pct"),
        )

    t, block = col("t"), col("block")
    critical_steps = panels.filter(col("band") == "red").withColumns(
        {
            "block": period_index(t, _BLOCK_DURATION),
            "first_t": t,
            "last_t": t,
            "n_steps": lit(1),
            "peak_pct": col("pct"),
        }
    )
    is_interior = period_index(col("first_t") - step, _BLOCK_DURATION) == period_index(
        col("last_t") + step, _BLOCK_DURATION
    )
    block_episodes = merge_adjacent_intervals(critical_steps).withColumn(
        "block", when(is_interior, block)
    )
    return merge_adjacent_intervals(block_episodes).drop("block", "episode")


def compute_hourly_rollup(panels: DataFrame) -> DataFrame:
    """Aggregate each panel by hour for each ``scope``: ``machine`` and ``fleet`` (with an empty ``instance``)."""
    steps = panels.filter(col("pct").isNotNull()).withColumn(
        "hour_start", period_start("t", HOUR)
    )
    fleet_keys = ["panel", "hour_start"]
    machine_keys = ["panel", "hour_start", "instance"]
    aggregations = {
        "n_steps": count("*"),
        "red_steps": count_if(col("band") == "red"),
        "mean_pct": avg("pct"),
        "max_pct": F.max("pct"),
    }
    rollup = steps.groupingSets([machine_keys, fleet_keys], *machine_keys).agg(
        when(grouping("instance") == 1, "fleet").otherwise("machine").alias("scope"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    return rollup.select(
        *fleet_keys,
        "scope",
        coalesce("instance", lit("")).alias("instance"),
        *aggregations,
    )


def _find_gaps(samples: DataFrame, min_gap: timedelta) -> DataFrame:
    """Return ``instance, last_seen, back_at`` for each pair of consecutive reading times at least ``min_gap`` apart."""
    # A gap cannot fit inside a period of length min_gap, so only each period's first and last readings are needed.
    periods = (
        readings(samples)
        .groupBy("instance", period_index("ts", min_gap))
        .agg(F.min("ts").alias("back_at"), F.max("ts").alias("until"))
        .withColumn("block", period_index("back_at", _BLOCK_DURATION))
    )
    block_window = Window.partitionBy("instance", "block").orderBy("back_at")
    previous_ts = lag("until").over(block_window)
    is_interior = (
        previous_ts.isNotNull() & lead("back_at").over(block_window).isNotNull()
    )
    is_gap = micros_between("last_seen", "back_at") >= micros(min_gap)

    within_blocks = periods.withColumns(
        {"last_seen": previous_ts, "block": when(is_interior, col("block"))}
    )
    gaps_and_boundaries = within_blocks.filter(is_gap | col("block").isNull())
    across_blocks = gaps_and_boundaries.withColumn(
        "last_seen", coalesce("last_seen", previous_ts)
    )
    return across_blocks.filter(is_gap).select("instance", "last_seen", "back_at")


def find_machine_outages(
    samples: DataFrame, min_gap: timedelta = MIN_OUTAGE
) -> DataFrame:
    """Find gaps in each machine's readings. ``rebooted`` is true if any CPU counter decreased across the gap."""
    gaps = _find_gaps(samples, min_gap)
    counters = readings(filter_cpu_counters(samples)).distinct()
    bounds = gaps.withColumn("ts", explode(array("last_seen", "back_at"))).join(
        counters, ["instance", "ts"], "left"
    )
    before, after = (
        F.max(when(col("ts") == col(bound), col("value")))
        for bound in ("last_seen", "back_at")
    )
    resets = bounds.groupBy(
        *get_series_key_columns(counters), "last_seen", "back_at"
    ).agg((after < before).alias("reset"))
    outages = resets.groupBy(*gaps.columns).agg(
        (count_if("reset") > 0).alias("rebooted")
    )
    return outages.select(
        *gaps.columns,
        seconds_between("last_seen", "back_at").alias("seconds"),
        "rebooted",
    )
