"""Queries on machine metrics: load, outages and capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from captionmill.operators import capacity, metric_text, series, usage
from captionmill.plans import dashboard
from captionmill.queries.inputs import metric_samples
from captionmill.schemas import SERIES_KEY_COLUMNS
from captionmill.sources.catalog import load_table
from captionmill.sources.scratch import scratch_path


def parse_metric_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw metric scrapes into samples, quarantining malformed lines."""
    return dashboard.store_samples(
        load_table(spark, data_dir, "metric_scrapes"),
        scratch_path(spark, "metric-lines"),
    )


def usage_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CPU and RAM dashboard panels from raw metric scrapes."""
    return dashboard.build_dashboard(
        load_table(spark, data_dir, "metric_scrapes"), scratch_path(spark, "dashboard")
    )


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly scrape reliability for each machine."""
    return metric_text.compute_scrape_health(
        load_table(spark, data_dir, "metric_scrapes")
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the last hour of idle CPU counter samples, as loaded by the CPU panel."""
    idle_samples = series.select_series(
        metric_samples(spark, data_dir), usage.CPU_SECONDS, {"mode": "idle"}
    )
    return idle_samples.drop("metric", "mode")


def align_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample per series as of each 15-second step."""
    return series.align_samples(metric_samples(spark, data_dir))


def series_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of available to total memory for each series."""
    labels = [name for name in SERIES_KEY_COLUMNS if name != "metric"]
    return series.compute_series_ratio(
        align_samples(spark, data_dir),
        usage.MEMORY_AVAILABLE,
        usage.MEMORY_TOTAL,
        labels,
    )


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-second rate of each CPU counter over a trailing one-minute window."""
    return series.compute_counter_rate(
        usage.filter_cpu_counters(metric_samples(spark, data_dir))
    )


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CPU usage percentage per machine over time."""
    return usage.cpu_usage(metric_samples(spark, data_dir))


def memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RAM usage percentage per machine over time."""
    return usage.memory_usage(metric_samples(spark, data_dir))


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a machine's CPU or RAM usage stayed in the red band."""
    return usage.find_overload_episodes(
        usage.compute_usage_panels(metric_samples(spark, data_dir))
    )


def hourly_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU and RAM usage by hour, per machine and fleet-wide."""
    return usage.compute_hourly_rollup(
        usage.compute_usage_panels(metric_samples(spark, data_dir))
    )


def machine_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each machine's metrics and flag those that involved a reboot."""
    return usage.find_machine_outages(metric_samples(spark, data_dir))


def run_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's success count with the CPU and RAM usage of its machines."""
    runs = load_table(spark, data_dir, "caption_runs")
    task_log = load_table(spark, data_dir, "task_log")
    return capacity.run_utilisation(runs, task_log, metric_samples(spark, data_dir))


def fit_machine_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many images per hour each machine could caption at 100% CPU."""
    return capacity.estimate_machine_capacity(
        load_table(spark, data_dir, "task_log"), metric_samples(spark, data_dir)
    )
