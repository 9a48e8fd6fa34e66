"""Build the CPU and RAM dashboard from raw metric scrapes, in one batch or incrementally from a folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from captionmill.functions.labels import CRITICAL_THRESHOLD_PCT
from captionmill.operators.metric_text import label_value, parse_scrapes
from captionmill.operators.series import (
    STEP,
    align_samples,
    deduplicate_by_max_value,
    readings,
)
from captionmill.operators.usage import (
    filter_panel_samples,
    pivot_panels,
    compute_usage_panels,
)
from captionmill.sources.folders import METRIC_FILE_GLOB, load_scrapes, list_files
from captionmill.sources.scratch import scratch_scope, store
from captionmill.sources.tables import BatchTable, HourlyTable, replace_table
from captionmill.streaming.lookback import recompute_affected_steps, with_hour

# Maps the two progress gauges reported by each machine to their dashboard columns.
_GAUGE_COLUMNS = {"progression_number": "files_done", "progression_ratio": "share_done"}


def store_samples(scrapes: DataFrame, output_dir: str) -> DataFrame:
    """Parse the scrapes in a single pass and return their samples.

    Samples are written to ``<output_dir>/kind=sample``. Malformed lines are written, with their scrape ID and line
    number, to ``<output_dir>/kind=quarantine``.
    """
    kind = when(col("malformed"), "quarantine").otherwise("sample")
    lines = (
        parse_scrapes(scrapes).withColumn("kind", kind).drop("malformed", "scraped_at")
    )
    return (
        replace_table(lines, output_dir, ["kind"])
        .filter(col("kind") == "sample")
        .drop("kind", "line")
    )


def build_dashboard(
    scrapes: DataFrame,
    output_dir: str,
    step: timedelta = STEP,
    critical_pct: float = CRITICAL_THRESHOLD_PCT,
) -> DataFrame:
    """Overwrite ``<output_dir>/lines`` with the parsed scrapes and ``<output_dir>/panels`` with both usage panels."""
    samples = store_samples(scrapes, f"{output_dir}/lines")
    series = samples.drop("scrape_id", "line_no").withColumn(
        "mode", label_value(col("labels"), "mode")
    )
    return replace_table(
        compute_usage_panels(deduplicate_by_max_value(series), step, critical_pct),
        f"{output_dir}/panels",
    )


class MetricBoard:
    """Per-machine progress, CPU and RAM usage, updated incrementally under ``root`` from a folder of metric files.

    ``files`` records the files found by each refresh and is written first. ``board`` is written last, so an
    interrupted refresh is completed by the next one. Every file is ingested once, including late arrivals. Malformed
    lines are written to ``quarantine`` with their path and line number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = BatchTable(
            spark, f"{root}/files", "path string, modified_at timestamp"
        )
        self.quarantine = BatchTable(
            spark, f"{root}/quarantine", "path string, line_no int, line string"
        )
        reading_schema = "metric string, instance string, labels array<string>, mode string, ts timestamp, value double"
        self.readings = HourlyTable(
            spark, f"{root}/readings", f"{reading_schema}, hour bigint"
        )
        board_schema = "instance string, t timestamp, files_done double, share_done double, cpu_pct double, ram_pct double"
        self.board = BatchTable(
            spark, f"{root}/board", board_schema, keys=["instance", "t"]
        )

    def refresh(self, input_dir: str, pattern: str = METRIC_FILE_GLOB) -> DataFrame:
        """Ingest new and modified files, and return the updated board."""
        source_files = list_files(self.spark, input_dir, pattern)
        self.files.append(
            source_files.join(self.files.read(), self.files.columns, "anti")
        )
        for batch_id in sorted(set(self.files.batches()) - set(self.board.batches())):
            with scratch_scope(self.spark):
                self._take_in(batch_id)
        return self.board.read()

    def _take_in(self, batch_id: int) -> None:
        scrapes = load_scrapes(self.files.read_batch(batch_id))
        lines = store(
            parse_scrapes(scrapes).withColumn(
                "mode", label_value(col("labels"), "mode")
            ),
            "lines",
        )
        self.quarantine.write(
            lines.filter("malformed").join(
                scrapes.select("scrape_id", "path"), "scrape_id"
            ),
            batch_id,
        )
        gauges = readings(lines).filter(col("metric").isin(*_GAUGE_COLUMNS))
        self.readings.write(
            with_hour(filter_panel_samples(lines).union(gauges), "ts"), batch_id
        )
        self.board.write(
            recompute_affected_steps(self.readings, batch_id, _build_board_rows),
            batch_id,
        )


def _build_board_rows(samples: DataFrame) -> DataFrame:
    series = store(deduplicate_by_max_value(samples), "series")
    gauges = deduplicate_by_max_value(
        series.filter(col("metric").isin(*_GAUGE_COLUMNS)).drop("labels", "mode")
    )
    progress = align_samples(gauges).withColumnsRenamed(
        {"metric": "panel", "value": "pct"}
    )
    panels = compute_usage_panels(series).unionByName(
        progress, allowMissingColumns=True
    )
    return pivot_panels(panels, {**_GAUGE_COLUMNS, "cpu": "cpu_pct", "ram": "ram_pct"})
