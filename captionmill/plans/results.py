"""Import and export bulk run results: the merged caption table, legacy result files, reports and gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, format_string

from captionmill.functions.reports import format_final_report, format_gauge_line
from captionmill.operators import runs as run_operators
from captionmill.sources.folders import write_text
from captionmill.sources.results_csv import read_unquoted_results
from captionmill.sources.scratch import store
from captionmill.sources.tables import BatchTable, replace_table

GAUGES = ("progression_number", "progression_ratio")


def caption_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table that holds the best result for each URL across all runs."""
    schema = "url string, task_id bigint, run_id bigint, finished_at timestamp, result string, outcome string"
    return BatchTable(spark, path, schema, keys=["url"])


def merge_run_results(task_log: DataFrame, table_dir: str) -> None:
    """Upsert task log records into the caption table. Idempotent, and independent of batching and record order."""
    table = caption_table(task_log.sparkSession, table_dir)
    table.upsert_better(
        run_operators.select_url_results(task_log), run_operators.best_first_order()
    )


def publish_collection(
    metadata: DataFrame, task_log: DataFrame, output_path: str
) -> DataFrame:
    """Write the metadata with each row's caption or the reason it has none, partitioned by shard; return the table."""
    captioned = run_operators.join_best_captions(metadata, task_log)
    # Rebalancing compacts a small shard into one file while still splitting a large one across many tasks.
    return replace_table(
        captioned.hint("rebalance", "shard"), output_path, ["shard"]
    ).select(captioned.columns)


def import_unquoted_results(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load unquoted result files into ``<output_dir>/results`` and return that table.

    Lines without a comma, and lines from files with no run ID, go to ``<output_dir>/quarantine``. Each file is loaded
    only once, so the job can be rerun as new files arrive.
    """
    lines = read_unquoted_results(spark, input_dir)
    results = BatchTable(
        spark,
        f"{output_dir}/results",
        "run_id bigint, image_id string, caption string, file string",
    )
    quarantine = BatchTable(
        spark, f"{output_dir}/quarantine", "run_id bigint, line string, file string"
    )
    is_valid = col("caption").isNotNull() & col("run_id").isNotNull()
    quarantine.append_missing(lines.filter(~is_valid), "file")
    results.append_missing(lines.filter(is_valid), "file")
    return results.read().drop("file")


def write_run_reports(
    task_log: DataFrame, runs: DataFrame, output_path: str
) -> DataFrame:
    """Write each run's final report as text and return the underlying metrics."""
    metrics = store(run_operators.compute_run_throughput(task_log, runs), "run-figures")
    write_text(
        metrics.orderBy("run_id").select(
            format_string("Run %d\n%s\n", "run_id", format_final_report())
        ),
        output_path,
    )
    return metrics


def publish_progress_gauges(task_log: DataFrame, output_path: str) -> DataFrame:
    """Write each run's progress as text-format metrics for a monitoring agent to scrape, and return the gauges."""
    gauges = store(run_operators.compute_progress_gauges(task_log), "gauges")
    # The format requires all lines of a metric to be contiguous.
    lines = gauges.select(
        explode(array(*[format_gauge_line(gauge, "run_id") for gauge in GAUGES])).alias(
            "line"
        )
    )
    write_text(lines.sortWithinPartitions("line"), output_path)
    return gauges
