"""Incremental progress reports for bulk runs, computed from the streaming task log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from captionmill.functions.labels import outcome_counts
from captionmill.operators import runs
from captionmill.operators.runs import PROGRESS_COUNTS, PROGRESS_INTERVAL
from captionmill.streaming.job import StreamJob
from captionmill.streaming.lookback import (
    get_affected_hours,
    filter_new_rows,
    with_hour,
)

_WINDOW_KEY_COLUMNS = ("run_id", "window_start")
_COUNTS_SCHEMA = "run_id bigint, window_start timestamp, " + ", ".join(
    f"{name} bigint" for name in PROGRESS_COUNTS
)


def _count_in_windows(events: DataFrame, window_duration: timedelta) -> DataFrame:
    window = F.window("ts", f"{window_duration.total_seconds()} seconds")
    counts = events.groupBy("run_id", window).agg(*outcome_counts(PROGRESS_COUNTS))
    return counts.select(
        "run_id", col("window.start").alias("window_start"), *PROGRESS_COUNTS
    )


def _with_running_totals(window_counts: DataFrame) -> DataFrame:
    """Add running totals per run. They are computed on read so that a late row does not rewrite all later windows."""
    cumulative_window = Window.partitionBy("run_id").orderBy("window_start")
    totals = {
        "total_success": F.sum("success"),
        "active": F.sum(runs.tasks_in_flight()),
    }
    return window_counts.withColumns(
        {name: total.over(cumulative_window) for name, total in totals.items()}
    )


class RunProgressStream(StreamJob):
    """Counts each run's submissions and outcomes in tumbling windows, handling duplicate and arbitrarily late rows.

    Each batch appends its new tasks to ``tasks`` and partial counts to ``counts``, which are summed per window on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window_duration: timedelta = PROGRESS_INTERVAL,
    ):
        super().__init__(spark, root)
        self.every = window_duration
        self.tasks = self._hourly_table(
            "tasks",
            "task_id bigint, run_id bigint, submitted_at timestamp, finished_at timestamp, outcome string, hour bigint",
        )
        self.counts = self._table("counts", _COUNTS_SCHEMA)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = with_hour(runs.with_outcome(batch_df), "submitted_at")
        self.tasks.write(
            filter_new_rows(
                incoming, self.tasks, ["task_id"], get_affected_hours(incoming)
            ),
            batch_id,
        )
        self.counts.write(
            _count_in_windows(
                runs.to_progress_events(self.tasks.read_batch(batch_id)), self.every
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in PROGRESS_COUNTS]
        return _with_running_totals(
            self.counts.read().groupBy(*_WINDOW_KEY_COLUMNS).agg(*sums)
        )
