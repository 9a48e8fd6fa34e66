"""Record a bulk run in the tables used for reporting, diagnostics and restarts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from captionmill.schemas import TABLE_SCHEMAS
from captionmill.sources.catalog import table_path
from captionmill.sources.tables import BatchTable


def now() -> datetime:
    return datetime.now(timezone.utc)


def _get_next_id(table: BatchTable, id_column: str) -> int:
    """Return the next ID. IDs increase monotonically, so only the last batch needs to be read."""
    batches = table.batches()
    return (
        (table.read_batch(batches[-1]).select(F.max(id_column)).first()[0] or 0) + 1
        if batches
        else 1
    )


class RunLog:
    """Appends one run to ``task_log`` and ``caption_runs``. A data directory does not support concurrent runs.

    Tasks are logged one wave at a time, with their self-reported worker instance and timestamps. The run record is
    written when the run ends, so a killed run appears only in ``task_log``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tasks = BatchTable(
            spark, table_path(data_dir, "task_log"), TABLE_SCHEMAS["task_log"]
        )
        self.runs = BatchTable(
            spark, table_path(data_dir, "caption_runs"), TABLE_SCHEMAS["caption_runs"]
        )
        self.run_id = max(
            _get_next_id(table, "run_id") for table in (self.tasks, self.runs)
        )
        self.started_at = now()

    def add_tasks(self, tasks: DataFrame) -> None:
        """Log a task for each row of ``url, instance, submitted_at, finished_at, result``."""
        task_id = _get_next_id(self.tasks, "task_id") + monotonically_increasing_id()
        self.tasks.append(
            tasks.withColumns({"task_id": task_id, "run_id": lit(self.run_id)})
        )

    def close(self, budget_hours: float | None) -> None:
        """Write the run record. If ``budget_hours`` is None, record the elapsed time as the budget."""
        ended_at = now()
        if budget_hours is None:
            budget_hours = (ended_at - self.started_at).total_seconds() / 3600
        run_columns = [
            lit(value)
            for value in (self.run_id, self.started_at, ended_at, budget_hours)
        ]
        single_row = self.runs.spark.range(1, numPartitions=1)
        self.runs.append(
            single_row.select(run_columns).toDF(
                "run_id", "started_at", "ended_at", "budget_hours"
            )
        )
