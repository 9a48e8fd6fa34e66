"""Helpers for reading back a streaming job's own tables, for jobs that accept arbitrarily late data.

No watermark can bound such a job's state, and there are too many tasks and samples to keep in a state store
indefinitely. They are stored in tables partitioned by ``hour`` instead, and a batch reads only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from captionmill.functions.clock import HOUR, period_index
from captionmill.operators.series import LOOKBACK
from captionmill.sources.tables import HourlyTable


def with_hour(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn("hour", period_index(time_column, HOUR))


def get_affected_hours(incoming: DataFrame, margin: int = 0) -> list[int]:
    """Return the sorted hour partitions within ``margin`` hours of any incoming row."""
    hours = [row.hour for row in incoming.select("hour").distinct().collect()]
    return sorted(
        {hour + offset for hour in hours for offset in range(-margin, margin + 1)}
    )


def filter_new_rows(
    incoming: DataFrame,
    table: HourlyTable,
    key_columns: Sequence[str],
    hours: Sequence[int],
) -> DataFrame:
    """Return the distinct rows, projected to the table's columns, whose key is not in its ``hours`` partitions."""
    return (
        incoming.select(table.columns)
        .distinct()
        .join(table.read_hours(hours), list(key_columns), "anti")
    )


def recompute_affected_steps(
    readings: HourlyTable, batch_id: int, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``compute`` to the readings and return the rows per ``instance`` and step ``t`` that a batch can affect.

    Time is bucketed into periods of one lookback. A reading can affect steps in its own period and the next, and those
    steps need readings from at most one period earlier. Only that range is recomputed.
    """
    incoming = readings.read_batch(batch_id)
    batch_periods = incoming.select(
        "instance", period_index("ts", LOOKBACK).alias("period")
    ).distinct()

    def filter_to_affected_periods(
        df: DataFrame, time_column: str, periods_before: int
    ) -> DataFrame:
        periods = explode(sequence(col("period") - periods_before, col("period") + 1))
        bucketed = df.withColumn("period", period_index(time_column, LOOKBACK))
        return bucketed.join(
            batch_periods.withColumn("period", periods), ["instance", "period"], "semi"
        ).drop("period")

    candidate_readings = readings.read_hours(
        get_affected_hours(incoming, margin=1)
    ).drop("hour")
    return filter_to_affected_periods(
        compute(filter_to_affected_periods(candidate_readings, "ts", periods_before=1)),
        "t",
        periods_before=0,
    )
