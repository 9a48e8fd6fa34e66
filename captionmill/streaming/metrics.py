"""Streaming jobs for metric samples: exactly-once ingestion and incremental updates of the usage panels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from captionmill.functions.clock import HOUR, micros, micros_between, period_start
from captionmill.operators.series import LOOKBACK, is_finite
from captionmill.operators.usage import (
    filter_panel_samples,
    pivot_panels,
    compute_usage_panels,
)
from captionmill.schemas import SERIES_KEY_COLUMNS, TABLE_SCHEMAS
from captionmill.streaming.job import StreamJob
from captionmill.streaming.lookback import (
    recompute_affected_steps,
    get_affected_hours,
    filter_new_rows,
    with_hour,
)

_STORED_SAMPLE_SCHEMA = f"{TABLE_SCHEMAS['metric_samples']}, hour bigint"


class SampleIngestStream(StreamJob):
    """Appends deduplicated samples to ``samples``, routing invalid or late ones to ``quarantine`` with a ``reason``."""

    def __init__(
        self, spark: SparkSession, root: str, late_after: timedelta = LOOKBACK
    ):
        super().__init__(spark, root)
        self.late_after = late_after
        self.samples = self._hourly_table("samples", _STORED_SAMPLE_SCHEMA)
        self.quarantine = self._hourly_table(
            "quarantine", f"{_STORED_SAMPLE_SCHEMA}, reason string"
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = micros_between("ts", "received_at") > micros(self.late_after)
        reason = when(~is_finite(col("value")), "invalid").when(is_late, "late")
        incoming = with_hour(batch_df, "ts").withColumn("reason", reason)
        hours = get_affected_hours(incoming)
        for table, condition in (
            (self.samples, isnull("reason")),
            (self.quarantine, isnotnull("reason")),
        ):
            table.write(
                filter_new_rows(
                    incoming.filter(condition),
                    table,
                    [*SERIES_KEY_COLUMNS, "ts"],
                    hours,
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Count the ``on_time``, ``late`` and ``invalid`` samples per instance and hour."""
        all_samples = (
            self.samples.read()
            .withColumn("reason", lit("on_time"))
            .unionByName(self.quarantine.read())
        )
        counts = [
            count_if(col("reason") == reason).alias(reason)
            for reason in ("on_time", "late", "invalid")
        ]
        return all_samples.groupBy(
            "instance", period_start("ts", HOUR).alias("hour_start")
        ).agg(*counts)


class UsageStream(StreamJob):
    """Upserts ``cpu_pct`` and ``ram_pct`` per instance and step into the ``usage`` table, using the batch operators."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.readings = self._hourly_table("readings", _STORED_SAMPLE_SCHEMA)
        schema = "instance string, t timestamp, cpu_pct double, ram_pct double"
        self.usage = self._table("usage", schema, keys=["instance", "t"])

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        def compute_cpu_and_ram_usage(readings: DataFrame) -> DataFrame:
            return pivot_panels(
                compute_usage_panels(readings.drop("received_at")),
                {"cpu": "cpu_pct", "ram": "ram_pct"},
            )

        self.readings.write(
            with_hour(filter_panel_samples(batch_df).distinct(), "ts"), batch_id
        )
        self.usage.write(
            recompute_affected_steps(
                self.readings, batch_id, compute_cpu_and_ram_usage
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.usage.read()
