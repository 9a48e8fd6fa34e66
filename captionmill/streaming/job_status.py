"""Streaming status tracking for upload jobs, using the same rules as ``captionmill.operators.jobs``.

Each relevant event maps to a ``slot`` of its job: the creation, or one task's result. Events are deduplicated per slot,
keeping the earliest by ``ts`` and ``event_id`` regardless of arrival order. They are persisted in ``claims``, one row
per task, partitioned by the hour in which the job was first seen. Spark's state store holds only that hour for each
job, and a batch reads back only the partitions of the jobs it affects.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    isnotnull,
    size,
    struct,
    when,
)

from captionmill.functions.clock import HOUR, period_index
from captionmill.operators.grouping import first_per_key
from captionmill.operators.jobs import (
    EVENT_ORDER,
    STALL_TIMEOUT,
    is_creation_event,
    is_stalled,
    job_status,
    is_result_event,
)
from captionmill.operators.joins import lookup_join
from captionmill.sources.scratch import store
from captionmill.sources.tables import BatchTable
from captionmill.streaming.job import StreamJob
from captionmill.streaming.lookback import get_affected_hours

_CREATION_SLOT = -1
_JOB_COUNTS_SCHEMA = "job_id string, total bigint, completed bigint, failed bigint, last_progress_at timestamp"


class JobStatusStream(StreamJob):
    """Upserts changed jobs into ``statuses`` and appends each job to ``completions`` once, when it first completes.

    A job also changes by becoming ``stalled``. Stalls are detected against the maximum event time, stored in ``clock``,
    for the jobs in ``running``: those that were still ``processing`` after the previous batch.
    """

    keeps_state = True

    def __init__(
        self, spark: SparkSession, root: str, stalled_after: timedelta = STALL_TIMEOUT
    ):
        super().__init__(spark, root)
        self.stalled_after = stalled_after
        claim_schema = "job_id string, slot int, ts timestamp, event_id bigint, n_tasks int, is_failure boolean, hour bigint"
        self.claims = self._hourly_table("claims", claim_schema)
        self.completions = self._hourly_table(
            "completions", f"{_JOB_COUNTS_SCHEMA}, hour bigint"
        )
        self.statuses = self._table(
            "statuses", f"{_JOB_COUNTS_SCHEMA}, status string", keys=["job_id"]
        )
        self.running = self._table("running", _JOB_COUNTS_SCHEMA)
        self.clock = self._table("clock", "seen_until timestamp")

    def transform(self, source: DataFrame) -> DataFrame:
        """Return the events with their slot, if any, plus a row with the partition ``hour`` of each affected job."""
        slot = when(is_creation_event(), _CREATION_SLOT).when(
            is_result_event(), col("task_idx")
        )
        detail_columns = size("filenames").alias("n_tasks"), (
            col("kind") == "failed"
        ).alias("is_failure")
        events = source.select(
            "job_id", slot.alias("slot"), *EVENT_ORDER, *detail_columns
        )
        # In a stream, current_timestamp() is the micro-batch time, so a job keeps the hour from its first batch.
        arrival = struct(current_timestamp(), period_index("ts", HOUR).alias("hour"))
        claims = events.filter(isnotnull("slot")).withColumn("heard", arrival)
        job_hours = claims.groupBy("job_id").agg(F.min("heard")["hour"].alias("hour"))
        return events.unionByName(job_hours, allowMissingColumns=True)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        job_hours = store(
            batch_df.filter(isnotnull("hour")).select("job_id", "hour"), "homes"
        )
        hours = get_affected_hours(job_hours)
        self.claims.write(
            lookup_join(
                _get_first_claim_per_slot(
                    batch_df.filter(isnotnull("slot")).drop("hour")
                ),
                job_hours,
                "job_id",
            ),
            batch_id,
        )
        event_times = _read_previous_batch(self.clock, batch_id).union(
            batch_df.select("ts")
        )
        self.clock.write(
            event_times.select(F.max("seen_until").alias("seen_until")), batch_id
        )

        affected_jobs = _compute_job_counts(
            lookup_join(
                self.claims.read_hours(hours),
                job_hours.select("job_id"),
                "job_id",
                "semi",
            )
        )
        idle_jobs = _read_previous_batch(self.running, batch_id).join(
            job_hours, "job_id", "anti"
        )
        max_event_time = (
            self.clock.read_batch(batch_id).select(F.max("seen_until")).scalar()
        )
        status = when(
            is_stalled(max_event_time, self.stalled_after), "stalled"
        ).otherwise(job_status())
        jobs = store(
            affected_jobs.unionByName(idle_jobs, allowMissingColumns=True).withColumn(
                "status", status
            ),
            "jobs",
        )

        self.statuses.write(
            jobs.filter(isnotnull("hour") | (col("status") == "stalled")), batch_id
        )
        completed_jobs = jobs.filter(col("status") == "complete")
        self.completions.write(
            completed_jobs.join(self.completions.read_hours(hours), "job_id", "anti"),
            batch_id,
        )
        self.running.write(jobs.filter(col("status") == "processing"), batch_id)

    def result(self) -> DataFrame:
        """Return each job's counts and its ``status``: ``complete``, ``stalled`` or ``processing``."""
        return self.statuses.read()


def _read_previous_batch(table: BatchTable, batch_id: int) -> DataFrame:
    return table.read_batch(batch_id - 1) if batch_id else table.read().limit(0)


def _get_first_claim_per_slot(claims: DataFrame) -> DataFrame:
    return first_per_key(claims, ["job_id", "slot"], EVENT_ORDER)


def _compute_job_counts(claims: DataFrame) -> DataFrame:
    """Aggregate task counts for each job that has a creation event, given all of its claims."""
    slot = col("slot")
    creations = _get_first_claim_per_slot(claims.filter(slot == _CREATION_SLOT))
    totals = store(creations.select("job_id", col("n_tasks").alias("total")), "totals")
    valid_claims = lookup_join(
        _get_first_claim_per_slot(claims), totals, "job_id", "inner"
    ).filter(slot < col("total"))
    return valid_claims.groupBy("job_id", "hour", "total").agg(
        count_if(slot != _CREATION_SLOT).alias("completed"),
        count_if("is_failure").alias("failed"),
        F.max("ts").alias("last_progress_at"),
    )
