"""Base class for streaming jobs: output location, checkpointing, and execution with an optional time limit."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from captionmill.sources.scratch import scratch_scope, store
from captionmill.sources.tables import BatchTable, HourlyTable

# Use RocksDB: state has one row per URL or job and would not fit on the heap. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query whose tables and checkpoint are stored under ``root``.

    Table writes are idempotent per micro-batch ID. Spark replays an uncommitted batch on restart, and tables that
    already contain it skip the write, which gives exactly-once semantics.
    """

    keeps_state = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations. With ``keeps_state``, each micro-batch emits the rows it updates."""
        return source

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, source: DataFrame, poll: timedelta | None = None) -> StreamingQuery:
        """Start the query in the background. Trigger every ``poll`` if set, else process available input and stop."""
        writer = (
            self.transform(source)
            .writeStream.outputMode("update" if self.keeps_state else "append")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        if poll is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{poll.total_seconds()} seconds")
        with _session_defaults(self.spark, _STATE_DEFAULTS):
            return writer.start()

    def run(
        self,
        source: DataFrame,
        budget: timedelta | None = None,
        poll: timedelta | None = None,
    ) -> DataFrame:
        """Run until done or ``budget`` expires, and return the result. Later calls resume from the checkpoint."""
        query = self.start(source, poll)
        try:
            query.awaitTermination(
                None if budget is None else max(budget.total_seconds(), 0.001)
            )
        finally:
            query.stop()
        return self.result()

    def _table(self, name: str, schema: str, keys: Sequence[str] = ()) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/{name}", schema, keys)

    def _hourly_table(self, name: str, schema: str) -> HourlyTable:
        return HourlyTable(self.spark, f"{self.root}/{name}", schema)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # State is updated only when a batch is evaluated, so materialize it even on a replay that all tables skip.
            self.publish(
                store(batch_df, "changes") if self.keeps_state else batch_df, batch_id
            )


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
