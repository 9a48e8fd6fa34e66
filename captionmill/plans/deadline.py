"""Process a DataFrame in ordered batches (waves) within a time budget."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from captionmill.operators.ordering import add_row_index
from captionmill.sources.scratch import store

log = logging.getLogger(__name__)

LONGEST_WAVE_SECONDS = 300.0
# Per-wave timeout. Unfinished work is deferred until after the last wave.
STRAGGLER_SECONDS = 3 * LONGEST_WAVE_SECONDS
# Tasks stop cooperatively at the deadline, and have this long to return partial results before being cancelled.
GRACE_SECONDS = 300.0

_CHECK_EVERY_SECONDS = 0.2


def has_passed(deadline: float) -> bool:
    return time.monotonic() >= deadline


@contextmanager
def cancelled_at(spark: SparkSession, deadline: float) -> Iterator[None]:
    """Cancel the block's Spark jobs once ``time.monotonic()`` passes ``deadline``, suppressing the resulting error."""
    sc = spark.sparkContext
    tag = f"deadline-{uuid.uuid4().hex}"
    stop_event = threading.Event()

    def cancel_after_deadline() -> None:
        while not stop_event.wait(_CHECK_EVERY_SECONDS):
            if has_passed(deadline):
                sc.cancelJobsWithTag(tag)

    watchdog = threading.Thread(target=cancel_after_deadline, daemon=True)
    sc.addJobTag(tag)
    watchdog.start()
    try:
        yield
    except (Py4JJavaError, PySparkException):
        if not has_passed(deadline):
            raise
        log.info("work that did not stop in time was cancelled")
        log.debug("the cancelled job ended with", exc_info=True)
    finally:
        stop_event.set()
        watchdog.join()
        sc.removeJobTag(tag)


def waves(
    df: DataFrame, order_by: Sequence[str], min_size: int, deadline: float
) -> Iterator[DataFrame]:
    """Yield successive batches of ``df`` until it is exhausted or ``time.monotonic()`` passes ``deadline``.

    The first wave, of ``min_size`` rows, measures the caller's throughput. Each later wave is sized to take half the
    remaining time, capped at ``LONGEST_WAVE_SECONDS``, so that results arrive steadily and the last wave is short.
    """
    row_count, offset, size = df.count(), 0, min_size
    indexed = (
        store(add_row_index(df, order_by, "_turn"), "turns")
        if row_count > size
        else df.withColumn("_turn", lit(0))
    )
    while offset < row_count and (start_time := time.monotonic()) < deadline:
        yield indexed.filter(col("_turn").between(offset, offset + size - 1)).drop(
            "_turn"
        )
        now = time.monotonic()
        target_seconds = min((deadline - now) / 2, LONGEST_WAVE_SECONDS)
        offset = offset + size
        size = max(min_size, int(size * target_seconds / (now - start_time)))
