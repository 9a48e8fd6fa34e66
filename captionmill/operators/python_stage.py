"""Run downloads, decoding and inference over a DataFrame in small Arrow batches.

Both stages add the columns declared by the DDL string ``output_schema``. Each task enters ``task_context()`` once, to
open connections or load a model, and calls the function it yields. ``batch_size`` limits the results buffered per task.
"""

from __future__ import annotations

import math
import socket
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import (
    FIRST_COMPLETED,
    Future,
    ThreadPoolExecutor,
    as_completed,
    wait,
)
from contextlib import AbstractContextManager
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from captionmill.session import ship_package

# An input batch paired with one tuple of output values per row.
_BatchWithResults = tuple[pa.RecordBatch, Sequence[tuple]]

# The host and timing of a row's processing. Null if it never started; finished_at is null if it timed out.
EXECUTION_INFO_TYPE = (
    "struct<instance: string, submitted_at: timestamp, finished_at: timestamp>"
)

Result = TypeVar("Result")


def call_with_deadline(deadline: float, func: Callable[[], Result]) -> Result | None:
    """Return the result of ``func``, or None if ``time.time()`` reaches ``deadline`` first.

    Python cannot interrupt a call, so one that times out keeps running in a background thread.
    """
    if deadline == math.inf:
        return func()
    future: Future = Future()

    def run() -> None:
        try:
            future.set_result(func())
        except BaseException as error:
            future.set_exception(error)

    threading.Thread(target=run, daemon=True).start()
    return future.result() if wait([future], deadline - time.time()).done else None


def call_with_execution_info(
    deadline: float, func: Callable[[], Result]
) -> tuple[Result | None, tuple | None]:
    """Like ``call_with_deadline``, but also return execution info. Skip the call if the deadline has passed."""
    start_micros = time.time_ns() // 1000
    if start_micros >= deadline * 1e6:
        return None, None
    result = call_with_deadline(deadline, func)
    return result, (
        socket.gethostname(),
        start_micros,
        None if result is None else time.time_ns() // 1000,
    )


def compute_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_schema: str,
    task_context: Callable[[], AbstractContextManager[Callable[..., Sequence[tuple]]]],
    batch_size: int,
    drop: Sequence[str] = (),
    rows_per_reply: int = 1,
) -> DataFrame:
    """Apply a function that takes a list per input column and returns a tuple per row; omit the ``drop`` columns.

    Returning a batch to Spark has a fixed overhead, so set ``rows_per_reply`` to buffer small results.
    """
    chunk_size = math.ceil(rows_per_reply / batch_size) * batch_size

    def process_sequentially(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_BatchWithResults]:
        with task_context() as compute:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    chunk, results = batch.slice(start, chunk_size), []
                    columns = [chunk[name] for name in input_cols]
                    for offset in range(0, chunk.num_rows, batch_size):
                        results += compute(
                            *[
                                column.slice(offset, batch_size).to_pylist()
                                for column in columns
                            ]
                        )
                    yield chunk, results

    return _add_columns(df, output_schema, drop, process_sequentially)


def compute_in_threads(
    df: DataFrame,
    input_cols: Sequence[str],
    output_schema: str,
    task_context: Callable[[], AbstractContextManager[Callable[..., tuple]]],
    batch_size: int,
    num_threads: int,
) -> DataFrame:
    """Apply an I/O-bound function per row. Rows are emitted in completion order, so slow calls don't block others."""

    def process_concurrently(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_BatchWithResults]:
        with task_context() as compute, ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                row_args = zip(*[batch[name].to_pylist() for name in input_cols])
                completed = _iter_completed(
                    (pool.submit(compute, *args) for args in row_args), 2 * num_threads
                )
                while results_by_index := dict(islice(completed, batch_size)):
                    yield batch.take(list(results_by_index)), list(
                        results_by_index.values()
                    )

    return _add_columns(df, output_schema, (), process_concurrently)


def _iter_completed(
    futures: Iterable[Future], max_in_flight: int
) -> Iterator[tuple[int, tuple]]:
    """Yield ``(index, result)`` as futures complete, consuming them lazily so at most ``max_in_flight`` are pending."""
    pending: dict[Future, int] = {}
    for index, future in enumerate(futures):
        pending[future] = index
        if len(pending) >= max_in_flight:
            for done in wait(pending, return_when=FIRST_COMPLETED).done:
                yield pending.pop(done), done.result()
    for done in as_completed(pending):
        yield pending[done], done.result()


def _add_columns(
    df: DataFrame,
    output_schema: str,
    drop: Sequence[str],
    process_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[_BatchWithResults]],
) -> DataFrame:
    ship_package(df.sparkSession)
    added_schema = StructType.fromDDL(output_schema)
    retained_schema = df.drop(*drop).schema
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def append_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, results in process_batches(batches):
            arrays = [
                pa.array(column, dtype)
                for column, dtype in zip(zip(*results), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                batch.select(retained_schema.names).columns + arrays,
                retained_schema.names + added_schema.names,
            )

    return df.mapInArrow(
        append_results, StructType(retained_schema.fields + added_schema.fields)
    )
