"""Running NumPy kernels over a DataFrame, on Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import functools
import gc
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from captionmill.llm.arrays import run_start_mask, slice_by_size
from captionmill.llm.tables import other_columns
from captionmill.session import ship_package

BATCH_BYTES = 1 << 20

# What a kernel returns: an Arrow array, a NumPy array or a list for each output column.
Columns = Sequence[pa.Array | np.ndarray | list]
Kernel = Callable[..., Iterable[Columns]]
T = TypeVar("T")

_ROW_OVERHEAD_BYTES = 64


def sanitize_text(column: str = "text") -> Column:
    """A text column made safe to decode: null becomes empty, and broken UTF-8 the replacement character."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


class _LazyValue:
    def __init__(self, build: Callable[[], T]):
        self._build = build

    @functools.cached_property
    def built(self) -> T:
        # The models of this worker's earlier jobs are large, and may linger in reference cycles.
        gc.collect()
        return self._build()


def cache_per_worker(
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """Broadcast ``arguments``, and return a getter for the object that each Python worker builds from them once."""
    shared = spark.sparkContext.broadcast(
        _LazyValue(functools.partial(build, *arguments))
    )
    return lambda: shared.value.built


def add_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    outputs: str,
    kernel: Callable[..., Columns],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns of the DDL string ``outputs``, which ``kernel`` computes from an Arrow array per input.

    They replace columns of the same name. The other columns never leave the JVM, and Spark prunes them as usual.
    """
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(outputs)
    arrow_schema = to_arrow_schema(schema)

    def compute(piece: pa.RecordBatch) -> pa.Array:
        return _to_record_batch(kernel(*piece.columns), arrow_schema).to_struct_array()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            compute,
            _bounded(map(pa.RecordBatch.from_struct_array, batches), batch_bytes),
        )
        _release_memory()

    run.__name__ = kernel.__name__
    arguments = struct(*[column.alias(f"input{n}") for n, column in enumerate(inputs)])
    # Unpacking with a generator keeps Spark from copying the call into later filters, which would run it twice.
    return rows.select(
        *other_columns(rows, schema.names),
        inline(array(arrow_udf(run, schema)(arguments))),
    )


def flat_map(
    rows: DataFrame, outputs: str, kernel: Kernel, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replace each batch by the rows that ``kernel`` yields for it, given an Arrow array per column of ``rows``."""
    return _map_batches(
        rows, outputs, kernel, functools.partial(_bounded, limit=batch_bytes)
    )


def map_groups(rows: DataFrame, key: str, outputs: str, kernel: Kernel) -> DataFrame:
    """Like ``flat_map``, with all rows of an integer ``key`` side by side in one batch.

    A batch holds many groups, which spares small ones a Python call each. The caller must bound a group's size.
    """
    grouped = rows.repartition(key).sortWithinPartitions(key)
    return _map_batches(
        grouped, outputs, kernel, functools.partial(_whole_groups, key=key)
    )


def map_partitions(rows: DataFrame, outputs: str, kernel: Kernel) -> DataFrame:
    """Like ``flat_map``, with each partition as one batch. The caller must bound a partition's size."""
    return _map_batches(rows, outputs, kernel, _all_at_once)


def _map_batches(
    rows: DataFrame, outputs: str, kernel: Kernel, rebatch: Callable
) -> DataFrame:
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(outputs)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            columns for piece in rebatch(batches) for columns in kernel(*piece.columns)
        )
        yield from (
            _to_record_batch(columns, arrow_schema)
            for columns in results
            if len(columns[0])
        )
        _release_memory()

    run.__name__ = kernel.__name__
    return rows.mapInArrow(run, schema)


def _release_memory() -> None:
    """Spark keeps idle workers of several kinds alive, and their allocators would each hold on to their peak."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = []
    for values, field in zip(columns, schema, strict=True):
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        arrays.append(
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
    return pa.record_batch(arrays, schema)


def _bounded(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.full(batch.num_rows, _ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                sizes += (
                    np.int64(8) * pc.list_value_length(column).fill_null(0).to_numpy()
                )
            elif column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for part in slice_by_size(sizes, limit):
            yield batch[part]


def _whole_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Hold back each batch's last group, which may go on in the next batch."""
    held = None
    for batch in batches:
        batch = batch if held is None else pa.concat_batches([held, batch])
        last = np.flatnonzero(run_start_mask(batch[key].to_numpy())).max(initial=0)
        if last:
            yield batch[:last]
        held = batch[last:]
    if held is not None and held.num_rows:
        yield held


def _all_at_once(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if held := list(batches):
        yield pa.concat_batches(held)
