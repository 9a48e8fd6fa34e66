"""Broadcast and repartitioning decisions based on the estimated size of a DataFrame's sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Spark's default broadcast join threshold.
SMALL_TABLE_BYTES = 10 * 1024 * 1024

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_ROW_BYTES = 16


def _estimate_source_sizes(rows: DataFrame) -> list[int]:
    """Estimate the bytes in each source of ``rows`` from plan statistics. Unknown sizes are treated as very large."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(leaf_nodes.apply(i).computeStats().sizeInBytes())
        for i in range(leaf_nodes.size())
    ]


def is_source_size_within(rows: DataFrame, limit_bytes: int) -> bool:
    """Return True if the sources of ``rows`` are known to total at most ``limit_bytes``. Does not run a Spark job."""
    return sum(_estimate_source_sizes(rows)) <= limit_bytes


def is_broadcast_enabled(rows: DataFrame) -> bool:
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return True if broadcast joins are enabled and the sources of ``rows`` are small enough to broadcast."""
    return is_broadcast_enabled(rows) and is_source_size_within(rows, SMALL_TABLE_BYTES)


def use_all_cores(rows: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work, unless the input already has a file or Parquet row group per core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    source_sizes = _estimate_source_sizes(rows)
    if sum(source_sizes) > num_cores * _ROW_GROUP_BYTES or (
        len(source_sizes) == 1 and len(rows.inputFiles()) >= num_cores
    ):
        return rows
    return rows.repartition(num_cores)


def in_tasks_of(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """Like ``use_all_cores``, but also repartition if row groups would give a task far more than ``rows_per_task``.

    This triggers a count unless the sources are small, so ``rows`` should not be the output of an expensive stage.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    source_bytes = sum(_estimate_source_sizes(rows))
    if source_bytes > num_cores * rows_per_task * _MIN_ROW_BYTES:
        num_partitions = math.ceil(rows.count() / rows_per_task)
        if num_partitions > max(num_cores, 2 * source_bytes // _ROW_GROUP_BYTES):
            return rows.repartition(num_partitions)
    return use_all_cores(rows)
