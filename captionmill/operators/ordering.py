"""Order-dependent operations that never sort a whole table, or all rows of a key, in a single task.

The per-key operators split each key's rows into *blocks* of adjacent rows, process the blocks in parallel, and carry
only a few aggregates from one block to the next. ``block`` must be non-decreasing in ``order_by`` order; a timestamp
truncated to the minute is a typical choice. It affects only the partitioning, never the result: each window partition
holds the rows of one key and one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from captionmill.sources.scratch import checkpoint

# monotonically_increasing_id stores the row index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str = "pos"
) -> DataFrame:
    """Sort globally by ``order_by`` and add a consecutive, zero-based row index."""
    return add_row_index_with_totals(df, order_by, [], index_col)[0]


def add_row_index_with_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Sequence[Column],
    index_col: str = "pos",
) -> tuple[DataFrame, list[int]]:
    """Like ``add_row_index``, but also return the grand total of each of ``measures`` without an extra pass.

    Range partitioning balances the partitions regardless of the value distribution. Its boundaries are sampled, so the
    sorted rows are checkpointed before the partitions are counted. Only one row per partition is collected.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_INDEX_BITS).cast("int")
    partition_stats = (
        sorted_df.groupBy(partition_id).agg(count("*"), *map(F.sum, measures)).collect()
    )
    row_counts = dict(row[:2] for row in partition_stats)
    totals = [
        sum(row[2 + i] or 0 for row in partition_stats) for i in range(len(measures))
    ]
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset = get(lit(list(offsets)).cast("array<bigint>"), partition_id)
    return (
        sorted_df.select(
            (offset + col("_id") % (1 << _ROW_INDEX_BITS)).alias(index_col), *df.columns
        ),
        totals,
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key cumulative sum for each entry of ``measures``, which maps output column names to expressions.

    Rows that tie on ``order_by`` are included in each other's sums. The keys and the block must not be null.
    """
    blocked_df = df.withColumns({"_block": block, **measures})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sums_df = blocked_df.groupBy(*keys, "_block").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offsets_df = block_sums_df.select(
        *keys,
        "_block",
        *[
            zeroifnull(F.sum(name).over(preceding_blocks)).alias(f"_{name}")
            for name in measures
        ],
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    totals = {
        name: col(f"_{name}") + F.sum(name).over(running_window) for name in measures
    }
    return (
        blocked_df.join(offsets_df, [*keys, "_block"])
        .withColumns(totals)
        .select(*blocked_df.drop("_block").columns)
    )


def collapse_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value_col: str,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``value_col`` into one row (gaps and islands).

    Returns the keys, ``value_col``, ``length`` and two structs of the ``order_by`` columns: ``last`` for the streak's
    last row and ``next`` for the row after it. ``next`` is null for a key's final streak.
    """
    block_window = Window.partitionBy("_hash", *keys, "_block").orderBy("last")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def merge_segments(segments_df: DataFrame) -> DataFrame:
        """Merge each segment whose ``next`` is still null into the following segment if their values are equal."""
        streak_continues = col("next").isNull() & lead(value_col).over(
            block_window
        ).eqNullSafe(col(value_col))
        linked_df = segments_df.withColumns(
            {
                "_goes_on": streak_continues,
                "_rows": F.sum("length").over(running_window),
                "_block_start": first("_block_start").over(running_window),
                "next": coalesce("next", lead("_block_start").over(block_window)),
            }
        )
        return linked_df.filter(~col("_goes_on")).withColumn(
            "length", col("_rows") - lag("_rows", 1, 0).over(block_window)
        )

    sort_key = struct(*order_by)
    row_segments_df = df.withColumns(
        {
            "_block": block,
            "_block_start": sort_key,
            "last": sort_key,
            "next": when(lit(False), sort_key),
            "length": lit(1),
        }
    )
    # As in first_per_key, a leading hash keeps the sorts from comparing long, similar keys.
    block_streaks_df = merge_segments(
        row_segments_df.withColumn("_hash", xxhash64(*keys))
    )
    # Only a block's first and last streaks can span blocks, so only those move to a shared window partition per key.
    is_boundary = (col("length") == col("_rows")) | col("next").isNull()
    streaks_df = merge_segments(
        block_streaks_df.withColumn("_block", when(~is_boundary, col("_block")))
    )
    return streaks_df.select(*keys, value_col, "length", "last", "next")
