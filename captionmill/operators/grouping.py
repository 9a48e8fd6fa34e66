"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, with any additional ``aggregates`` over the group.

    Unlike a ranking window, this aggregates map-side, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    sort_names = [col for col in order_by if isinstance(col, str)]
    sort_cols = [
        col if isinstance(col, str) else col.alias(f"_rank{i}")
        for i, col in enumerate(order_by)
    ]
    first_row = F.min(
        struct(*sort_cols, *[name for name in value_cols if name not in sort_names])
    ).alias("_first")
    # Spark uses sort aggregation for structs and compares an 8-byte prefix first. All URLs share that prefix, whereas
    # a leading hash resolves nearly every comparison. Other keys skip the hash so joins can reuse their partitioning.
    hash_prefix = [xxhash64("url").alias("_hash")] if "url" in keys else []
    grouped = df.groupBy(*hash_prefix, *keys).agg(first_row, *aggregates)
    agg_cols = grouped.columns[grouped.columns.index("_first") + 1 :]
    return grouped.select(*keys, *[f"_first.{name}" for name in value_cols], *agg_cols)
