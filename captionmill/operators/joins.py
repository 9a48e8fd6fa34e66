"""Join strategies for skewed keys and for tables that contain image data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from captionmill.operators.sizing import is_broadcastable, is_broadcast_enabled

KEY_LIST_BYTES = 256 * 1024 * 1024

_HASH_ENTRY_BYTES = 96


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    If either side is known to be small, skew is harmless and Spark decides whether to broadcast. Otherwise, fall
    back to ``salted_join``.
    """
    if is_broadcastable(lookup) or is_broadcastable(df):
        return df.join(lookup, on, how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Shuffle-join ``df`` to ``lookup``, salting hot keys to distribute them across all shuffle partitions.

    A key is hot if it has more rows than the average partition, so there are fewer hot keys than partitions. This
    bounds both the hot key broadcast and the number of replicated lookup rows. Other keys join as usual.
    Adaptive query execution alone is not enough, because it does not split a skewed join when one side is an aggregate.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(xxhash64(on).alias("_hot")).count()
    avg_partition_rows = key_counts.select(F.sum("count") / num_partitions).scalar()
    hot_keys = broadcast(
        key_counts.filter(col("count") > avg_partition_rows).select("_hot")
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        flagged = side.join(hot_keys, xxhash64(on) == col("_hot"), "left")
        return flagged.withColumn(
            "_salt", when(col("_hot").isNull(), 1).otherwise(num_partitions)
        ).drop("_hot")

    # The salt is stable across task retries. The hash splits a key within a partition; the partition ID splits duplicates.
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("bigint", "int", "string", "timestamp")
    ]
    salt = pmod(
        F.hash(lit(0), *hash_cols).cast("bigint") + spark_partition_id(), col("_salt")
    ).cast("int")
    salted = with_salt_count(df).withColumn("_salt", salt)
    replicated = with_salt_count(lookup).withColumn(
        "_salt", explode(sequence(lit(0), col("_salt") - 1))
    )
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")


def fits_broadcast(keys: DataFrame) -> bool:
    """Check whether ``keys`` can be broadcast. Avoiding an image shuffle justifies a far higher limit than Spark's."""
    row_bytes = octet_length(concat_ws("", *keys.columns)) + _HASH_ENTRY_BYTES
    return (
        is_broadcast_enabled(keys)
        and (keys.select(F.sum(row_bytes)).first()[0] or 0) <= KEY_LIST_BYTES
    )


def join_images(
    images: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join ``lookup`` to ``images`` if it fits in ``KEY_LIST_BYTES``; otherwise shuffle both sides."""
    return images.join(broadcast(lookup) if fits_broadcast(lookup) else lookup, on, how)


def filter_images_by_keys(images: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``images`` to the distinct ``keys`` on all columns of ``keys``."""
    return join_images(images, keys, keys.columns, "semi")
