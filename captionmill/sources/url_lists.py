"""URL lists: UTF-8 text with one URL per line, stored as a single file or a folder of files ordered by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    struct,
)

from captionmill.functions.text import is_blank, strip_text
from captionmill.sources import files
from captionmill.sources.scratch import store


def write_url_list(pool: DataFrame, path: str, is_sorted: bool = False) -> bool:
    """Write ``url`` ordered by ``pos``, unless ``path`` exists. Return whether the list was written.

    The output is staged and renamed on completion, so an interrupted job never leaves a partial list at ``path``.
    Set ``is_sorted`` to avoid a shuffle when ``pool`` comes directly from ``build_ordered_pool``.
    """
    spark = pool.sparkSession
    if files.exists(spark, path):
        return False
    with files.StagedOutput(spark, path) as staged:
        (pool if is_sorted else pool.orderBy("pos")).select("url").write.text(
            staged.path
        )
        staged.publish()
    return True


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the stripped, non-blank lines as ``url``, with a ``place`` sort key that gives the original order."""
    files.require_exists(spark, path, "URL list")
    lines = spark.read.text(files.escape_glob(path)).filter(~is_blank("value"))
    sort_key = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line_id"),
    )
    return lines.select(strip_text("value").alias("url"), sort_key.alias("place"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Materialize ``read_url_list`` output and make ``place`` a row index, which is cheap to group, sort and shuffle."""
    materialized = store(lines.select("url", "place.*"), "lines")
    split_keys = ["file_name", "file_block_start"]
    split_stats = materialized.groupBy(split_keys).agg(
        count("*").alias("n_lines"), F.max("line_id").alias("last_id")
    )
    # The unpartitioned window sees only one row per input split, and line IDs are contiguous within a split.
    offset = F.sum("n_lines").over(Window.orderBy(*split_keys)) - 1 - col("last_id")
    with_offsets = materialized.join(
        broadcast(split_stats.select(*split_keys, offset.alias("shift"))), split_keys
    )
    return with_offsets.select("url", (col("line_id") + col("shift")).alias("place"))


def read_url_list_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Read the URL lists that arrive in ``folder`` as a streaming DataFrame with a ``url`` column."""
    files.require_exists(spark, folder, "folder of URL lists")
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        files.escape_glob(folder)
    )
    return lines.filter(~is_blank("value")).select(strip_text("value").alias("url"))
