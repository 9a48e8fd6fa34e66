"""Download Parquet metadata shards from a manifest and read their URL column in order."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import nullcontext

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, concat, lit, when

from captionmill.operators.ordering import add_row_index
from captionmill.operators.python_stage import compute_columns
from captionmill.sources import files
from captionmill.sources.scratch import store
from captionmill.sources.web import RETRIES, Web

URL_COLUMN = "url"

_MAX_NAMES_IN_MESSAGE = 20


class ShardError(ValueError):
    """Raised for invalid shards. The message lists their file names."""


def raise_on_bad_shards(bad_shards: DataFrame, message: str) -> None:
    """Raise ``ShardError`` if ``bad_shards`` is not empty, listing the first few by ``filename``."""
    names = [
        row.filename
        for row in bad_shards.select("filename")
        .orderBy("filename")
        .take(_MAX_NAMES_IN_MESSAGE)
    ]
    if names:
        raise ShardError(f"{message}: {', '.join(names)}")


def _create_listing_df(
    spark: SparkSession, entries: list[files.FileEntry]
) -> DataFrame:
    columns = {
        "filename": [entry.name for entry in entries],
        "path": [entry.path for entry in entries],
    }
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )


def _with_footer_metadata(shards: DataFrame) -> DataFrame:
    """Add ``n_rows`` and ``columns`` from the Parquet footer at ``path``; null for a null path or an invalid file."""

    def read_footer(path: str | None) -> tuple:
        if path is None:
            return None, None
        with files.open_in_task(path) as source:
            try:
                shard = pq.ParquetFile(source)
            except pa.ArrowInvalid:
                return None, None
            return shard.metadata.num_rows, shard.schema_arrow.names

    def read_footers(paths: list[str | None]) -> list[tuple]:
        return [read_footer(path) for path in paths]

    return compute_columns(
        shards,
        ["path"],
        "n_rows bigint, columns array<string>",
        lambda: nullcontext(read_footers),
        64,
    )


def read_shards(
    spark: SparkSession,
    folder: str,
    url_column: str = URL_COLUMN,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Read ``shard, row_no, url`` from the ``*.parquet`` files directly in ``folder``, or those named in ``only``.

    ``shard`` is the file name and ``row_no`` the row index within it, so together they define an order independent of
    file listing and input splits. The executors validate every footer first, because Spark would read a missing
    column as nulls and silently lose that shard's URLs.
    """
    entries = [
        entry
        for entry in files.list_folder(spark, folder, "[^.]*.parquet")
        if entry.is_file
    ]
    if only is not None:
        entries = [entry for entry in entries if entry.name in only]
    if not entries:
        raise FileNotFoundError(f"no Parquet shards in {folder}")
    if skipped := [entry.name for entry in entries if entry.name.startswith("_")]:
        raise ShardError(
            f"Spark skips files whose name starts with an underscore: {', '.join(skipped)}"
        )
    has_column = coalesce(array_contains("columns", url_column), lit(False))
    raise_on_bad_shards(
        _with_footer_metadata(_create_listing_df(spark, entries)).filter(~has_column),
        f"no column {url_column!r} in",
    )

    quoted = "`" + url_column.replace("`", "``") + "`"
    df = spark.read.schema(f"{quoted} string").parquet(
        *[files.escape_glob(entry.path) for entry in entries]
    )
    return df.select(
        files.source_file_name().alias("shard"),
        col("_metadata.row_index").alias("row_no"),
        col(quoted).alias("url"),
    )


def scan_url_metadata(
    spark: SparkSession, folder: str, url_column: str = URL_COLUMN
) -> DataFrame:
    """Read a folder of shards as ``pos, shard, url``, with ``pos`` ordered by file name and then row index."""
    return add_row_index(
        read_shards(spark, folder, url_column), ["shard", "row_no"]
    ).drop("row_no")


def stage_shards(
    manifest: DataFrame, folder: str, web_client: Web, retries: int = RETRIES
) -> DataFrame:
    """Download the shards in ``manifest`` (``filename, url``) that are missing from ``folder``.

    Returns ``filename, status, attempts, n_rows``, with status ``present``, ``downloaded`` or ``failed``. Existing
    shards are neither requested nor modified. A failed download leaves no file and does not stop the others.
    """
    spark = manifest.sparkSession
    raise_on_bad_shards(
        manifest.filter(col("filename").rlike(r"/|\A\.{0,2}\z")),
        "not a plain file name",
    )
    existing = _create_listing_df(
        spark, [entry for entry in files.list_folder(spark, folder) if entry.is_file]
    ).select("filename")
    path = concat(lit(files.qualify_path(spark, folder) + "/"), "filename")
    shards = manifest.select("filename", "url", path.alias("path"))

    succeeded = col("error_kind").isNull()
    downloads = web_client.save(
        shards.join(existing, "filename", "anti"), retries
    ).select(
        "filename",
        when(succeeded, col("path")).alias("path"),
        when(succeeded, "downloaded").otherwise("failed").alias("status"),
        "attempts",
    )
    skipped = shards.join(existing, "filename", "semi").select(
        "filename", "path", lit("present").alias("status"), lit(0).alias("attempts")
    )
    report = _with_footer_metadata(downloads.unionByName(skipped)).select(
        "filename", "status", "attempts", "n_rows"
    )
    return store(report, "staged-shards")
