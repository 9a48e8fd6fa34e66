"""Read and write directories of individual files: images, uploads, metric scrapes and reports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import nullcontext
from fnmatch import fnmatchcase
from functools import reduce
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    element_at,
    format_string,
    get,
    lit,
    pandas_udf,
    raise_error,
    regexp_extract,
    size,
    split,
    substr,
    substring_index,
    timestamp_micros,
    try_url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from captionmill.operators.ordering import add_row_index
from captionmill.operators.python_stage import compute_columns
from captionmill.operators.sizing import use_all_cores
from captionmill.session import ship_package
from captionmill.sources import files
from captionmill.sources.scratch import store

UPLOAD_MANIFEST_SCHEMA = (
    "request_id bigint, part_no bigint, filename string, size bigint, stored_as string"
)
METRIC_FILE_GLOB = "*.prom"

_FILES_PER_CALL = 32
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = "path string, is_file boolean, length bigint, modified_at timestamp"


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list files in ``folder`` whose name matches ``pattern`` as ``path, length, modified_at``.

    The listing runs breadth-first on the executors, so no single process holds all paths. Empty files are included.
    As in Spark's built-in readers, names that start with a dot or an underscore are skipped.
    """
    files.require_exists(spark, folder, "folder")
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def iter_entries(parent: str) -> Iterator[tuple]:
        for entry in files.list_in_task(parent):
            name = entry.base_name
            if not name.startswith((".", "_")) and (
                not entry.is_file or fnmatchcase(name, pattern)
            ):
                yield f"{parent}/{name}", entry.is_file, entry.size, entry.mtime_ns and entry.mtime_ns // 1000

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for parent in batch["path"].to_pylist()
            for entry in iter_entries(parent)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema)

    levels = []
    parents = spark.range(1, numPartitions=1).select(
        lit(files.qualify_path(spark, folder)).alias("path")
    )
    while True:
        level = store(parents.mapInArrow(list_folders, _ENTRY_SCHEMA), "listing")
        levels.append(level.where("is_file").drop("is_file"))
        if level.where(~col("is_file")).isEmpty():
            return reduce(DataFrame.unionByName, levels)
        parents = (
            level.where(~col("is_file"))
            .select("path")
            .repartition(spark.sparkContext.defaultParallelism)
        )


def read_image_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files under ``folder`` as ``path, spooled_at, content``, ready for the image operators."""
    return with_file_content(
        list_files(spark, folder, pattern).select(
            "path", col("path").alias("spooled_at")
        )
    )


def read_metric_files(
    spark: SparkSession, folder: str, pattern: str = METRIC_FILE_GLOB
) -> DataFrame:
    """Read the metric text files under ``folder`` as scrapes. See ``load_scrapes`` for the path conventions."""
    return load_scrapes(list_files(spark, folder, pattern))


def load_scrapes(listing: DataFrame) -> DataFrame:
    """Load the files in ``listing`` as ``scrape_id, instance, scraped_at, body, path``.

    ``instance`` comes from the parent folder, named either ``<name>`` or ``instance=<percent-encoded name>``.
    ``scraped_at`` is parsed from file names like ``page@<epoch microseconds>.prom``, or else is the modification time.
    """
    folder = element_at(split("path", "/"), -2)
    instance = when(
        folder.startswith("instance="),
        try_url_decode(substring_index(folder, "instance=", -1)),
    )
    filename_ts = timestamp_micros(
        regexp_extract("path", r"@(-?\d{1,18})\.\w+\z", 1).try_cast("bigint")
    )
    return with_file_content(
        use_all_cores(listing).withColumn("spooled_at", col("path"))
    ).select(
        xxhash64("path", "modified_at").alias("scrape_id"),
        coalesce(instance, folder).alias("instance"),
        coalesce(filename_ts, "modified_at").alias("scraped_at"),
        col("content").cast("string").alias("body"),
        "path",
    )


def write_text(lines: DataFrame, path: str) -> None:
    """Write a single text column to the folder at ``path``, replacing any previous output."""
    with files.StagedOutput(lines.sparkSession, path) as staged:
        lines.write.text(staged.path)
        staged.supersede("txt")


def _upload_path(spark: SparkSession, root: str) -> Column:
    name = col("stored_as")
    validated_name = when(~name.rlike(r"/|\A\.{0,2}\z"), name).otherwise(
        raise_error(
            format_string("upload stored outside its request's folder: %s", name)
        )
    )
    return concat_ws(
        "/",
        lit(files.qualify_path(spark, root)),
        col("request_id").cast("string"),
        validated_name,
    )


def write_upload_folders(uploads: DataFrame, root: str) -> None:
    """Spool uploads to ``<root>/<request_id>/`` and list them in ``<root>/manifest``.

    Files are named by ``part_no``. The client-supplied filename is stored only in the manifest and is never used in
    a path. The manifest is committed last, so it never references a missing file.
    """

    def write_files(paths: list[str], contents: list[bytes | None]) -> list[tuple]:
        for path, content in zip(paths, contents):
            files.publish_in_task(path, [content or b""])
        return [(path.rpartition("/")[2],) for path in paths]

    with_names = uploads.withColumn("stored_as", format_string("part-%d", "part_no"))
    with_paths = with_names.select(
        "request_id",
        "part_no",
        "filename",
        "size",
        "content",
        _upload_path(uploads.sparkSession, root).alias("path"),
    )
    inputs = ["path", "content"]
    manifest = compute_columns(
        use_all_cores(with_paths),
        inputs,
        "stored_as string",
        lambda: nullcontext(write_files),
        _FILES_PER_CALL,
        drop=inputs,
    )
    manifest.write.parquet(f"{root}/manifest")


def with_file_content(df: DataFrame) -> DataFrame:
    """Set ``content`` to the bytes of the file at ``spooled_at``. Files are read only if the column is used."""
    ship_package(df.sparkSession)

    @pandas_udf("binary")
    def read_contents(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for paths in batches:
            for start in range(0, len(paths), _FILES_PER_CALL):
                yield paths.iloc[start : start + _FILES_PER_CALL].map(
                    files.read_in_task
                )

    return df.withColumn("content", read_contents("spooled_at"))


def read_upload_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read ``request_id, part_no, filename, size, spooled_at, content`` from one folder per request.

    If a manifest exists, the executors open its files directly, avoiding a directory listing. Otherwise the folders
    are listed, ``filename`` is the name on disk, and ``part_no`` is assigned in filename order.
    """
    if files.exists(spark, f"{root}/manifest"):
        manifest = spark.read.schema(UPLOAD_MANIFEST_SCHEMA).parquet(
            files.escape_glob(f"{root}/manifest")
        )
    else:
        manifest = _list_uploads(spark, root)
    path = _upload_path(spark, root).alias("spooled_at")
    return with_file_content(
        manifest.select("request_id", "part_no", "filename", "size", path)
    )


def _list_uploads(spark: SparkSession, root: str) -> DataFrame:
    path_parts = split(
        substr("path", lit(len(files.qualify_path(spark, root)) + 2)), "/"
    )
    listing = list_files(spark, root).where(size(path_parts) == 2)
    uploads = listing.select(
        get(path_parts, 0).try_cast("bigint").alias("request_id"),
        get(path_parts, 1).alias("filename"),
        col("length").alias("size"),
        get(path_parts, 1).alias("stored_as"),
    )
    return add_row_index(
        uploads.where(col("request_id").isNotNull()),
        ["request_id", "filename"],
        "part_no",
    )
