"""File system access for local disks, HDFS and object stores.

Functions that take a session use the Hadoop FileSystem API for path operations on the driver. Functions for use
inside tasks use Arrow instead, because tasks have no session or JVM gateway.
"""

from __future__ import annotations

import functools
import posixpath
import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

# Spark's readers skip names that start with a dot.
_STAGING_PREFIX = ".draft"


class FileEntry(NamedTuple):
    """A file or folder; ``path`` is fully qualified."""

    path: str
    name: str
    is_file: bool


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and working directory, so that it resolves identically on every machine."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a qualified, percent-encoded URI, for the Spark APIs that require one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` with ``description`` in the message if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_folder(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[FileEntry]:
    """List the entries of ``folder`` matching ``pattern``, sorted by name. Return ``[]`` if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    entries = []
    for status in fs.globStatus(hadoop_path) or []:
        path = status.getPath().toString()
        entries.append(FileEntry(path, posixpath.basename(path), status.isFile()))
    return sorted(entries, key=lambda entry: entry.name)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``. Raise ``FileExistsError`` rather than overwrite an existing ``target``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target):
        raise FileExistsError(target)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


class TemporaryFolder:
    """Context manager that creates a folder under ``parent`` and deletes it on exit.

    Besides these folders, the package deletes only its own checkpoints, the temporary folder it creates for a local
    session, and partial files written by ``publish_in_task``.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.spark = spark
        self.folder = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")

    def __enter__(self):
        make_folder(self.spark, self.folder)
        return self

    def __exit__(self, *_exc_info) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.folder)
        fs.delete(hadoop_path, True)


def discard_checkpoint(frozen: DataFrame) -> None:
    """Delete the checkpoint folder of ``frozen``, a DataFrame this package created with ``checkpoint()``."""
    fs, hadoop_path = _resolve_hadoop_path(
        frozen.sparkSession, frozen._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    fs.delete(hadoop_path, True)


class StagedOutput(TemporaryFolder):
    """An output staged at ``path``, hidden from readers until ``publish`` moves it to ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, posixpath.dirname(target.rstrip("/")), _STAGING_PREFIX)
        self.target = target
        self.path = f"{self.folder}/output"

    def publish(self) -> None:
        rename(self.spark, self.path, self.target)

    def supersede(self, extension: str) -> None:
        """Publish the output, first backing up any existing output to the sibling path ``.earlier-<name>-<id>``."""
        check_replaceable(self.spark, self.target, extension)
        if exists(self.spark, self.target):
            parent, name = posixpath.split(self.target.rstrip("/"))
            rename(
                self.spark,
                self.target,
                posixpath.join(parent, f".earlier-{name}-{uuid.uuid4().hex}"),
            )
        self.publish()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(data)
    finally:
        stream.close()


def check_replaceable(spark: SparkSession, path: str, extension: str) -> None:
    """Raise unless ``path`` is missing or contains only a previous Spark output of ``*.extension`` files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    output_pattern = re.compile(
        rf"_SUCCESS|_temporary|\..*\.crc|part-.*\.{extension}|\w+=.*"
    )
    if fs.isFile(hadoop_path) or not all(
        output_pattern.fullmatch(entry.name) for entry in list_folder(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier {extension} output"
        )


def source_file_name() -> Column:
    """Return the name of each row's source file, with Spark's percent-encoding decoded."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


@functools.cache
def _get_arrow_filesystem(
    scheme: str, authority: str
) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )


def _resolve_arrow_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system for ``path`` and the path within it.

    The path is parsed manually because Hadoop paths look like URIs but are not percent-encoded.
    """
    scheme, authority, fs_path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(/.*)", path
    ).groups("")
    fs, root = _get_arrow_filesystem(scheme, authority)
    return fs, root.rstrip("/") + fs_path


def open_in_task(path: str) -> pa.NativeFile:
    """Open a fully qualified path for reading."""
    fs, fs_path = _resolve_arrow_path(path)
    return fs.open_input_file(fs_path)


def read_in_task(path: str) -> bytes:
    with open_in_task(path) as source:
        return source.read()


def list_in_task(folder: str) -> list[arrow_fs.FileInfo]:
    """List the entries of a fully qualified folder, non-recursively."""
    fs, fs_path = _resolve_arrow_path(folder)
    return fs.get_file_info(arrow_fs.FileSelector(fs_path))


def read_parquet_in_task(path: str) -> pa.Table:
    """Read a small Parquet file or folder, given by its fully qualified path, into memory."""
    fs, fs_path = _resolve_arrow_path(path)
    return pq.read_table(fs_path, filesystem=fs)


def publish_in_task(path: str, chunks: Iterable[bytes]) -> None:
    """Atomically write ``chunks`` to a fully qualified path.

    If the file already exists, it is left unchanged and ``chunks`` is not consumed, so task retries are idempotent.
    """
    fs, fs_path = _resolve_arrow_path(path)
    if fs.get_file_info(fs_path).is_file:
        return
    fs.create_dir(posixpath.dirname(fs_path))
    staging_path = f"{posixpath.dirname(fs_path)}/{_STAGING_PREFIX}-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(staging_path, compression=None)
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
    except BaseException:
        fs.delete_file(staging_path)
        raise
    fs.move(staging_path, fs_path)
