"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from captionmill.sources.files import TemporaryFolder, discard_checkpoint
from captionmill.sources.tables import write_table


class _Scope(NamedTuple):
    folder: str
    at_exit: ExitStack


_scope: ContextVar[_Scope | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder, falling back to a temporary directory in local mode only."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root().name


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is removed at interpreter exit."""
    return tempfile.TemporaryDirectory(
        prefix="captionmill-", ignore_cleanup_errors=True
    )


def _current_folder(spark: SparkSession) -> str:
    scope = _scope.get()
    return (
        scope.folder
        if scope
        else f"{scratch_root(spark)}/captionmill-{spark.sparkContext.applicationId}"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder."""
    return f"{_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables and checkpoints created in the block, invalidating dependent DataFrames."""
    with TemporaryFolder(
        spark, _current_folder(spark), "scope"
    ) as temp_dir, ExitStack() as exit_stack:
        token = _scope.set(_Scope(temp_dir.folder, exit_stack))
        try:
            yield
        finally:
            _scope.reset(token)


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table, which survives executor loss and supports column pruning."""
    return write_table(df, scratch_path(df.sparkSession, prefix))


@contextmanager
def stored_briefly(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Materialize ``df`` like ``store``, but delete the table on exit. Use for large intermediate results."""
    with TemporaryFolder(
        df.sparkSession, _current_folder(df.sparkSession), prefix
    ) as temp_dir:
        yield write_table(df, f"{temp_dir.folder}/table")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, preserving its partitioning and order."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root(df.sparkSession))
    checkpointed = df.checkpoint()
    if scope := _scope.get():
        scope.at_exit.callback(discard_checkpoint, checkpointed)
    return checkpointed
