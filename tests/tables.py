"""Helpers for creating small test tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from captionmill.schemas import TABLE_SCHEMAS

BASE_TIME = datetime(2025, 5, 12, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Create an Arrow table from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_parquet(path: Path, schema: str, rows: Sequence[tuple], **options) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path, **options)


def snapshot_files(directory: Path) -> dict[str, tuple]:
    """Return the content and mtime of every file under ``directory``, for asserting that a job changed nothing."""
    files = [path for path in directory.rglob("*") if path.is_file()]
    return {str(path): (path.read_bytes(), path.stat().st_mtime_ns) for path in files}
