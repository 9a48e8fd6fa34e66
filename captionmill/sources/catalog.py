"""Readers for the service's input tables, stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from captionmill.schemas import TABLE_SCHEMAS
from captionmill.sources import files


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the declared schema of the input table ``name``, avoiding a schema inference job."""
    files.require_exists(spark, path, f"table {name}")
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return (
        spark.read.schema(schema).parquet(files.escape_glob(path)).select(*schema.names)
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), name)


def read_table_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir``, using the schema of the input table ``name``."""
    files.require_exists(spark, source_dir, f"folder of {name}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files.escape_glob(source_dir))
