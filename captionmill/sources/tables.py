"""Parquet storage for write-once tables and append-only, batch-partitioned tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from captionmill.operators.grouping import first_per_key
from captionmill.operators.joins import lookup_join
from captionmill.sources import files


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path``, which must not exist yet, and return a DataFrame backed by the written files."""
    if files.exists(df.sparkSession, path):
        raise FileExistsError(f"output exists already: {path}")
    df.write.partitionBy(list(partition_by)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``write_table``, but replace any existing table at ``path``, keeping it as a hidden sibling backup."""
    files.check_replaceable(df.sparkSession, path, "parquet")
    with files.StagedOutput(df.sparkSession, path) as staged:
        df.write.partitionBy(list(partition_by)).parquet(staged.path)
        staged.supersede("parquet")
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


@dataclass(frozen=True)
class BatchTable:
    """A plain Parquet table partitioned by ``batch``, readable with ``spark.read.parquet``.

    Each batch is staged under a hidden name and committed by rename, so an interrupted job leaves the table unchanged.
    Writes are idempotent per batch ID, and batches are never rewritten or deleted. With ``keys``, the table supports
    merge-on-read upserts: a batch holds only changed rows, at most one per key, which supersede earlier versions.

    Concurrent writers are not supported. Reads are snapshots and do not include batches written later.
    A nonzero ``rows_per_file`` keeps files small for readers that load individual files.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    rows_per_file: int = 0

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def batches(self) -> list[int]:
        entries = files.list_folder(self.spark, self.path, "batch=*")
        return sorted(int(entry.name.removeprefix("batch=")) for entry in entries)

    def has_batch(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._folder(batch_id))

    def read(self) -> DataFrame:
        """Return the current rows, keeping only the latest row per key if ``keys`` is set."""
        df = self.history()
        if self.keys:
            df = first_per_key(df, self.keys, [-col("batch")])
        return df.select(self.columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan(self._folder(batch_id), self.schema)

    def history(self) -> DataFrame:
        """Return all rows, including superseded versions, with the ``batch`` column."""
        files.make_folder(self.spark, self.path)
        return self._scan(self.path, f"{self.schema}, batch bigint")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, unless that batch already exists."""
        if not self.has_batch(batch_id):
            with files.StagedOutput(self.spark, self._folder(batch_id)) as staged:
                self._save(df, staged.path, batch_id)
                staged.publish()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as the next batch. An empty batch is skipped unless it is the table's first."""
        batch_id = max(self.batches(), default=-1) + 1
        with files.StagedOutput(self.spark, self._folder(batch_id)) as staged:
            self._save(df, staged.path, batch_id)
            if batch_id == 0 or not self._scan(staged.path, self.schema).isEmpty():
                staged.publish()

    def append_missing(self, df: DataFrame, key_column: str) -> None:
        """Append only rows whose ``key_column`` value is not in the table yet, so replays are idempotent."""
        if self.batches():
            df = lookup_join(
                df, self.history().select(key_column).distinct(), key_column, "anti"
            )
        self.append(df)

    def upsert_better(self, df: DataFrame, order_by: Sequence[Column]) -> None:
        """Upsert ``df``, keeping the row that sorts first by ``order_by`` for each key. Ties keep the existing row."""
        # Superseded rows never rank first, so using the full history avoids a separate shuffle to deduplicate it.
        candidates = self.history().unionByName(df, allowMissingColumns=True)
        is_new = col("batch").isNull()
        self.append(
            first_per_key(candidates, self.keys, [*order_by, is_new]).filter(is_new)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _save(self, df: DataFrame, folder: str, batch_id: int) -> None:
        df.to(StructType.fromDDL(self.schema)).write.option(
            "maxRecordsPerFile", self.rows_per_file
        ).parquet(folder)

    def _scan(self, folder: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(files.escape_glob(folder))


class HourlyTable(BatchTable):
    """A batch table subpartitioned by ``hour`` that can read selected hours without listing other partitions.

    Each batch has one folder per hour, and ``_hours/<hour>/`` indexes the batches that contain that hour.
    """

    def read_hours(self, hours: Iterable[int]) -> DataFrame:
        indexed_folders = (
            f"{self._folder(int(entry.name))}/hour={hour}"
            for hour in hours
            for entry in files.list_folder(self.spark, f"{self.path}/_hours/{hour}")
        )
        # A batch is indexed before it is committed, so an interrupted job may have left a dangling index entry.
        folders = [
            files.escape_glob(folder)
            for folder in indexed_folders
            if files.exists(self.spark, folder)
        ]
        if not folders:
            return self.spark.range(0).to(StructType.fromDDL(self.schema))
        reader = self.spark.read.schema(f"{self.schema}, batch bigint").option(
            "basePath", self.path
        )
        return reader.parquet(*folders).select(self.columns)

    def _save(self, df: DataFrame, folder: str, batch_id: int) -> None:
        df.to(StructType.fromDDL(self.schema)).hint(
            "rebalance", "hour"
        ).write.partitionBy("hour").parquet(folder)
        for entry in files.list_folder(self.spark, folder, "hour=*"):
            files.make_folder(
                self.spark,
                f"{self.path}/_hours/{entry.name.removeprefix('hour=')}/{batch_id}",
            )
