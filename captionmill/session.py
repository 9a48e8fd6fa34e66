"""Spark session creation and distribution of this package to executors."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from captionmill.sources import files
from captionmill.sources.scratch import scratch_root

_PACKAGE_DIR = Path(__file__).resolve().parent
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Return a UTC session with adaptive query execution. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("captionmill").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # At the default of 4096 rows, one batch of images would use gigabytes of memory.
            "spark.sql.parquet.columnarReaderBatchSize": "512",
            # Recording a Python call site for every column expression makes plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per Spark context. Call it before defining a Python stage."""
    sc = spark.sparkContext
    imported_from_archive = not _PACKAGE_DIR.is_dir()
    if sc in _contexts_with_package or imported_from_archive:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_root(spark)}/captionmill-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(files.as_uri(spark, path))
    _contexts_with_package.add(sc)
