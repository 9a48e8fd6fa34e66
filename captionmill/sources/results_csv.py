"""Read and write the ``ImageID,Caption`` result files of bulk runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from captionmill.sources import files

HEADER = ("ImageID", "Caption")

# Extracts the run ID from paths such as ``run-17.csv`` or ``run_id=17/part-00000.csv``.
RUN_IN_PATH = r"(?:^|/)run(?:_id=|[-_])(-?\d+)[./]"

# RFC 4180 quoting. By default Spark escapes quotes with a backslash, trims values, and drops a NUL next to a quote.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_results_csv(results: DataFrame, path: str) -> None:
    """Write ``image_id`` and ``result`` as a folder of CSV files, replacing any previous output.

    Failed results are written the same way as captions; only rows with a null ``image_id`` are dropped.
    """
    with files.StagedOutput(results.sparkSession, path) as staged:
        append_results_csv(results, staged.path)
        staged.supersede("csv")


def append_results_csv(results: DataFrame, path: str) -> None:
    """Append ``results`` as new CSV files in the folder at ``path``."""
    records = (
        results.filter(col("image_id").isNotNull())
        .select("image_id", "result")
        .toDF(*HEADER)
    )
    records.write.mode("append").options(**_CSV_OPTIONS).csv(path)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_results_csv`` as ``image_id, caption``, preserving the original strings exactly."""
    reader = spark.read.schema(", ".join(f"{name} string" for name in HEADER)).options(
        **_CSV_OPTIONS, multiLine=True
    )
    records = reader.csv(files.escape_glob(path))
    return records.select([coalesce(name, lit("")) for name in HEADER]).toDF(
        "image_id", "caption"
    )


def read_unquoted_results(
    spark: SparkSession, folder: str, run_id_pattern: str = RUN_IN_PATH
) -> DataFrame:
    """Read result files that were written without quoting, as ``file, run_id, line, image_id, caption``.

    Commas were removed from captions but not from IDs, so each line is split at its last comma. Lines without a comma
    get a null ``image_id`` and ``caption``. Header lines are skipped. ``run_id_pattern`` is matched against
    ``<parent folder>/<file name>``.
    """
    files.require_exists(spark, folder, "folder of result files")
    lines = spark.read.option("recursiveFileLookup", True).text(
        files.escape_glob(folder)
    )
    line = col("value")
    path_suffix = substring_index("_metadata.file_path", "/", -2)
    caption = when(line.contains(","), substring_index(line, ",", -1))
    return lines.filter(line != ",".join(HEADER)).select(
        col("_metadata.file_path").alias("file"),
        regexp_extract(path_suffix, run_id_pattern, 1)
        .try_cast("bigint")
        .alias("run_id"),
        line.alias("line"),
        left(line, length(line) - length(caption) - 1).alias("image_id"),
        caption.alias("caption"),
    )
