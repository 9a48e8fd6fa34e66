"""CLI entry point: ``python -m captionmill.llm <job> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from captionmill.llm.queries import JOBS
from captionmill.session import build_session
from captionmill.sources.scratch import scratch_scope
from captionmill.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="captionmill.llm", description="Run a corpus job and write it as Parquet."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the documents, pages, benchmark and labels",
    )
    parser.add_argument("--output", required=True, help="where to write")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        write_table(jobs[args.job](spark, args.data), args.output)


if __name__ == "__main__":
    main()
