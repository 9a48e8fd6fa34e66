"""Persistence layer of the upload service: jobs and their tasks, rejections, results pages and audit logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from captionmill.functions.filenames import derive_job_id
from captionmill.operators import jobs, uploads
from captionmill.operators.images import Captioner
from captionmill.operators.joins import lookup_join
from captionmill.operators.uploads import UploadRules
from captionmill.schemas import TABLE_SCHEMAS
from captionmill.sources.catalog import table_path
from captionmill.sources.folders import read_upload_folders
from captionmill.sources.tables import BatchTable


class UploadStore:
    """The tables under ``root`` that record the outcome of each upload request.

    ``admissions`` holds each request's validation result and is written first. The other four tables are derived from
    it per batch, ``jobs`` last, so every stored job has all its tasks and the next call resumes any interrupted batch.
    ``refusals`` holds rejected requests and skipped files, the latter with their ``part_no``. ``events`` holds job
    events, which can serve as input to the page, progress and poll reports.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.admissions = BatchTable(
            spark,
            f"{root}/admissions",
            "request_id bigint, received_at timestamp, n_files bigint, request_bytes bigint,"
            " reject_reason string, total_tasks bigint",
        )
        self.tasks = BatchTable(
            spark,
            f"{root}/tasks",
            "request_id bigint, task_idx int, job_id string, filename string,"
            " error_kind string, caption string, result string",
        )
        self.refusals = BatchTable(
            spark,
            f"{root}/refusals",
            "request_id bigint, part_no bigint, filename string, reason string",
        )
        self.events = BatchTable(
            spark, table_path(root, "job_events"), TABLE_SCHEMAS["job_events"]
        )
        self.jobs = BatchTable(
            spark,
            f"{root}/jobs",
            "job_id string, request_id bigint, received_at timestamp, total_tasks bigint",
        )

    def process(
        self,
        requests: DataFrame,
        files: DataFrame,
        captioner: Captioner,
        rules: UploadRules = UploadRules(),
    ) -> None:
        """Validate new requests and caption the files of the accepted ones."""
        new_requests = requests.join(self.admissions.read(), "request_id", "anti")
        self.admissions.append(uploads.validate_requests(new_requests, files, rules))
        for batch_id in sorted(
            set(self.admissions.batches()) - set(self.jobs.batches())
        ):
            self.carry_out(batch_id, files, captioner, rules)

    def process_folders(
        self,
        requests: DataFrame,
        upload_dir: str,
        captioner: Captioner,
        rules: UploadRules = UploadRules(),
    ) -> None:
        """Run ``process`` on files stored on disk in one directory per request."""
        self.process(
            requests,
            read_upload_folders(requests.sparkSession, upload_dir),
            captioner,
            rules,
        )

    def carry_out(
        self, batch_id: int, files: DataFrame, captioner: Captioner, rules: UploadRules
    ) -> None:
        """Write the tasks, events, rejections and jobs for one batch of ``admissions``."""
        admissions = self.admissions.read_batch(batch_id)
        if not self.tasks.has_batch(batch_id):
            self.tasks.write(
                uploads.caption_uploads(admissions, files, captioner, rules), batch_id
            )
        self.events.write(
            uploads.job_events(admissions, self.tasks.read_batch(batch_id)), batch_id
        )

        reason = col("reject_reason")
        rejected = admissions.filter(reason.isNotNull()).select(
            "request_id", reason.alias("reason")
        )
        skipped = uploads.get_skipped_files(admissions, files, rules)
        self.refusals.write(
            rejected.unionByName(skipped, allowMissingColumns=True), batch_id
        )
        self.jobs.write(
            admissions.filter(reason.isNull()).withColumn(
                "job_id", derive_job_id(col("request_id"))
            ),
            batch_id,
        )

    def outcomes(self) -> DataFrame:
        """Return one row per request, with its status and captions."""
        return uploads.build_request_outcomes(self.admissions.read(), self.tasks.read())

    def page_lines(self) -> DataFrame:
        """Build every job's results page from the stored events, with one row per task."""
        requests = self.jobs.read().select("job_id", "request_id")
        return lookup_join(
            jobs.page_lines(self.events.read()), requests, "job_id", "inner"
        )

    def pages(self, job_ids: Sequence[str]) -> DataFrame:
        """Look up the results pages for a small list of job IDs; ``found`` is false for an unknown ID."""
        requested_ids = self.events.spark.createDataFrame(
            [(job_id,) for job_id in job_ids], "job_id string"
        )
        return jobs.lookup_jobs(
            requested_ids,
            jobs.build_results_pages(
                self.events.read().filter(col("job_id").isin(*job_ids))
            ),
        )


def rebuild_job_store(events: DataFrame, table_dir: str) -> DataFrame:
    """Rebuild the results pages from the job events, upserting only new or changed pages."""
    schema = "job_id string, status string, progress int, filenames array<string>, results array<string>"
    table = BatchTable(events.sparkSession, table_dir, schema, keys=["job_id"])
    pages = jobs.build_results_pages(events)
    table.append(pages.join(table.read(), pages.columns, "anti"))
    return table.read()


def record_upload_audit(
    requests: DataFrame,
    files: DataFrame,
    table_dir: str,
    rules: UploadRules = UploadRules(),
) -> DataFrame:
    """Append the requests' missing entries to the upload audit log, and return the log."""
    entries = uploads.build_upload_audit_entries(
        uploads.validate_requests(requests, files, rules), files, rules
    )
    return _append_entries(entries, table_dir)


def record_job_audit(events: DataFrame, table_dir: str) -> DataFrame:
    """Append the events' missing entries to the job audit log, and return the log."""
    return _append_entries(jobs.build_job_audit_entries(events), table_dir)


def _append_entries(entries: DataFrame, table_dir: str) -> DataFrame:
    table = BatchTable(
        entries.sparkSession, table_dir, entries.schema.toNullable().toDDL()
    )
    table.append_missing(entries, "entry_id")
    return table.read().drop("entry_id")
