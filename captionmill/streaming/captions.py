"""Streaming jobs that caption incoming URLs and uploads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from captionmill.operators.captioning import BulkSetup
from captionmill.operators.images import Captioner
from captionmill.operators.pool import drop_blank_urls
from captionmill.operators.uploads import UploadRules, validate_requests
from captionmill.plans.bulk import BUDGET_HOURS
from captionmill.plans.cache import JobCache
from captionmill.plans.uploads import UploadStore
from captionmill.sources.catalog import read_table
from captionmill.streaming.job import StreamJob


class UrlCaptionStream(StreamJob):
    """Captions a stream of ``url`` rows, with optional ``shard, row_no`` columns, and writes the ``results`` table.

    Downloads are added to the cache at ``cache_dir``. Lookups use the cache snapshot from when the job was first
    created, tracked in ``cache_start`` across restarts, so captions do not depend on micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, root: str, cache_dir: str, setup: BulkSetup
    ):
        super().__init__(spark, root)
        cache_start = self._table("cache_start", "first_new_batch bigint")
        initial_value = lit(JobCache(spark, cache_dir).first_new_batch).alias(
            "first_new_batch"
        )
        cache_start.write(spark.range(1, numPartitions=1).select(initial_value), 0)
        self.cache = JobCache(
            spark, cache_dir, setup.key_by, cache_start.read().first().first_new_batch
        )
        self.setup = setup
        self.results = self._table(
            "results",
            "shard string, row_no bigint, url string, image_id string, cache_hit boolean,"
            " error_kind string, caption string, result string, outcome string",
        )

    def run(
        self,
        source: DataFrame,
        budget: timedelta | None = timedelta(hours=BUDGET_HOURS),
        poll: timedelta | None = None,
    ) -> DataFrame:
        return super().run(source, budget, poll)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.results.has_batch(batch_id):
            self.results.write(
                self.cache.caption_urls(drop_blank_urls(batch_df), self.setup), batch_id
            )

    def result(self) -> DataFrame:
        return self.results.read()


class UploadStream(StreamJob):
    """Processes a stream of upload requests and writes to the tables of an ``UploadStore``.

    ``files_dir`` is the Parquet table of uploaded files. It is reloaded for each micro-batch, and must already
    contain a request's files when the request arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        files_dir: str,
        captioner: Captioner,
        rules: UploadRules = UploadRules(),
    ):
        super().__init__(spark, root)
        self.files_dir = files_dir
        self.captioner = captioner
        self.rules = rules
        self.store = UploadStore(spark, root)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # Request IDs in a micro-batch are close together, so a range filter lets the scan skip most of the table.
        min_id, max_id = batch_df.select(
            F.min("request_id"), F.max("request_id")
        ).first()
        in_range = col("request_id").between(lit(min_id), lit(max_id))
        files = read_table(self.spark, self.files_dir, "upload_files").filter(in_range)
        new_requests = batch_df.join(
            self.store.admissions.read().filter(in_range), "request_id", "anti"
        )
        self.store.admissions.write(
            validate_requests(new_requests, files, self.rules), batch_id
        )
        self.store.carry_out(batch_id, files, self.captioner, self.rules)

    def result(self) -> DataFrame:
        return self.store.outcomes()
