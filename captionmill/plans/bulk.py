"""Bulk captioning jobs: process a URL list, resume incomplete runs and retry unavailable URLs."""

from __future__ import annotations

import logging
import math
import threading
import time
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from captionmill.functions.labels import (
    FINISHED_OUTCOMES,
    URL_UNAVAILABLE,
    get_bulk_labels,
    result_label,
    result_outcome,
)
from captionmill.functions.reports import (
    NOT_STARTED_LINE,
    PROGRESS_LINE,
    format_final_report,
)
from captionmill.operators import captioning
from captionmill.operators.captioning import NOT_STARTED, RESULT_COLUMNS, BulkSetup
from captionmill.operators.joins import lookup_join
from captionmill.operators.pool import aggregate_first_positions, strip_urls
from captionmill.operators.runs import (
    PROGRESS_INTERVAL,
    latest_first_order,
    latest_results,
    select_url_results,
    with_throughput,
)
from captionmill.plans.cache import JobCache
from captionmill.plans.deadline import (
    GRACE_SECONDS,
    STRAGGLER_SECONDS,
    cancelled_at,
    has_passed,
    waves,
)
from captionmill.plans.run_log import RunLog, now
from captionmill.sources import files
from captionmill.sources.folders import write_text
from captionmill.sources.results_csv import append_results_csv, write_results_csv
from captionmill.sources.scratch import (
    scratch_path,
    scratch_scope,
    store,
    stored_briefly,
)
from captionmill.sources.tables import BatchTable
from captionmill.sources.url_lists import number_lines, read_url_list
from captionmill.sources.web import RETRIES

log = logging.getLogger(__name__)

BUDGET_HOURS = 24.0

_DONE = (
    "url string, lines bigint, image_id string, cache_key string, cache_hit boolean, error_kind string, caption string,"
    " result string, outcome string, instance string, submitted_at timestamp, finished_at timestamp"
)
_COPIES_PER_ARRAY = 100_000


@dataclass(frozen=True)
class BulkRun:
    """Output of a run: ``results`` (one row per input line), a single-row ``summary`` and its text ``report``."""

    results: DataFrame
    summary: DataFrame
    report: str


def caption_url_list(
    spark: SparkSession,
    url_list_path: str,
    cache_dir: str,
    output_dir: str,
    setup: BulkSetup,
    budget_hours: float | None = None,
    log_dir: str | None = None,
) -> BulkRun:
    """Caption every line of a URL list, overwriting ``results.csv`` and ``report.txt`` in ``output_dir``.

    The list is processed in order, in waves (batches) of a few minutes each. Each wave caches its downloads and writes
    its results to the CSV and the task log, so ``resume_captioning`` can continue a killed run. The log is written to
    ``log_dir``, which defaults to ``output_dir``. Stragglers are deferred until after the last wave. Progress is
    logged every 30 seconds.

    Once ``budget_hours`` have elapsed, all finished captions are kept. In-flight lines are marked ``pending``; the
    rest are marked ``not_started`` and do not count as submitted.
    """
    start_time = time.monotonic()
    budget_seconds = math.inf if budget_hours is None else budget_hours * 3600
    csv_path = f"{output_dir}/results.csv"
    report_path = f"{output_dir}/report.txt"
    files.check_replaceable(spark, csv_path, "csv")
    files.check_replaceable(spark, report_path, "txt")
    lines = read_url_list(spark, url_list_path)
    run_log = RunLog(spark, log_dir or output_dir)
    cache = JobCache(spark, cache_dir, setup.key_by)
    routed_urls = cache.route(
        aggregate_first_positions(number_lines(lines), F.count("*").alias("lines"))
    )
    runner = _WaveRunner(cache, setup, run_log, csv_path, start_time + budget_seconds)
    with _log_progress_periodically(runner.tally, start_time):
        url_results = runner.work_through(routed_urls)
    run_log.close(budget_hours)

    timing = {
        "budget_hours": lit(budget_hours).cast("double"),
        "seconds": lit(time.monotonic() - start_time),
    }
    summary = with_throughput(
        _build_summary(routed_urls, runner.tally).withColumns(timing)
    )
    not_started_line = when(
        col(NOT_STARTED) > 0, format_string(NOT_STARTED_LINE, NOT_STARTED)
    )
    report = summary.select(
        concat_ws("\n", format_final_report(), not_started_line)
    ).first()[0]
    write_text(spark.range(1, numPartitions=1).select(lit(report)), report_path)
    log.info("run finished\n%s", report)
    results = lookup_join(
        lines.select("url"), url_results.select(*RESULT_COLUMNS), "url"
    )
    return BulkRun(results.fillna({"outcome": NOT_STARTED}), summary, report)


class _WaveRunner:
    """Captions routed URLs in waves until ``deadline`` (``time.monotonic()``), publishing results after each wave."""

    def __init__(
        self,
        cache: JobCache,
        setup: BulkSetup,
        run_log: RunLog,
        csv_path: str,
        deadline: float,
    ):
        self.cache = cache
        self.setup = setup
        self.run_log = run_log
        self.csv_path = csv_path
        self.deadline = deadline
        self.spark = cache.table.spark
        self.waves = BatchTable(self.spark, scratch_path(self.spark, "waves"), _DONE)
        self.tally: Counter = Counter()
        self.most_copies = 1

    def work_through(self, routed_urls: DataFrame) -> DataFrame:
        """Run the waves, retry stragglers if time remains, and return one row per URL included in a wave."""
        min_wave_size = (
            self.setup.captioner.task_size * self.spark.sparkContext.defaultParallelism
        )
        for wave in waves(routed_urls, ["place"], min_wave_size, self.deadline):
            self._run(wave, min(self.deadline, time.monotonic() + STRAGGLER_SECONDS))
        unfinished = self.waves.read().filter(isnull("finished_at"))
        if self.tally["pending"] + self.tally[NOT_STARTED] and not has_passed(
            self.deadline
        ):
            self.tally["pending"] = 0
            unfinished = self._run(
                routed_urls.join(unfinished, "url", "semi"), self.deadline
            ).filter(isnull("finished_at"))

        if self.tally["pending"] or not self.waves.batches():
            self._publish(
                unfinished.filter(col("outcome") == "pending"),
                is_first=not self.waves.batches(),
            )
        return self.waves.read().filter(isnotnull("finished_at")).union(unfinished)

    def _run(self, wave: DataFrame, wave_deadline: float) -> DataFrame:
        batch_id = len(self.waves.batches())
        stop_time = time.time() + wave_deadline - time.monotonic()
        self.tally["active"], max_copies = wave.select(
            F.sum("lines"), F.max("lines")
        ).first()
        self.most_copies = max(self.most_copies, max_copies)
        fallback_results = wave.withColumns(
            {"outcome": lit("pending"), "submitted_at": lit(now())}
        )
        with cancelled_at(self.spark, wave_deadline + GRACE_SECONDS), scratch_scope(
            self.spark
        ):
            with self.cache.captions(wave, self.setup, stop_time) as captions:
                self.waves.write(captions, batch_id)
        if not self.waves.has_batch(batch_id):
            self.waves.write(fallback_results, batch_id)

        results = self.waves.read_batch(batch_id)
        self._publish(results.filter(isnotnull("finished_at")), is_first=batch_id == 0)
        self.tally.update(
            dict(results.groupBy("outcome").sum("lines").collect()),
            active=-self.tally["active"],
        )
        return results

    def _publish(self, urls: DataFrame, is_first: bool) -> None:
        tasks = _explode_to_lines(urls, self.most_copies)
        write_csv = write_results_csv if is_first else append_results_csv
        write_csv(tasks.filter(isnotnull("finished_at")), self.csv_path)
        self.run_log.add_tasks(tasks)


@contextmanager
def _log_progress_periodically(
    line_counts: Counter, start_time: float
) -> Iterator[None]:
    """Periodically log line counts by outcome for finished waves, reporting the current wave's lines as active."""
    stop_event = threading.Event()

    def log_progress() -> None:
        while not stop_event.wait(PROGRESS_INTERVAL.total_seconds()):
            finished = [line_counts[outcome] for outcome in FINISHED_OUTCOMES]
            elapsed = time.monotonic() - start_time
            active = line_counts["active"] + line_counts["pending"]
            rate = f"{line_counts['success'] / elapsed:.2f}"
            hours = f"{elapsed / 3600:.2f}"
            log.info(
                PROGRESS_LINE, sum(finished) + active, *finished, active, rate, hours
            )

    reporter = threading.Thread(target=log_progress, daemon=True)
    reporter.start()
    try:
        yield
    finally:
        stop_event.set()
        reporter.join()


def _explode_to_lines(urls: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``lines`` times. Heavily duplicated URLs are chunked and repartitioned first to avoid skew."""
    if max_copies > _COPIES_PER_ARRAY:
        remaining = explode(sequence("lines", lit(1), lit(-_COPIES_PER_ARRAY)))
        chunks = urls.withColumn("lines", remaining).repartition(
            urls.sparkSession.sparkContext.defaultParallelism
        )
        urls = chunks.withColumn("lines", least("lines", lit(_COPIES_PER_ARRAY)))
    return urls.withColumn("lines", explode(sequence(lit(1), "lines"))).drop("lines")


def _build_summary(routed_urls: DataFrame, line_counts: Counter) -> DataFrame:
    def count_lines_where(condition: str) -> Column:
        return zeroifnull(F.sum(when(expr(condition), col("lines"))))

    outcome_counts = {
        name: line_counts[name] for name in (*FINISHED_OUTCOMES, "pending")
    }
    counts = {"submitted": sum(outcome_counts.values()), **outcome_counts}
    input_stats = routed_urls.agg(
        count_lines_where("cache_hit").alias("cache_hits"),
        count_lines_where("NOT cache_hit AND cache_key IS NOT NULL").alias(
            "cache_misses"
        ),
        (count_lines_where("true") - counts["submitted"]).alias(NOT_STARTED),
    )
    return input_stats.withColumns(
        {name: lit(count).cast("bigint") for name, count in counts.items()}
    )


def collection_table(spark: SparkSession, path: str) -> BatchTable:
    """Return a collection's results table, keyed by URL. ``origin`` is ``log``, ``new`` or ``retry``."""
    return BatchTable(
        spark,
        path,
        "url string, origin string, result string, outcome string, caption string",
        ["url"],
    )


def _with_outcomes(results: DataFrame) -> DataFrame:
    outcome = result_outcome(col("result"))
    return results.withColumns(
        {"outcome": outcome, "caption": when(outcome == "success", col("result"))}
    )


def resume_captioning(
    target_urls: DataFrame,
    task_log: DataFrame,
    cache_dir: str,
    table_dir: str,
    setup: BulkSetup,
) -> DataFrame:
    """Backfill the collection table with one result per distinct URL in ``target_urls``, and return it.

    URLs with a result logged by any run reuse the latest one (``origin`` is ``log``). Only URLs that were never
    submitted, were left pending or raised an exception are processed (``new``), and their downloads are cached. URLs
    already in the table are skipped and results are appended after each wave, so this job is itself resumable.
    """
    spark = target_urls.sparkSession
    table = collection_table(spark, table_dir)
    cache = JobCache(spark, cache_dir, setup.key_by)
    missing = aggregate_first_positions(strip_urls(target_urls)).join(
        table.history(), "url", "anti"
    )
    missing = store(
        missing.join(latest_results(task_log), "url", "left"), "missing-urls"
    )
    table.append(
        _with_outcomes(
            missing.filter(isnotnull("result")).withColumn("origin", lit("log"))
        )
    )

    routed_urls = cache.route(missing.filter(isnull("result")).drop("result"))
    for wave in waves(
        routed_urls,
        ["place"],
        setup.captioner.task_size * spark.sparkContext.defaultParallelism,
        math.inf,
    ):
        with scratch_scope(spark), cache.captions(wave, setup) as captions:
            table.append(_with_outcomes(captions.withColumn("origin", lit("new"))))
    return table.read()


def finish_collection(
    target_urls: DataFrame,
    task_log: DataFrame,
    cache_dir: str,
    table_dir: str,
    setup: BulkSetup,
    retries: int = RETRIES,
) -> DataFrame:
    """Resume captioning, then retry unavailable URLs. Those that download are upserted with origin ``retry``."""
    results = resume_captioning(target_urls, task_log, cache_dir, table_dir, setup)
    unavailable = aggregate_first_positions(strip_urls(target_urls)).join(
        results.filter(col("outcome") == "url_unavailable"), "url", "semi"
    )
    downloaded = _retry_urls(unavailable, setup, retries, cache_dir).filter(
        col("status") != "unavailable"
    )
    table = collection_table(target_urls.sparkSession, table_dir)
    table.append(_with_outcomes(downloaded.withColumn("origin", lit("retry"))))
    return table.read()


def _retry_urls(
    urls: DataFrame, setup: BulkSetup, retries: int, cache_dir: str | None
) -> DataFrame:
    """Refetch distinct URLs, bypassing the cache, and materialize ``attempts, status, caption, result``.

    Successful downloads are cached if ``cache_dir`` is set.
    """
    cache = JobCache(urls.sparkSession, cache_dir, setup.key_by) if cache_dir else None
    urls_to_fetch = (
        cache.route(urls).drop("error_kind") if cache else store(urls, "dead-urls")
    )
    with stored_briefly(
        setup.web.fetch(urls_to_fetch, retries), "downloads"
    ) as downloads:
        if cache:
            cache.add(downloads)
        kind = col("error_kind")
        status = (
            when(kind.isNull(), "recovered")
            .when(kind == "caption", "undecodable")
            .otherwise("unavailable")
        )
        result = result_label(
            col("caption"), kind, col("error_detail"), get_bulk_labels()
        )
        captioned = captioning.caption_downloads(downloads, setup.captioner)
        return store(
            captioned.withColumns({"status": status, "result": result}), "retries"
        )


def latest_result_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of latest results per URL. ``attempts`` is set where a retry replaced the task's result."""
    schema = (
        "url string, task_id bigint, finished_at timestamp, result string, attempts int"
    )
    return BatchTable(spark, path, schema, keys=["url"])


def retry_unavailable(
    task_log: DataFrame,
    table_dir: str,
    setup: BulkSetup,
    retries: int = RETRIES,
    cache_dir: str | None = None,
) -> DataFrame:
    """Request again, past the cache, the URLs whose latest result is ``URL Unavailable``, and caption what arrives.

    The log is first merged into the table of latest results at ``table_dir``, and every answer is upserted there, so
    no later call requests that URL again. Returns ``url, attempts, status, caption`` for the URLs tried.
    With ``cache_dir``, downloads whose key that cache lacks are added to it.
    """
    table = latest_result_table(task_log.sparkSession, table_dir)
    logged = (
        select_url_results(task_log)
        .drop("run_id", "outcome")
        .withColumn("attempts", lit(None).cast("int"))
    )
    table.upsert_better(logged, latest_first_order())

    unavailable = table.read().filter(
        (col("result") == URL_UNAVAILABLE) & col("attempts").isNull()
    )
    urls_to_retry = unavailable.select(
        "url", "task_id", "finished_at", col("task_id").alias("place")
    )
    retry_results = _retry_urls(urls_to_retry, setup, retries, cache_dir)
    table.append(retry_results.filter(col("status") != "unavailable"))
    return retry_results.select("url", "attempts", "status", "caption")
