"""Check that each stream matches its batch job given shuffled micro-batches and a mid-batch crash."""

import random
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, count, lit

from captionmill.operators import jobs, pool, runs, usage
from captionmill.operators.captioning import BulkSetup
from captionmill.operators.images import Captioner
from captionmill.plans.cache import shared_cache
from captionmill.queries.inputs import (
    build_bulk_setup,
    metric_samples,
    create_shared_cache,
    load_phrase_captioner,
)
from captionmill.sources.catalog import load_table, table_path, read_table_stream
from captionmill.sources.url_lists import read_url_list_stream
from captionmill.streaming.captions import UploadStream, UrlCaptionStream
from captionmill.streaming.job import StreamJob
from captionmill.streaming.job_status import JobStatusStream
from captionmill.streaming.metrics import SampleIngestStream, UsageStream
from captionmill.streaming.pool import UrlPoolStream
from captionmill.streaming.progress import RunProgressStream
from tests.brute_force import Service
from tests.comparing import assert_rows, collect_sorted_rows
from tests.fakes import STUCK_SECONDS, FakeSession, FakeCaptionModel, solid
from tests.tables import at, create_df, write_parquet


def crash_before_commit(job: StreamJob, source, crash_batch_id: int) -> None:
    """Fail the job after it writes a batch but before Spark commits it, so the batch is replayed on restart."""
    original_publish = job.publish

    def publish_and_crash(batch_df, batch_id):
        original_publish(batch_df, batch_id)
        if batch_id == crash_batch_id:
            raise RuntimeError("power cut")

    job.publish = publish_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.run(source)
    job.publish = original_publish


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    def run_with_crash_recovery(job: StreamJob, table_name: str):
        rows = pq.read_table(table_path(awkward_dir, table_name))
        shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
        (tmp_path / "inbox").mkdir()
        for part in range(3):
            pq.write_table(
                rows.take(shuffled_indices[part::3]),
                tmp_path / "inbox" / f"{part}.parquet",
            )
        source = read_table_stream(
            spark, str(tmp_path / "inbox"), table_name, files_per_batch=1
        )
        crash_before_commit(job, source, 1)
        assert job.result().count() > 0
        return job.run(source)

    return run_with_crash_recovery


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


def test_url_captions(spark, awkward_dir, feed, root):
    job = UrlCaptionStream(
        spark,
        root,
        create_shared_cache(spark, awkward_dir),
        build_bulk_setup(spark, awkward_dir),
    )
    results = feed(job, "url_metadata").select(
        "shard", "row_no", "image_id", "error_kind", "caption", "outcome"
    )
    assert_rows(results, Service(awkward_dir).stream_caption_urls())


def create_url_list_job(spark, base_dir: Path, model: FakeCaptionModel):
    (base_dir / "lists").mkdir()
    for shade in (1, 2):
        (base_dir / "lists" / f"{shade}.txt").write_text(f" h/{shade}.jpg\n\n")
        time.sleep(0.02)
    site = FakeSession(
        {f"h/{shade}.jpg": [solid(shade)] for shade in (1, 2)},
        str(base_dir / "requests"),
    )
    job = UrlCaptionStream(
        spark,
        str(base_dir / "job"),
        str(base_dir / "cache"),
        BulkSetup(site.web(), Captioner(model)),
    )
    return job, read_url_list_stream(spark, str(base_dir / "lists")), site


def test_replay_of_published_batch_skips_download_and_captioning(spark, tmp_path):
    model = FakeCaptionModel(str(tmp_path / "calls"))
    job, source, site = create_url_list_job(spark, tmp_path, model)
    crash_before_commit(job, source, 0)
    assert collect_sorted_rows(job.run(source), "url", "caption") == [
        ("h/1.jpg", "shade 1"),
        ("h/2.jpg", "shade 2"),
    ]
    assert set(site.requests().values()) == set(model.captioned().values()) == {1}


def test_downloads_are_cached_but_lookups_use_initial_cache_snapshot(
    spark, root, tmp_path
):
    site = FakeSession(
        {f"h/{shade}/twin.jpg": [solid(shade)] for shade in (1, 2)},
        str(tmp_path / "requests"),
    )
    (tmp_path / "lists").mkdir()
    for index, url in enumerate(site.pages):
        (tmp_path / "lists" / f"{index}.txt").write_text(url)
        job = UrlCaptionStream(
            spark,
            root,
            str(tmp_path / "cache"),
            BulkSetup(site.web(), Captioner(FakeCaptionModel())),
        )
        results = job.run(read_url_list_stream(spark, str(tmp_path / "lists")))
    assert collect_sorted_rows(results, "cache_hit", "caption") == [
        (False, "shade 1"),
        (False, "shade 2"),
    ]
    assert collect_sorted_rows(shared_cache(spark, str(tmp_path / "cache")).read()) == [
        ("twin.jpg", "h/1/twin.jpg", solid(1))
    ]


def test_time_budget_interrupts_batch_and_next_run_retries_it(spark, tmp_path):
    job, source, site = create_url_list_job(
        spark, tmp_path, FakeCaptionModel(slow_shade=2)
    )
    crash_before_commit(job, source, 0)
    start_time = time.monotonic()
    assert collect_sorted_rows(
        job.run(source, budget=timedelta(seconds=5)), "caption"
    ) == [("shade 1",)]
    assert time.monotonic() - start_time < STUCK_SECONDS / 2
    job.setup = BulkSetup(site.web(), Captioner(FakeCaptionModel()))
    assert collect_sorted_rows(job.run(source), "caption") == [
        ("shade 1",),
        ("shade 2",),
    ]


def test_uploads(spark, awkward_dir, feed, root, tmp_path):
    job = UploadStream(
        spark,
        root,
        table_path(awkward_dir, "upload_files"),
        load_phrase_captioner(spark, awkward_dir),
    )
    expected = list(Service(awkward_dir).stream_caption_uploads())
    assert_rows(feed(job, "upload_requests"), expected)
    shutil.copy(
        tmp_path / "inbox" / "0.parquet", tmp_path / "inbox" / "sent-again.parquet"
    )
    assert_rows(
        job.run(read_table_stream(spark, str(tmp_path / "inbox"), "upload_requests")),
        expected,
    )
    job_ids = collect_sorted_rows(job.store.jobs.read(), "request_id", "job_id")
    assert len(job_ids) == sum(status == "complete" for _, status, *_ in expected)
    assert set(job_ids) == set(
        collect_sorted_rows(job.store.tasks.read(), "request_id", "job_id")
    )


def test_url_pool(spark, awkward_dir, feed, root):
    job = UrlPoolStream(spark, root)
    urls = pool.drop_blank_urls(load_table(spark, awkward_dir, "url_metadata"))
    assert_rows(
        feed(job, "url_metadata"),
        collect_sorted_rows(
            pool.aggregate_first_occurrences(urls, count("*").alias("occurrences"))
        ),
    )
    assert collect_sorted_rows(job.work_list.read()) == collect_sorted_rows(
        urls.select("url").distinct()
    )


def test_run_progress(spark, awkward_dir, feed, root):
    windows = feed(RunProgressStream(spark, root), "task_log")
    task_log = load_table(spark, awkward_dir, "task_log")
    aligned_runs = task_log.select(
        "run_id", lit(at(-60)).alias("started_at")
    ).distinct()
    ticks = set(
        collect_sorted_rows(
            runs.compute_progress_ticks(task_log, aligned_runs),
            "run_id",
            "t",
            "success",
            "active",
        )
    )
    window_ends = windows.withColumn("t", col("window_start") + timedelta(seconds=30))
    assert (
        set(collect_sorted_rows(window_ends, "run_id", "t", "total_success", "active"))
        <= ticks
    )
    totals = windows.groupBy("run_id").sum(*runs.PROGRESS_COUNTS)
    assert collect_sorted_rows(totals) == collect_sorted_rows(
        runs.run_summary(task_log, aligned_runs).drop("pending")
    )


def test_stalled_status_is_persisted_and_late_results_are_counted(
    spark, root, tmp_path
):
    event_batches = [
        [
            (1, "a", at(0), "created", ["x", "y"], None, None),
            (2, "a", at(9), "failed", None, 0, "?"),
        ],
        [(3, "other", at(601), "polled", None, None, None)],
        [(4, "other", at(610), "polled", None, None, None)],
        [
            (5, "a", at(86_400), "finished", None, 1, "!"),
            (6, "a", at(5), "finished", None, 0, "!"),
        ],
    ]
    for index, events in enumerate(event_batches):
        write_parquet(tmp_path / "in" / f"{index}.parquet", "job_events", events)
        JobStatusStream(spark, root).run(
            read_table_stream(spark, str(tmp_path / "in"), "job_events")
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{root}/statuses"), "batch", "completed", "failed", "status"
    ) == [
        (0, 1, 1, "processing"),
        (2, 1, 1, "stalled"),
        (3, 2, 0, "complete"),
    ]


def test_job_status(spark, awkward_dir, feed, root):
    job = JobStatusStream(spark, root)
    events = load_table(spark, awkward_dir, "job_events")
    statuses = feed(job, "job_events")
    progress_columns = ("job_id", "total", "completed", "failed", "last_progress_at")
    assert collect_sorted_rows(statuses, *progress_columns) == collect_sorted_rows(
        jobs.compute_job_progress(events), *progress_columns
    )
    stalled_ids = collect_sorted_rows(statuses.filter("status = 'stalled'"), "job_id")
    assert stalled_ids and set(stalled_ids) == set(
        collect_sorted_rows(jobs.find_stalled_tasks(events), "job_id")
    )
    completed_ids = collect_sorted_rows(job.completions.read(), "job_id")
    assert len(completed_ids) == len(set(completed_ids))
    assert set(
        collect_sorted_rows(statuses.filter("status = 'complete'"), "job_id")
    ) <= set(completed_ids)


def test_usage(spark, awkward_dir, feed, root):
    samples = metric_samples(spark, awkward_dir)
    cpu = usage.cpu_usage(samples).select("instance", "t", col("pct").alias("cpu"))
    expected = cpu.join(
        usage.memory_usage(samples).drop("band"), ["instance", "t"], "full"
    )
    assert_rows(
        feed(UsageStream(spark, root), "metric_samples"), collect_sorted_rows(expected)
    )


def test_late_sample_updates_all_affected_time_steps(spark, root, tmp_path):
    def create_gauge_sample(metric: str, seconds: float, value: float) -> tuple:
        return metric, "m", "node", "", "", at(seconds), value, at(seconds)

    initial_samples = [
        create_gauge_sample(usage.MEMORY_TOTAL, seconds, 10)
        for seconds in range(-900, 900, 200)
    ]
    initial_samples += [create_gauge_sample(usage.MEMORY_AVAILABLE, -250, 5)]
    late_samples = [create_gauge_sample(usage.MEMORY_AVAILABLE, -1, 1)]
    job = UsageStream(spark, root)
    for name, rows in (("early", initial_samples), ("late", late_samples)):
        write_parquet(tmp_path / "in" / f"{name}.parquet", "metric_samples", rows)
        actual = job.run(
            read_table_stream(spark, str(tmp_path / "in"), "metric_samples")
        )
    expected = usage.memory_usage(
        create_df(spark, "metric_samples", initial_samples + late_samples).drop(
            "received_at"
        )
    )
    assert_rows(
        actual.select("t", "ram_pct"), collect_sorted_rows(expected, "t", "pct")
    )


def test_sample_ingestion(spark, awkward_dir, feed, root):
    job = SampleIngestStream(spark, root)
    counts = feed(job, "metric_samples")
    samples = load_table(spark, awkward_dir, "metric_samples").distinct()
    finite_df = samples.filter("abs(value) < double('inf')")
    on_time_df = finite_df.filter("received_at <= ts + INTERVAL 5 MINUTES")
    assert collect_sorted_rows(
        job.samples.read(), *samples.columns
    ) == collect_sorted_rows(on_time_df)
    expected = (
        on_time_df.count(),
        finite_df.count() - on_time_df.count(),
        samples.count() - finite_df.count(),
    )
    assert collect_sorted_rows(counts.groupBy().sum("on_time", "late", "invalid")) == [
        expected
    ]


def test_polling_stream_processes_new_files(spark, root, tmp_path):
    (tmp_path / "in").mkdir()
    job = UrlPoolStream(spark, root)
    query = job.start(
        read_table_stream(spark, str(tmp_path / "in"), "url_metadata"),
        poll=timedelta(seconds=0.2),
    )
    try:
        write_parquet(tmp_path / "a.parquet", "url_metadata", [("s", 0, "u", None)])
        (tmp_path / "a.parquet").rename(tmp_path / "in" / "a.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [("u", "s", 0, 1)]
    finally:
        query.stop()
