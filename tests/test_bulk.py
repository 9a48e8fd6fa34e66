import logging
import socket
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from captionmill.operators.captioning import BulkSetup
from captionmill.operators.estimates import estimate_live_share
from captionmill.operators.images import Captioner
from captionmill.plans import bulk, cache, deadline
from captionmill.queries.diagnostics import worker_throughput
from captionmill.queries.runs import cut_at_deadline, run_summary
from captionmill.sources.catalog import load_table
from captionmill.sources.results_csv import read_results_csv
from tests.brute_force import sha256
from tests.comparing import assert_rows, collect_sorted_rows
from tests.fakes import (
    STUCK_SECONDS,
    FakeSession,
    FakeCaptionModel,
    read_call_counts,
    decode_after_a_crash,
    solid,
)
from tests.tables import at, create_df, snapshot_files

PAGES = {
    "h/one.jpg": [solid(1)],
    "h/2/twin.jpg": [solid(2)],
    "h/3/twin.png": [solid(3)],
    "h/cached.jpg": [solid(4)],
    "h/page.jpg": [b"<html>"],
    "h/gone.jpg": [404],
    "h/back.jpg": [503, 503, solid(6)],
}
VALID_LINES = ["h/one.jpg", "h/3/twin.png", "h/2/twin.jpg", " h/one.jpg"]
LINES = [*VALID_LINES, "", "h/cached.jpg", "h/page.jpg", "h/gone.jpg", "h/"]


@pytest.fixture
def site(tmp_path) -> FakeSession:
    return FakeSession(PAGES, str(tmp_path / "requests"))


@pytest.fixture
def model(tmp_path) -> FakeCaptionModel:
    return FakeCaptionModel(str(tmp_path / "model-calls"))


@pytest.fixture
def setup(site, model) -> BulkSetup:
    return BulkSetup(site.web(), Captioner(model))


@pytest.fixture
def cache_dir(spark, tmp_path) -> str:
    entries = [
        ("cached.jpg", "m1", at(0), solid(99)),
        ("cached.jpg", "m2", at(1), solid(5)),
    ]
    cache.import_worker_caches(
        create_df(spark, "image_cache", entries), str(tmp_path / "cache")
    )
    return str(tmp_path / "cache")


@pytest.fixture
def run(spark, tmp_path, cache_dir):
    def run_bulk_job(
        config: BulkSetup, lines: list[str] = LINES, **options
    ) -> bulk.BulkRun:
        url_list = tmp_path / "list.txt"
        url_list.write_text("\n".join(lines))
        return bulk.caption_url_list(
            spark, str(url_list), cache_dir, str(tmp_path / "out"), config, **options
        )

    return run_bulk_job


def test_writes_all_outputs_in_one_pass_and_reuses_cache_on_rerun(
    spark, run, setup, site, model, cache_dir, tmp_path
):
    first_run = run(setup)
    expected = [
        *[("one", "shade 1")] * 2,
        ("cached", "shade 5"),
        ("page", "ERROR_CAPTION_FAILED_ValueError"),
        ("gone", "URL Unavailable"),
        ("h/", "ERROR_ID_EXTRACTION_FAILED"),
        ("twin", "shade 3"),
    ]
    assert_rows(
        first_run.results.select("image_id", "result"), [*expected, ("twin", "shade 2")]
    )
    assert_rows(
        read_results_csv(spark, str(tmp_path / "out" / "results.csv")),
        [*expected, ("twin", "shade 2")],
    )
    count_cols = (
        "submitted",
        "cache_hits",
        "cache_misses",
        "success",
        "url_unavailable",
        "other_error",
        "pending",
    )
    assert collect_sorted_rows(first_run.summary, *count_cols) == [
        (8, 1, 6, 5, 1, 2, 0)
    ]
    assert (
        "Successful Results: 5\n" in first_run.report
        and "images/hour" in first_run.report
    )
    assert (
        next((tmp_path / "out" / "report.txt").glob("part-*")).read_text()
        == first_run.report + "\n"
    )

    expected_requests = dict.fromkeys(
        ["h/one.jpg", "h/2/twin.jpg", "h/3/twin.png", "h/page.jpg", "h/gone.jpg"], 1
    )
    assert site.requests() == expected_requests
    assert model.captioned() == {f"shade {n}": 1 for n in (1, 2, 3, 5)}
    assert collect_sorted_rows(
        cache.shared_cache(spark, cache_dir).read(), "cache_key", "source_url"
    ) == [
        ("cached.jpg", None),
        ("one.jpg", "h/one.jpg"),
        ("page.jpg", "h/page.jpg"),
        ("twin.jpg", "h/3/twin.png"),
    ]

    cache_snapshot = snapshot_files(Path(cache_dir))
    run(setup)
    assert (
        site.requests() == {**expected_requests, "h/gone.jpg": 2}
        and snapshot_files(Path(cache_dir)) == cache_snapshot
    )
    assert_rows(
        read_results_csv(spark, str(tmp_path / "out" / "results.csv")),
        [*expected, ("twin", "shade 3")],
    )


def test_url_keys_avoid_cache_collisions_and_http_labels_include_status(run, setup):
    config = replace(setup, key_by="url", http_labels=True)
    lines = ["h/2/twin.jpg", "h/3/twin.png", "h/gone.jpg"]
    run(config, lines)
    assert collect_sorted_rows(
        run(config, lines).results,
        "url",
        "cache_hit",
        "error_kind",
        "result",
        "outcome",
    ) == [
        ("h/2/twin.jpg", True, None, "shade 2", "success"),
        ("h/3/twin.png", True, None, "shade 3", "success"),
        ("h/gone.jpg", False, "http", "ERROR_DOWNLOAD_HTTP_404", "other_error"),
    ]


def test_worker_crash_during_captioning_does_not_lose_rows_or_repeat_downloads(
    run, site
):
    bulk_run = run(
        BulkSetup(site.web(), Captioner(FakeCaptionModel(), decode_after_a_crash)),
        VALID_LINES,
    )
    assert collect_sorted_rows(bulk_run.results, "caption") == [
        (f"shade {n}",) for n in (1, 1, 2, 3)
    ]
    assert set(site.requests().values()) == {1}


def test_zero_time_budget_starts_no_tasks(run, setup, site):
    bulk_run = run(setup, budget_hours=0)
    assert collect_sorted_rows(
        bulk_run.summary, "submitted", "success", "pending", "not_started"
    ) == [(0, 0, 0, 8)]
    assert (
        collect_sorted_rows(bulk_run.results, "outcome") == [("not_started",)] * 8
        and not site.requests()
    )
    assert "Tasks Submitted: 0\n" in bulk_run.report and bulk_run.report.endswith(
        "Lines Not Started: 8"
    )


def test_logged_runs_can_be_reported_on_and_resumed(
    spark, run, setup, site, cache_dir, tmp_path
):
    log_dir = str(tmp_path / "log")
    run(setup, budget_hours=0, log_dir=log_dir)
    run(setup, VALID_LINES, log_dir=log_dir)
    assert collect_sorted_rows(run_summary(spark, log_dir)) == [
        (1, 0, 0, 0, 0, 0),
        (2, 4, 4, 0, 0, 0),
    ]
    assert cut_at_deadline(spark, log_dir).filter("outcome = 'success'").count() == 4

    urls_df = create_df(spark, "url string", [(line,) for line in LINES])
    log_df = load_table(spark, log_dir, "task_log")
    results_df = bulk.resume_captioning(
        urls_df, log_df, cache_dir, str(tmp_path / "t"), setup
    )
    assert collect_sorted_rows(results_df.groupBy("origin").count()) == [
        ("log", 3),
        ("new", 4),
    ]
    assert set(site.requests().values()) == {1}


def test_keeps_all_captions_completed_before_deadline(spark, run, tmp_path):
    pages = {f"h/{n}.jpg": [solid(2 if n == 77 else 1)] for n in range(200)}
    model = FakeCaptionModel(str(tmp_path / "model-calls"), slow_shade=2)
    config = BulkSetup(
        FakeSession(pages, str(tmp_path / "requests")).web(),
        Captioner(model, batch_size=1),
    )
    bulk_run = run(config, list(pages), budget_hours=30 / 3600)
    summary = bulk_run.summary.first()
    num_completed = model.captioned()["shade 1"]
    assert summary.seconds < STUCK_SECONDS / 4 and num_completed >= 100
    assert (summary.submitted, summary.success, summary.pending) == (
        200,
        num_completed,
        200 - num_completed,
    )
    output_df = read_results_csv(spark, str(tmp_path / "out" / "results.csv"))
    assert collect_sorted_rows(output_df, "caption") == [("shade 1",)] * num_completed
    assert ("h/77.jpg",) in collect_sorted_rows(
        bulk_run.results.filter("outcome = 'pending'"), "url"
    )


def test_straggler_is_deferred_until_later_waves_complete(
    spark, run, cache_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(bulk, "STRAGGLER_SECONDS", 15)
    shades = range(20, 22 + spark.sparkContext.defaultParallelism)
    site = FakeSession(
        {f"h/{shade}.jpg": [solid(shade)] for shade in shades},
        str(tmp_path / "requests"),
    )
    model = FakeCaptionModel(
        str(tmp_path / "model-calls"), slow_shade=20, recovers=True
    )
    bulk_run = run(
        BulkSetup(site.web(), Captioner(model, batch_size=1, pictures_per_task=1)),
        list(site.pages),
    )
    expected = [(f"shade {shade}",) for shade in shades]
    assert_rows(bulk_run.results.select("caption"), expected)
    assert collect_sorted_rows(bulk_run.summary, "submitted", "success", "pending") == [
        (len(shades), len(shades), 0)
    ]
    log_df = load_table(spark, str(tmp_path / "out"), "task_log")
    assert_rows(log_df.select("result"), expected)
    finished_at = dict(collect_sorted_rows(log_df, "url", "finished_at"))
    assert finished_at["h/20.jpg"] > finished_at[f"h/{shades[-1]}.jpg"]
    assert cache.shared_cache(spark, cache_dir).read().count() == len(shades) + 1


def test_resume_after_failure_reuses_partial_results(
    spark, run, cache_dir, tmp_path, monkeypatch
):
    first_wave_size = spark.sparkContext.defaultParallelism
    site = FakeSession(
        {f"h/{n}.jpg": [solid(20 + n)] for n in range(first_wave_size + 3)},
        str(tmp_path / "requests"),
    )
    model = FakeCaptionModel(str(tmp_path / "model-calls"))
    config = BulkSetup(site.web(), Captioner(model, pictures_per_task=1))

    def fail_after_first_wave(*args):
        yield next(deadline.waves(*args))
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(bulk, "waves", fail_after_first_wave)
        run(config, list(site.pages))
    assert (
        read_results_csv(spark, str(tmp_path / "out" / "results.csv")).count()
        == first_wave_size
    )

    urls_df = create_df(spark, "url string", [(url,) for url in site.pages])
    log_df = load_table(spark, str(tmp_path / "out"), "task_log")
    results_df = bulk.resume_captioning(
        urls_df, log_df, cache_dir, str(tmp_path / "table"), config
    )
    assert collect_sorted_rows(results_df.groupBy("origin").count()) == [
        ("log", first_wave_size),
        ("new", 3),
    ]
    assert set(site.requests().values()) == set(model.captioned().values()) == {1}


def test_run_reports_progress_and_logs_actual_timestamps_and_hostnames(
    spark, run, setup, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(bulk, "PROGRESS_INTERVAL", timedelta(seconds=0.2))
    with caplog.at_level(logging.INFO, "captionmill"):
        run(setup, VALID_LINES)
    assert (
        "Submitted: 4, Success: 0 (URL Unavail: 0, Other Err: 0), Active: 4, Rate: 0.00 img/s"
        in caplog.text
    )
    times = collect_sorted_rows(
        load_table(spark, str(tmp_path / "out"), "task_log"),
        "submitted_at",
        "finished_at",
    )
    assert (
        len(times) == 4
        and len({start for start, _ in times}) == 3
        and all(start < end for start, end in times)
    )
    assert set(
        collect_sorted_rows(worker_throughput(spark, str(tmp_path / "out")), "instance")
    ) == {(socket.gethostname(),)}


def test_heavily_duplicated_url_gets_one_result_per_input_line(
    spark, run, setup, tmp_path, monkeypatch
):
    monkeypatch.setattr(bulk, "_COPIES_PER_ARRAY", 4)
    run(setup, ["h/one.jpg"] * 9 + ["h/cached.jpg"] * 4)
    output_df = read_results_csv(spark, str(tmp_path / "out" / "results.csv"))
    assert collect_sorted_rows(output_df.groupBy("image_id").count()) == [
        ("cached", 4),
        ("one", 9),
    ]


def test_cancels_wave_after_grace_period_and_keeps_earlier_results(
    spark, run, tmp_path, monkeypatch
):
    first_wave_size = spark.sparkContext.defaultParallelism
    pages = {
        f"h/{99 - n}.jpg": [solid(1 if n < first_wave_size else 2)]
        for n in range(first_wave_size + 3)
    }
    model = FakeCaptionModel(str(tmp_path / "model-calls"), slow_shade=2)

    def advance_clock_when_model_hangs() -> float:
        return time.monotonic() + (7200 if read_call_counts(model.log)["stuck"] else 0)

    monkeypatch.setattr(
        deadline, "time", SimpleNamespace(monotonic=advance_clock_when_model_hangs)
    )
    config = BulkSetup(
        FakeSession(pages, str(tmp_path / "requests")).web(),
        Captioner(model, pictures_per_task=1),
    )
    start_time = time.monotonic()
    bulk_run = run(config, list(pages), budget_hours=1)
    assert time.monotonic() - start_time < STUCK_SECONDS / 2
    outcomes = ["success"] * first_wave_size + ["pending"] * 3
    assert_rows(bulk_run.results.select("url", "outcome"), zip(pages, outcomes))
    assert "Tasks Pending at End (Not Processed): 3" in bulk_run.report


def test_key_shared_across_waves_is_cached_once_from_earliest_line(
    spark, run, site, model, cache_dir
):
    config = BulkSetup(site.web(), Captioner(model, pictures_per_task=1))
    first_wave_padding = [
        f"h/{n}/" for n in range(spark.sparkContext.defaultParallelism)
    ]
    bulk_run = run(
        config, ["h/3/twin.png", *first_wave_padding, "h/2/twin.jpg"], budget_hours=1
    )
    assert collect_sorted_rows(
        bulk_run.results.filter("image_id = 'twin'"), "caption"
    ) == [("shade 2",), ("shade 3",)]
    cache_df = cache.shared_cache(spark, cache_dir).read()
    assert collect_sorted_rows(cache_df, "cache_key", "source_url") == [
        ("cached.jpg", None),
        ("twin.jpg", "h/3/twin.png"),
    ]


def test_error_before_deadline_propagates(spark):
    with pytest.raises(Exception, match="disk full"), deadline.cancelled_at(
        spark, time.monotonic() + 600
    ):
        spark.range(1).selectExpr("raise_error('disk full')").collect()


def test_every_row_gets_a_result_including_null_and_blank_urls(spark, setup, cache_dir):
    urls_df = create_df(
        spark, "id int, url string", [(1, None), (2, " "), (3, "h/one.jpg\n")]
    )
    results_df = cache.JobCache(spark, cache_dir).caption_urls(urls_df, setup)
    assert collect_sorted_rows(results_df, "id", "image_id", "result", "outcome") == [
        (1, None, "ERROR_EMPTY_URL", "other_error"),
        (2, None, "ERROR_EMPTY_URL", "other_error"),
        (3, "one", "shade 1", "success"),
    ]


def test_resume_processes_only_unfinished_urls_and_is_idempotent(
    spark, setup, site, cache_dir, tmp_path
):
    urls_df = create_df(
        spark,
        "url string",
        [("h/one.jpg",), ("h/2/twin.jpg",), ("h/3/twin.png",), ("h/gone.jpg",)],
    )
    log_rows = [
        (1, 1, "h/one.jpg", "m", at(0), at(1), "an old caption"),
        (2, 2, "h/one.jpg", "m", at(5), at(6), None),
        (3, 1, "h/2/twin.jpg", "m", at(0), None, None),
        (4, 1, "h/gone.jpg", "m", at(0), at(1), "URL Unavailable"),
    ]
    inputs = (
        urls_df,
        create_df(spark, "task_log", log_rows),
        cache_dir,
        str(tmp_path / "table"),
    )
    assert collect_sorted_rows(
        bulk.resume_captioning(*inputs, setup), "url", "origin", "caption"
    ) == [
        ("h/2/twin.jpg", "new", "shade 2"),
        ("h/3/twin.png", "new", "shade 3"),
        ("h/gone.jpg", "log", None),
        ("h/one.jpg", "log", "an old caption"),
    ]
    cache_df = cache.shared_cache(spark, cache_dir).read()
    assert collect_sorted_rows(cache_df, "cache_key", "source_url") == [
        ("cached.jpg", None),
        ("twin.jpg", "h/2/twin.jpg"),
    ]
    table_snapshot = snapshot_files(tmp_path / "table")
    assert bulk.resume_captioning(*inputs, setup).count() == 4
    assert snapshot_files(tmp_path / "table") == table_snapshot and site.requests() == {
        "h/2/twin.jpg": 1,
        "h/3/twin.png": 1,
    }


def test_retry_skips_urls_that_were_already_downloaded(
    spark, setup, site, cache_dir, tmp_path
):
    urls = ["h/back.jpg", "h/gone.jpg", "h/page.jpg"]
    task_log = [
        (n, 1, url, "m", at(0), at(1), "URL Unavailable")
        for n, url in enumerate([*urls, "h/one.jpg"])
    ]
    task_log = create_df(
        spark, "task_log", [*task_log, (9, 2, "h/one.jpg", "m", at(2), at(3), "a cat")]
    )
    assert collect_sorted_rows(
        bulk.retry_unavailable(
            task_log, str(tmp_path / "latest"), setup, retries=3, cache_dir=cache_dir
        )
    ) == [
        ("h/back.jpg", 3, "recovered", "shade 6"),
        ("h/gone.jpg", 4, "unavailable", None),
        ("h/page.jpg", 1, "undecodable", None),
    ]
    assert collect_sorted_rows(
        bulk.retry_unavailable(task_log, str(tmp_path / "latest"), setup, retries=0),
        "url",
    ) == [("h/gone.jpg",)]
    assert site.requests() == dict(zip(urls, (3, 5, 1)))
    cache_df = cache.shared_cache(spark, cache_dir).read()
    assert collect_sorted_rows(cache_df, "cache_key") == [
        ("back.jpg",),
        ("cached.jpg",),
        ("page.jpg",),
    ]
    assert collect_sorted_rows(
        bulk.latest_result_table(spark, str(tmp_path / "latest")).read(),
        "url",
        "result",
    ) == [
        ("h/back.jpg", "shade 6"),
        ("h/gone.jpg", "URL Unavailable"),
        ("h/one.jpg", "a cat"),
        ("h/page.jpg", "ERROR_CAPTION_FAILED_ValueError"),
    ]


def test_prefetch_is_idempotent(spark, site, cache_dir):
    metadata_df = create_df(
        spark, "url_metadata", [("s", n, url, None) for n, url in enumerate(LINES)]
    )
    cache.prefetch(metadata_df, cache_dir, site.web())
    assert_rows(
        cache.shared_cache(spark, cache_dir).read().select("cache_key", "content"),
        [
            ("cached.jpg", solid(5)),
            ("one.jpg", solid(1)),
            ("page.jpg", b"<html>"),
            ("twin.jpg", solid(3)),
        ],
    )
    cache_snapshot = snapshot_files(Path(cache_dir))
    cache.prefetch(metadata_df, cache_dir, site.web())
    assert snapshot_files(Path(cache_dir)) == cache_snapshot


def test_consolidation_stores_valid_entries_and_reports_corrupt_ones(spark, tmp_path):
    # The truncated file is synthetic test data.
    entries = [
        ("a.jpg", "m1", at(0), solid(1)),
        ("a.jpg", "m2", at(9), solid(2)[:-3]),
        ("b.jpg", "m1", at(0), None),
    ]
    for _ in range(2):
        cache.consolidate_worker_caches(
            create_df(spark, "image_cache", entries),
            f"{tmp_path}/cache",
            f"{tmp_path}/bad",
        )
    assert collect_sorted_rows(
        cache.shared_cache(spark, str(tmp_path / "cache")).read()
    ) == [("a.jpg", None, solid(1))]
    corrupt_df = spark.read.parquet(str(tmp_path / "bad"))
    assert collect_sorted_rows(corrupt_df) == [
        ("a.jpg", "m2", "undecodable"),
        ("b.jpg", "m1", "empty_data"),
    ]


def test_rekey_copies_content_without_modifying_source_cache(
    spark, cache_dir, tmp_path
):
    cache_snapshot = snapshot_files(Path(cache_dir))
    metadata_df = create_df(spark, "url_metadata", [("s", 0, " h/cached.png", None)])
    for _ in range(2):
        cache.rekey_by_url(
            cache.shared_cache(spark, cache_dir).read(),
            metadata_df,
            str(tmp_path / "new"),
        )
    expected_entry = (sha256(b"h/cached.png"), "h/cached.png", solid(5))
    assert collect_sorted_rows(
        cache.shared_cache(spark, str(tmp_path / "new")).read()
    ) == [expected_entry]
    assert snapshot_files(Path(cache_dir)) == cache_snapshot


def test_only_sampled_urls_are_probed(spark, site):
    metadata_df = create_df(
        spark, "url string", [(f"h/{n % 40}.jpg",) for n in range(100)]
    )
    assert collect_sorted_rows(
        estimate_live_share(metadata_df, site.web(), sample_size=5)
    ) == [(40, 5, 0.0, 0)]
    assert sorted(site.requests().values()) == [1] * 5
