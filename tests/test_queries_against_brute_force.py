"""Check queries with no DuckDB equivalent against row-by-row reference implementations or error bounds."""

import functools
import math
import statistics
import uuid
from collections import Counter, defaultdict

import pandas as pd
import pytest

from captionmill.queries import bulk, cache, diagnostics, images, pool, uploads
from captionmill.queries.shared_sql import TASKS_CTE
from tests import brute_force
from tests.brute_force import without_exception_name
from tests.comparing import assert_rows, collect_sorted_rows, run_sql

get_reference_service = functools.cache(brute_force.Service)


@pytest.mark.parametrize(
    "query",
    [
        images.decode_images,
        images.generate_captions,
        cache.consolidate_worker_caches,
        bulk.rerun_with_warm_cache,
        bulk.caption_after_rekeying,
        bulk.summarise_logged_run,
        bulk.resume_caption_run,
        bulk.retry_unavailable_urls,
        bulk.finish_collection,
        uploads.safe_filenames,
        uploads.upload_audit_log,
    ],
)
def test_query_matches_reference(spark, data_dir, query):
    assert_rows(
        query(spark, data_dir),
        getattr(get_reference_service(data_dir), query.__name__)(),
    )


def test_caption_url_list(spark, data_dir):
    results = [
        tuple(map(without_exception_name, row))
        for row in collect_sorted_rows(bulk.caption_url_list(spark, data_dir))
    ]
    assert Counter(results) == Counter(
        get_reference_service(data_dir).caption_url_list()
    )


def test_all_urls_are_processed_within_one_day_budget(spark, data_dir):
    summary = bulk.caption_within_time_budget(spark, data_dir).first()
    outcome_counts = Counter(
        row[-1] for row in get_reference_service(data_dir).caption_url_list()
    )
    assert {name: summary[name] for name in outcome_counts} == outcome_counts
    assert (summary.submitted, summary.pending) == (outcome_counts.total(), 0)
    assert summary.per_hour == pytest.approx(3600 * summary.success / summary.seconds)


def test_caption_uploads(spark, data_dir):
    tasks_df = uploads.caption_uploads(spark, data_dir)
    results = [
        tuple(map(without_exception_name, row))
        for row in collect_sorted_rows(tasks_df.drop("job_id"))
    ]
    assert Counter(results) == Counter(
        get_reference_service(data_dir).caption_uploads()
    )
    request_ids, job_ids = zip(
        *set(collect_sorted_rows(tasks_df, "request_id", "job_id"))
    )
    assert len(request_ids) == len(set(request_ids)) == len(set(job_ids))
    assert all(str(uuid.UUID(job_id)) == job_id for job_id in job_ids)


def test_preprocess_images(spark, data_dir):
    files = get_reference_service(data_dir).table("upload_files")
    decoded_images = {
        (file["request_id"], file["part_no"]): brute_force.decode(file["content"])
        for file in files
    }
    summaries = collect_sorted_rows(images.preprocess_images(spark, data_dir))
    assert sorted(row[:2] for row in summaries) == sorted(
        key for key, image in decoded_images.items() if image
    )
    for request_id, part_no, n_values, means, sampled_pixels in summaries:
        tensor = brute_force.image_to_tensor(decoded_images[request_id, part_no])
        assert n_values == 442368
        assert means == pytest.approx([channel.mean() for channel in tensor], abs=0.005)
        assert sampled_pixels == pytest.approx(
            [channel[n, n] for channel in tensor for n in (0, 96, 192, 288, 383)],
            abs=0.031,
        )


def test_pool_size_estimates_are_within_tolerance(spark, data_dir):
    urls = defaultdict(list)
    for row in get_reference_service(data_dir).metadata:
        urls["shard", row["shard"]].append(row["url"])
        urls["all", ""].append(row["url"])
    estimates = collect_sorted_rows(pool.estimate_pool_size(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(urls)
    for scope, shard, non_blank, est_urls, est_ids in estimates:
        image_ids = {
            brute_force.get_url_stem(url.strip()) for url in urls[scope, shard]
        } - {""}
        assert non_blank == len(urls[scope, shard])
        assert est_urls == pytest.approx(len(set(urls[scope, shard])), rel=0.04, abs=1)
        assert est_ids == pytest.approx(len(image_ids), rel=0.04, abs=1)


@pytest.mark.parametrize(("scale", "tolerance"), [("sf0.01", 1e-12), ("sf0.1", 0.03)])
def test_live_share_is_exact_for_small_pool_and_within_tolerance_for_large_pool(
    spark, data_root, scale, tolerance
):
    service = get_reference_service(str(data_root / scale))
    urls = {row["url"].strip() for row in service.metadata}
    [(n_urls, n_probed, live_share, est_live)] = collect_sorted_rows(
        pool.estimate_live_share(spark, service.data_dir)
    )
    assert (n_urls, n_probed) == (len(urls), min(len(urls), 5000))
    assert live_share == pytest.approx(
        statistics.mean((url, 1) in service.bodies for url in urls), abs=tolerance
    )
    assert est_live == round(live_share * n_urls)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    latencies = defaultdict(list)
    finished_sql = f"WITH {TASKS_CTE} SELECT run_id, outcome, seconds FROM tasks WHERE outcome <> 'pending'"
    for run_id, outcome, seconds in collect_sorted_rows(
        run_sql(data_dir, finished_sql)
    ):
        latencies[run_id, outcome].append(seconds)
    estimates = collect_sorted_rows(
        diagnostics.task_latency_percentiles(spark, data_dir)
    )
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(values) for group, values in latencies.items()
    }
    for run_id, outcome, n, *quantiles in estimates:
        sorted_latencies = sorted(latencies[run_id, outcome])
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.62), ("sf0.1", 0.68)])
def test_failure_predictions_for_untried_urls_meet_minimum_auc(
    spark, data_root, scale, least_auc
):
    service = get_reference_service(str(data_root / scale))
    untried_urls = {row["url"].strip() for row in service.metadata} - {
        task["url"] for task in service.table("task_log")
    }
    predictions = collect_sorted_rows(
        diagnostics.predict_url_availability(spark, service.data_dir)
    )
    expected = sorted((url, (url, 1) not in service.bodies) for url in untried_urls)
    assert sorted((url, is_failure) for url, _, is_failure in predictions) == expected

    _, failure_probs, is_failure = map(pd.Series, zip(*predictions))
    assert failure_probs.between(0, 1).all()
    auc = (failure_probs.rank()[is_failure].mean() - (is_failure.sum() + 1) / 2) / (
        ~is_failure
    ).sum()
    assert auc >= least_auc


def test_higher_priority_urls_have_lower_failure_rate(spark, data_root):
    service = get_reference_service(str(data_root / "sf0.1"))
    untried_urls = {row["url"].strip() for row in service.metadata} - {
        task["url"] for task in service.table("task_log")
    }
    ranks, urls, _ = zip(
        *sorted(
            collect_sorted_rows(
                diagnostics.prioritise_untried_urls(spark, service.data_dir)
            )
        )
    )
    assert ranks == tuple(range(len(untried_urls))) and set(urls) == untried_urls
    is_failure = [(url, 1) not in service.bodies for url in urls]
    tertile_size = len(urls) // 3
    assert 2 * sum(is_failure[:tertile_size]) < sum(is_failure[-tertile_size:])


def test_task_durations_are_predicted_for_last_fifth_of_each_run(spark, data_dir):
    split_sql = f"""
        WITH {TASKS_CTE} SELECT task_id, run_id, seconds,
            row_number() OVER (PARTITION BY run_id ORDER BY submitted_at DESC, task_id DESC)
                <= count(*) OVER (PARTITION BY run_id) // 5 AS held_out
        FROM tasks WHERE outcome = 'success'"""
    tasks = collect_sorted_rows(run_sql(data_dir, split_sql))
    predictions_df = diagnostics.predict_task_seconds(spark, data_dir)
    assert_rows(
        predictions_df.drop("predicted_seconds"),
        [task[:3] for task in tasks if task[3]],
    )

    pairs = collect_sorted_rows(predictions_df, "seconds", "predicted_seconds")
    assert all(math.isfinite(predicted) for _, predicted in pairs)
    if len(pairs) >= 1000:
        train_median = statistics.median(task[2] for task in tasks if not task[3])
        total_abs_error = sum(abs(seconds - predicted) for seconds, predicted in pairs)
        assert total_abs_error <= 0.8 * sum(
            abs(seconds - train_median) for seconds, _ in pairs
        )
