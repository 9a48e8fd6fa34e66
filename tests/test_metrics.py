import random
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest

from captionmill.operators import series, usage
from captionmill.operators.metric_text import parse_scrapes
from captionmill.plans.dashboard import MetricBoard, build_dashboard
from tests.comparing import assert_rows, collect_sorted_rows
from tests.tables import at, create_df, snapshot_files

SAMPLE_SCHEMA = (
    "metric string, instance string, mode string, ts timestamp, value double"
)


def create_idle_counter_df(spark, values_by_second: dict):
    return create_df(
        spark,
        SAMPLE_SCHEMA,
        [
            (usage.CPU_SECONDS, "m", "idle", at(s), v)
            for s, v in values_by_second.items()
        ],
    )


@pytest.mark.parametrize(
    ("values", "increase", "rate"),
    [
        pytest.param({5 * n: 96 + 4 * n for n in range(1, 13)}, 44.0, 0.8, id="steady"),
        pytest.param({10: 100, 20: 108, 30: 2, 40: 10}, 18.0, 0.45, id="reset"),
        pytest.param(
            {0: 500, 30: 1, 60: 31},
            30.0,
            31 / 60,
            id="reset before the range, and not extended below zero",
        ),
    ],
)
def test_counter_rates(spark, values, increase, rate):
    counter_df = create_idle_counter_df(spark, values)
    rates_df = series.compute_counter_rate(counter_df)
    cpu_df = usage.cpu_usage(counter_df)
    assert_rows(
        rates_df.filter(rates_df.t == at(60)).select("increase", "rate"),
        [(increase, rate)],
    )
    assert_rows(cpu_df.filter(cpu_df.t == at(60)).select("pct"), [(100 - 100 * rate,)])


def test_counter_rate_requires_two_samples_per_window(spark):
    assert (
        collect_sorted_rows(
            series.compute_counter_rate(
                create_idle_counter_df(spark, {0: 1, 60: 2, 70: float("nan")})
            )
        )
        == []
    )


@pytest.mark.parametrize(("step", "lookback"), [(15, 300), (10, 25), (60, 5)])
def test_align_samples_matches_brute_force_as_of_lookup(spark, step, lookback):
    seconds = random.Random(step).sample(range(-4000, 4000, 5), 90)
    expected = []
    for t in range(-6000, 6000, step):
        if seconds_in_window := [s for s in seconds if t - lookback < s <= t]:
            expected.append(
                (at(t), at(max(seconds_in_window)), float(max(seconds_in_window)))
            )
    samples_df = create_idle_counter_df(spark, {s: s for s in seconds})
    aligned_df = series.align_samples(
        samples_df, timedelta(seconds=step), timedelta(seconds=lookback)
    )
    assert_rows(aligned_df.select("t", "sample_ts", "value"), expected)


def test_overload_episodes_span_hour_boundaries(spark):
    spans = [
        (-600, -3),
        (-1, -1),
        (1, 5),
        (7, 239),
        (241, 479),
        (720, 720),
        (959, 1700),
    ]
    overload_rows = [
        ("cpu", "m", at(15 * n), 80.0 + n % 7, "red")
        for first, last in spans
        for n in range(first, last + 1)
    ]
    panels_df = create_df(
        spark,
        "panel string, instance string, t timestamp, pct double, band string",
        overload_rows,
    )
    assert_rows(
        usage.find_overload_episodes(panels_df).select("first_t", "last_t", "n_steps"),
        [(at(15 * first), at(15 * last), last - first + 1) for first, last in spans],
    )


def test_outages_match_gaps_between_consecutive_samples(spark):
    rng = random.Random(6)
    seconds = list(
        accumulate(
            rng.choice([1, 5, 5, 14, 15, 16, 900, 3600, 9000]) for _ in range(500)
        )
    )
    outages_df = usage.find_machine_outages(
        create_idle_counter_df(spark, {second: second % 10 for second in seconds})
    )
    assert_rows(
        outages_df.select("last_seen", "back_at", "rebooted"),
        [
            (at(start), at(end), end % 10 < start % 10)
            for start, end in pairwise(seconds)
            if end - start >= 15
        ],
    )


def test_select_series_range_bounds_are_inclusive(spark):
    samples_df = create_idle_counter_df(spark, {s: s for s in (9, 10, 20, 21)})
    selected_df = series.select_series(
        samples_df, usage.CPU_SECONDS, {"instance": "m"}, timedelta(seconds=10), at(20)
    )
    assert collect_sorted_rows(selected_df, "value") == [(10.0,), (20.0,)]
    assert (
        series.select_series(samples_df, usage.CPU_SECONDS, {"instance": "M"}).count()
        == 0
    )


def test_long_label_is_parsed_without_truncation(spark):
    line = 'm{a="' + 'x\\"' * 50_000 + '"} 1'
    [(labels,)] = collect_sorted_rows(
        parse_scrapes(create_df(spark, "metric_scrapes", [(1, "m", at(0), line)])),
        "labels",
    )
    assert labels == ["a=" + 'x"' * 50_000]


def test_build_dashboard_writes_samples_quarantine_and_panels(spark, tmp_path):
    # The malformed line is synthetic test data.
    body = f"# memory\n{usage.MEMORY_AVAILABLE} 4\n<h1>Busy</h1>\n\n{usage.MEMORY_TOTAL} 32\n{usage.MEMORY_TOTAL} 16"
    build_dashboard(
        create_df(spark, "metric_scrapes", [(6, "earlier", at(0), body)]), str(tmp_path)
    )
    build_dashboard(
        create_df(spark, "metric_scrapes", [(7, "m", at(0), body)] * 2), str(tmp_path)
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "lines" / "kind=sample")), "line_no"
    ) == [(2,), (5,), (6,)]
    quarantine_df = spark.read.parquet(str(tmp_path / "lines" / "kind=quarantine"))
    assert collect_sorted_rows(quarantine_df, "scrape_id", "line_no", "line") == [
        (7, 3, "<h1>Busy</h1>")
    ]
    panels_df = spark.read.parquet(str(tmp_path / "panels"))
    assert_rows(
        panels_df, [("ram", "m", at(t), 87.5, "red") for t in range(0, 300, 15)]
    )


def test_metric_board_refresh_handles_late_arriving_scrapes(spark, tmp_path):
    def write_scrape(second: int, body: str) -> str:
        scrape_path = (
            tmp_path / "in" / "m" / f"page@{int(at(second).timestamp()) * 10**6}.prom"
        )
        scrape_path.parent.mkdir(parents=True, exist_ok=True)
        scrape_path.write_text(body)
        return f"file:{scrape_path}"

    def refresh():
        return MetricBoard(spark, str(tmp_path / "board")).refresh(str(tmp_path / "in"))

    # The malformed line is synthetic test data.
    malformed_uri = write_scrape(
        60, 'progression_number{a="1"} 7\nprogression_number 9\noops'
    )
    assert refresh().count() == 20
    write_scrape(
        0, f"progression_number 3\n{usage.MEMORY_AVAILABLE} 1\n{usage.MEMORY_TOTAL} 4"
    )
    expected = [
        ("m", at(t), 3.0 if t < 60 else 9.0, None, None, 75.0 if t < 300 else None)
        for t in range(0, 360, 15)
    ]
    assert_rows(refresh(), expected)
    files_before = snapshot_files(tmp_path / "board")
    assert_rows(refresh(), expected)
    assert snapshot_files(tmp_path / "board") == files_before
    assert collect_sorted_rows(
        MetricBoard(spark, str(tmp_path / "board")).quarantine.read()
    ) == [(malformed_uri, 3, "oops")]
