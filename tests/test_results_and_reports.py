from itertools import permutations

from captionmill.functions.reports import format_progress_line
from captionmill.operators.metric_text import parse_scrapes
from captionmill.operators.runs import snapshot_at_deadline, compute_progress_ticks
from captionmill.plans import results
from captionmill.sources.folders import read_metric_files
from tests.comparing import assert_rows, collect_sorted_rows
from tests.tables import at, create_df, snapshot_files

TASK_LOG_ROWS = [
    (1, 1, "h/a.jpg", "m", at(0), at(10), "a cat"),
    (2, 1, "h/b.jpg", "m", at(0), at(450), "URL Unavailable"),
    (3, 1, "h/c.jpg", "m", at(450), None, None),
    (4, 2, "h/a.jpg", "m", at(500), at(510), "URL Unavailable"),
    (5, 2, "h/b.jpg", "m", at(500), at(510), None),
]
RUNS = [(1, at(0), at(270), 0.125), (2, at(500), None, 24.0)]


def test_write_run_reports(spark, tmp_path):
    results.write_run_reports(
        create_df(spark, "task_log", TASK_LOG_ROWS),
        create_df(spark, "caption_runs", RUNS),
        str(tmp_path / "out"),
    )
    text = "".join(
        part.read_text() for part in sorted((tmp_path / "out").glob("part-*"))
    )
    first_report, second_report = text.strip().split("\n\n")
    assert first_report.splitlines() == [
        "Run 1",
        "Requested Duration: 0.12 hours (450 s)",
        "Actual Duration: 0.07 hours (270 s)",
        "Tasks Submitted: 3",
        "Successful Results: 1",
        "URL Unavailable Errors: 1",
        "Other Errors: 0",
        "Tasks Pending at End (Not Processed): 1",
        "Average Throughput (Successful Tasks): 0.00 images/sec (13 images/hour)",
    ]
    assert (
        "Other Errors: 1" in second_report
        and "Actual" not in second_report
        and "Throughput" not in second_report
    )


def test_published_gauges_parse_as_metrics(spark, tmp_path):
    results.publish_progress_gauges(
        create_df(spark, "task_log", TASK_LOG_ROWS), str(tmp_path / "out")
    )
    assert_rows(
        parse_scrapes(read_metric_files(spark, str(tmp_path), "part-*")).select(
            "metric", "labels", "value"
        ),
        [
            ("progression_number", ["run_id=1"], 2.0),
            ("progression_number", ["run_id=2"], 2.0),
            ("progression_ratio", ["run_id=1"], 2 / 3),
            ("progression_ratio", ["run_id=2"], 1.0),
        ],
    )


def test_snapshot_at_deadline_is_exclusive_and_idempotent(spark):
    runs_df = create_df(spark, "caption_runs", RUNS[:1])
    snapshot_df = snapshot_at_deadline(
        create_df(spark, "task_log", TASK_LOG_ROWS), runs_df
    )
    assert collect_sorted_rows(snapshot_df, "task_id", "finished_at", "result") == [
        (1, at(10), "a cat"),
        (2, None, None),
    ]
    assert collect_sorted_rows(
        snapshot_at_deadline(snapshot_df, runs_df)
    ) == collect_sorted_rows(snapshot_df)


def test_merge_run_results_is_order_independent_and_idempotent(spark, tmp_path):
    for index, batches in enumerate(
        permutations([TASK_LOG_ROWS[:3], TASK_LOG_ROWS[3:]])
    ):
        table_dir = tmp_path / str(index)
        for batch in batches:
            results.merge_run_results(
                create_df(spark, "task_log", batch), str(table_dir)
            )
        files_before = snapshot_files(table_dir)
        results.merge_run_results(
            create_df(spark, "task_log", batches[0]), str(table_dir)
        )
        assert snapshot_files(table_dir) == files_before
        merged_df = (
            results.caption_table(spark, str(table_dir))
            .read()
            .select("url", "task_id", "outcome")
        )
        assert collect_sorted_rows(merged_df) == [
            ("h/a.jpg", 1, "success"),
            ("h/b.jpg", 5, "other_error"),
        ]


def test_unquoted_files_are_split_at_the_last_comma_and_loaded_once(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "run-7.csv").write_text(
        'ImageID,Caption\nw1,h2,"x", a cat \nno comma\r\nid,\n'
    )
    (tmp_path / "old" / "notes.csv").write_text("a,b\n")
    paths = str(tmp_path / "old"), str(tmp_path / "out")
    results.import_unquoted_results(spark, *paths)
    (tmp_path / "old" / "run_8.csv").write_text("id,a dog\nid,a dog\n")
    assert_rows(
        results.import_unquoted_results(spark, *paths),
        [
            (7, 'w1,h2,"x"', " a cat "),
            (7, "id", ""),
            (8, "id", "a dog"),
            (8, "id", "a dog"),
        ],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "run_id", "line") == [
        (7, "no comma"),
        (None, "a,b"),
    ]


def test_progress_is_reported_before_first_task_is_submitted(spark):
    task_log_df = create_df(
        spark, "task_log", [(1, 1, "h/a.jpg", "m", at(100), at(110), "a cat")]
    )
    ticks_df = compute_progress_ticks(
        task_log_df, create_df(spark, "caption_runs", RUNS)
    )
    idle_ticks = [(at(second), 0, 0, 0.0) for second in (30, 60, 90)]
    assert_rows(
        ticks_df.select("t", "submitted", "success", "rate"),
        [*idle_ticks, (at(120), 1, 1, 1 / 120)],
    )
    assert ticks_df.orderBy("t").select(format_progress_line()).first()[0] == (
        "Submitted: 0, Success: 0 (URL Unavail: 0, Other Err: 0), Active: 0, Rate: 0.00 img/s, Elapsed: 0.01 hrs"
    )


def test_progress_ticks_fill_long_gap_without_duplicates(spark):
    task_log_df = create_df(
        spark, "task_log", [(1, 1, "h/a.jpg", "m", at(0), at(30 * 25_000), "a cat")]
    )
    ticks_df = compute_progress_ticks(
        task_log_df, create_df(spark, "caption_runs", RUNS)
    )
    assert ticks_df.count() == ticks_df.select("t").distinct().count() == 25_001
