import pytest

from captionmill.operators import jobs, uploads
from captionmill.operators.images import Captioner
from captionmill.operators.uploads import UploadRules
from captionmill.plans.uploads import (
    UploadStore,
    rebuild_job_store,
    record_job_audit,
    record_upload_audit,
)
from captionmill.queries.jobs import job_progress
from captionmill.sources.folders import read_upload_folders, write_upload_folders
from tests.comparing import assert_rows, collect_sorted_rows
from tests.fakes import FakeCaptionModel, solid
from tests.tables import at, create_df, snapshot_files

MAX_UPLOAD_BYTES = 104_857_600
REQUESTS = [
    (1, at(0), MAX_UPLOAD_BYTES),
    (2, at(1), MAX_UPLOAD_BYTES + 1),
    (3, at(2), 5),
    (4, at(3), None),
    (5, at(4), 5),
]
FILES = [
    (1, 2, "../my cat.JPG", 5, solid(1)),
    (1, 3, "a.gif", 5, solid(2)),
    (1, 4, "no bytes.png", 0, b""),
    (1, 5, "", 5, solid(3)),
    (1, 9, "b.png", 5, None),
    (2, 0, "a.png", 5, solid(4)),
    (4, 0, None, 5, solid(5)),
    (4, 1, "a.png", 5, solid(6)),
    (5, 0, "a.gif", 5, solid(7)),
    (6, 0, "unknown request.png", 5, solid(8)),
]


@pytest.fixture
def requests(spark):
    return create_df(spark, "upload_requests", REQUESTS)


@pytest.fixture
def files(spark):
    return create_df(spark, "upload_files", FILES)


def test_only_accepted_files_are_captioned_and_replay_is_idempotent(
    spark, requests, files, tmp_path
):
    model = FakeCaptionModel(str(tmp_path / "calls"))
    store = UploadStore(spark, str(tmp_path / "store"))
    store.process(requests, files, Captioner(model))
    assert collect_sorted_rows(store.jobs.read(), "request_id", "total_tasks") == [
        (1, 2)
    ]
    assert collect_sorted_rows(
        store.tasks.read(), "task_idx", "filename", "result"
    ) == [
        (0, "my_cat.JPG", "shade 1"),
        (1, "b.png", "ERROR: Empty image data received"),
    ]
    assert_rows(
        store.refusals.read(),
        [
            (1, 3, "a.gif", "type_not_allowed"),
            (1, 4, "no_bytes.png", "empty_file"),
            (2, None, None, "too_large"),
            (3, None, None, "no_file_part"),
            (4, None, None, "no_selection"),
            (5, 0, "a.gif", "type_not_allowed"),
            (5, None, None, "no_valid_files"),
        ],
    )
    before = snapshot_files(tmp_path / "store")
    store.process(requests, files, Captioner(model))
    assert snapshot_files(tmp_path / "store") == before and model.captioned() == {
        "shade 1": 1
    }


def test_only_accepted_spooled_files_are_opened(spark, requests, files, tmp_path):
    write_upload_folders(files, str(tmp_path))
    for spooled_path in tmp_path.glob("[0-9]/part-*"):
        if spooled_path not in (tmp_path / "1" / "part-2", tmp_path / "1" / "part-9"):
            spooled_path.unlink()
    store = UploadStore(spark, str(tmp_path / "store"))
    store.process(
        requests,
        read_upload_folders(spark, str(tmp_path)),
        Captioner(FakeCaptionModel()),
    )
    assert collect_sorted_rows(store.tasks.read(), "task_idx", "caption") == [
        (0, "shade 1"),
        (1, None),
    ]


def test_folder_upload_results_are_available_by_job_id_after_restart(
    spark, requests, files, tmp_path
):
    write_upload_folders(files, str(tmp_path / "in"))
    UploadStore(spark, str(tmp_path / "store")).process_folders(
        requests, str(tmp_path / "in"), Captioner(FakeCaptionModel())
    )
    reopened_store = UploadStore(spark, str(tmp_path / "store"))
    job_id = reopened_store.jobs.read().first().job_id
    expected_page = (
        "complete",
        100,
        ["my_cat.JPG", "b.png"],
        ["shade 1", "ERROR: Empty image data received"],
    )
    assert_rows(
        reopened_store.pages([job_id, "typo"]),
        [(job_id, *expected_page, True), ("typo", None, None, None, None, False)],
    )
    assert collect_sorted_rows(
        job_progress(spark, str(tmp_path / "store")), "job_id", "completed"
    ) == [(job_id, 2)]


def test_interrupted_processing_resumes_on_next_call(spark, requests, files, tmp_path):
    store = UploadStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="No such file"):
        store.process(
            requests,
            files,
            Captioner(FakeCaptionModel(str(tmp_path / "missing" / "calls"))),
        )
    assert store.jobs.read().count() == 0
    store.process(requests.limit(0), files, Captioner(FakeCaptionModel()))
    assert (store.jobs.read().count(), store.tasks.read().count()) == (1, 2)


def test_upload_rules_are_configurable(requests, files):
    validated_df = uploads.validate_requests(
        requests, files, UploadRules(["gif"], max_request_bytes=9)
    )
    assert collect_sorted_rows(
        validated_df, "request_id", "reject_reason", "total_tasks"
    ) == [
        (1, "too_large", 0),
        (2, "too_large", 0),
        (3, "no_file_part", 0),
        (4, "too_large", 0),
        (5, None, 1),
    ]


def test_upload_audit_deduplicates_entries(spark, requests, files, tmp_path):
    expected = collect_sorted_rows(
        record_upload_audit(requests, files, str(tmp_path / "at once"))
    )
    record_upload_audit(
        create_df(spark, "upload_requests", REQUESTS[:2]),
        files,
        str(tmp_path / "in parts"),
    )
    assert (
        collect_sorted_rows(
            record_upload_audit(requests, files, str(tmp_path / "in parts"))
        )
        == expected
    )


def job_events(
    job_id: str, total: int, completed: int, kind: str = "finished"
) -> list[tuple]:
    created_event = (
        1000 * total,
        job_id,
        at(0),
        "created",
        ["a.png"] * total,
        None,
        None,
    )
    return [created_event] + [
        (1000 * total + 1 + n, job_id, at(1 + n), kind, None, n, "x")
        for n in range(completed)
    ]


def test_progress_is_truncated_and_failures_count_as_completed(spark):
    events = job_events("a", 3, 2) + job_events("b", 50, 29) + job_events("c", 100, 29)
    progress = jobs.compute_job_progress(
        create_df(spark, "job_events", events + job_events("d", 2, 2, "failed"))
    )
    assert collect_sorted_rows(progress, "job_id", "progress", "status", "seconds") == [
        ("a", 66, "processing", None),
        ("b", 57, "processing", None),
        ("c", 28, "processing", None),
        ("d", 100, "complete", 2.0),
    ]


def test_job_store_persists_and_writes_only_changed_jobs(spark, tmp_path):
    unchanged_events = job_events("a", 3, 1)
    table_dir = str(tmp_path)
    rebuild_job_store(
        create_df(spark, "job_events", unchanged_events + job_events("b", 2, 1)),
        table_dir,
    )
    pages = rebuild_job_store(
        create_df(spark, "job_events", unchanged_events + job_events("b", 2, 2)),
        table_dir,
    )
    assert collect_sorted_rows(spark.read.parquet(table_dir), "batch", "job_id") == [
        (0, "a"),
        (0, "b"),
        (1, "b"),
    ]
    lookup_results = jobs.lookup_jobs(
        create_df(spark, "job_id string", [("a",), ("b",), ("B",)]), pages
    )
    assert collect_sorted_rows(lookup_results, "job_id", "found", "results") == [
        ("B", False, None),
        ("a", True, ["x", None, None]),
        ("b", True, ["x", "x"]),
    ]


def test_job_audit_deduplicates_events_but_keeps_polls_with_distinct_ids(
    spark, tmp_path
):
    polls = [(n, "a", at(5), "polled", None, None, None) for n in (1, 2, 2)]
    record_job_audit(
        create_df(spark, "job_events", job_events("a", 2, 1, "failed") + polls[:1]),
        str(tmp_path),
    )
    audit_log = record_job_audit(
        create_df(spark, "job_events", job_events("a", 2, 2, "failed") + polls),
        str(tmp_path),
    )
    events = [
        "job_complete",
        "results_requested",
        "results_requested",
        "task_failed",
        "task_failed",
        "tasks_submitted",
    ]
    assert collect_sorted_rows(audit_log, "event") == [(event,) for event in events]
