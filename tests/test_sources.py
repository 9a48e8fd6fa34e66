import csv
import os
import random
import threading
import time
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
import requests
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import col

from captionmill.functions.blobs import byte_count
from captionmill.operators.metric_text import parse_scrapes
from captionmill.operators.python_stage import compute_in_threads
from captionmill.sources import files, folders, results_csv, scratch, url_lists, web
from captionmill.sources.tables import BatchTable, HourlyTable
from captionmill.sources.web import LiveWeb, RecordedWeb
from tests.comparing import assert_rows, collect_sorted_rows
from tests.fakes import FakeSession
from tests.tables import BASE_TIME, at, create_df, snapshot_files, write_parquet

RESPONSE_COLUMNS = ("url", "attempts", "http_status", "error_kind", "content")


def test_live_fetch_returns_errors_as_rows_and_requests_each_url_once(spark, tmp_path):
    pages = {
        "ok": [b"within {timeout}"],
        "empty": [b""],
        "gone": [404],
        "slow": [requests.Timeout()],
        "bug": [KeyError()],
        "video": [[b"x" * 15] * 2],
    }
    site = FakeSession(pages, str(tmp_path / "calls"))
    responses = site.web().fetch(
        create_df(spark, "url string", [(url,) for url in pages])
    )
    assert collect_sorted_rows(responses, *RESPONSE_COLUMNS) == [
        ("bug", 1, None, "wrapper", None),
        ("empty", 1, 200, None, b""),
        ("gone", 1, 404, "http", None),
        ("ok", 1, 200, None, b"within 60.0"),
        ("slow", 1, None, "unavailable", None),
        ("video", 1, 200, None, b"x" * 30),
    ]
    assert site.requests() == dict.fromkeys(pages, 1)


def test_large_response_body_is_not_truncated(spark, tmp_path):
    site = FakeSession({"large": [[bytes(1 << 20)] * 101]}, str(tmp_path / "calls"))
    responses = site.web().fetch(
        create_df(spark, "url string", [("large",)]), keep=byte_count
    )
    assert collect_sorted_rows(responses, "error_kind", "content") == [
        (None, 101 << 20)
    ]


def test_slow_or_stalled_response_times_out(spark, tmp_path):
    site = FakeSession(
        {"trickles": [[b"x", 0.1] * 6000], "stalls": [[b"x", 600.0]]},
        str(tmp_path / "calls"),
    )
    start_time = time.monotonic()
    responses = site.web(timeout_seconds=0.5).fetch(
        create_df(spark, "url string", [(url,) for url in site.pages])
    )
    assert (
        collect_sorted_rows(responses, "error_kind", "error_detail", "content")
        == [("unavailable", "TimeoutError", None)] * 2
    )
    assert time.monotonic() - start_time < 120


def test_retries_sleep_once_per_round_regardless_of_failure_count(
    spark, tmp_path, monkeypatch
):
    delays = []
    site = FakeSession({}, str(tmp_path / "calls"))
    monkeypatch.setattr(web, "time", SimpleNamespace(sleep=delays.append))
    responses = site.web(pause_seconds=600).fetch(
        create_df(spark, "url string", [(str(n),) for n in range(90)]), retries=2
    )
    assert collect_sorted_rows(responses, "attempts") == [(3,)] * 90 and delays == [
        600,
        600,
    ]
    assert set(site.requests().values()) == {3}


def test_unwritable_destination_fails_job(spark, tmp_path):
    (tmp_path / "no folder").touch()
    downloads = create_df(
        spark, "url string, path string", [("a", f"file:{tmp_path}/no folder/a")]
    )
    with pytest.raises(PythonException, match="no folder"):
        FakeSession({"a": [b"body"]}, str(tmp_path / "calls")).web().save(
            downloads
        ).collect()


def test_slow_row_does_not_block_other_rows(spark):
    @contextmanager
    def block_first_row_until_last():
        last_row_done = threading.Event()

        def compute(row_id: int) -> tuple:
            if row_id == 499:
                last_row_done.set()
            return -row_id, row_id > 0 or last_row_done.wait(60)

        yield compute

    df = spark.range(500, numPartitions=1)
    results = compute_in_threads(
        df, ["id"], "negated bigint, in_time boolean", block_first_row_until_last, 16, 2
    )
    assert_rows(results, [(row_id, -row_id, True) for row_id in range(500)])


def test_default_client_returns_error_row_for_malformed_url(spark):
    responses = LiveWeb().fetch(create_df(spark, "url string", [("http://",)]))
    assert collect_sorted_rows(responses, "error_kind", "error_detail") == [
        ("unavailable", "InvalidURL")
    ]


def test_live_and_recorded_clients_have_same_retry_behavior(spark, tmp_path):
    pages = {
        "late": [503, ConnectionError(), b"abc", b"later"],
        "too late": [500] * 3 + [b"x"],
    }
    site = FakeSession(pages, str(tmp_path / "calls"))
    recorded = [
        ("late", 1, 503, 1, None, b"?"),
        ("late", 3, 200, 1, None, b"abc"),
        ("late", 4, 200, 1, None, b"later"),
    ]
    recorded += [
        ("too late", n, 500 if n < 4 else 200, 1, None, b"x") for n in range(1, 5)
    ]
    urls = create_df(spark, "url string", [("late",), ("too late",), ("unknown",)])
    for client in (
        site.web(),
        RecordedWeb(create_df(spark, "web_responses", recorded)),
    ):
        assert collect_sorted_rows(
            client.fetch(urls, retries=2, keep=byte_count), *RESPONSE_COLUMNS
        ) == [
            ("late", 3, 200, None, 3),
            ("too late", 3, 500, "http", None),
            ("unknown", 3, None, "unavailable", None),
        ]


def test_recorded_client_applies_timeout(spark):
    recorded = [("a", 1, 200, 500, None, None), ("b", 1, 404, 501, None, b"x")]
    client = RecordedWeb(
        create_df(spark, "web_responses", recorded), timeout_seconds=0.5
    )
    responses = client.fetch(create_df(spark, "url string", [("a",), ("b",)]))
    assert collect_sorted_rows(responses, *RESPONSE_COLUMNS) == [
        ("a", 1, 200, None, b""),
        ("b", 1, None, "unavailable", None),
    ]


def test_read_url_list_preserves_line_order(spark, tmp_path):
    (tmp_path / "list.txt").write_bytes(' b \r\n\n\t\na,"x"\rb\x85c\nb'.encode())
    lines = url_lists.read_url_list(spark, str(tmp_path / "list.txt"))
    assert [row.url for row in lines.orderBy("place").collect()] == [
        "b",
        'a,"x"',
        "b\x85c",
        "b",
    ]
    with pytest.raises(FileNotFoundError, match="URL list"):
        url_lists.read_url_list(spark, str(tmp_path / "missing.txt"))


def test_results_csv_round_trips_with_spark_and_python_readers(spark, tmp_path):
    rng = random.Random(8)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "\xe9",
        "\N{SUNRISE}",
        "null",
        '""',
    ]
    tokens += ["\0", "\x1f", "\x85", "\N{BYTE ORDER MARK}"]
    records = [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in "ab")
        for _ in range(3000)
    ]
    records.append(results_csv.HEADER)
    path = tmp_path / "results.csv"
    schema = "image_id string, result string"
    results_csv.write_results_csv(
        create_df(spark, schema, [("old", "output")]), str(path)
    )
    results_csv.write_results_csv(
        create_df(spark, schema, [*records, (None, "no id")]), str(path)
    )

    assert_rows(results_csv.read_results_csv(spark, str(path)), records)
    assert len(list(tmp_path.glob(".earlier-results.csv-*"))) == 1
    python_rows = []
    for part in path.glob("part-*"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = map(tuple, csv.reader(csv_file))
        assert header == ("ImageID", "Caption")
        python_rows += rows
    assert sorted(python_rows) == sorted(records)


def test_write_results_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.tex").write_text("precious")
    results = create_df(spark, "image_id string, result string", [("a", "b")])
    for target in (tmp_path, tmp_path / "thesis.tex"):
        with pytest.raises(FileExistsError):
            results_csv.write_results_csv(results, str(target))
    assert (tmp_path / "thesis.tex").read_text() == "precious"


def test_upload_folders_round_trip_without_path_traversal(spark, tmp_path):
    # The malicious filenames are synthetic test data.
    uploads = [
        (1, 0, "../../x.png", 3, b"abc"),
        (1, -4, "/etc/y", 0, b""),
        (1, 7, None, 9, None),
        (2, 0, "", 1, b"z"),
    ]
    root = tmp_path / "in box"
    folders.write_upload_folders(create_df(spark, "upload_files", uploads), str(root))
    actual = folders.read_upload_folders(spark, str(root)).drop("spooled_at")
    assert_rows(actual, [(*row[:4], row[4] or b"") for row in uploads])
    spooled_paths = {
        os.path.relpath(path, root)
        for path in snapshot_files(tmp_path)
        if "/manifest/" not in path
    }
    assert spooled_paths == {"1/part-0", "1/part--4", "1/part-7", "2/part-0"}


def test_upload_manifest_rejects_path_traversal(spark, tmp_path):
    write_parquet(
        tmp_path / "manifest" / "m.parquet",
        folders.UPLOAD_MANIFEST_SCHEMA,
        [(1, 0, "a.png", 1, "../2/part-0")],
    )
    with pytest.raises(
        (SparkRuntimeException, PythonException), match="outside its request's folder"
    ):
        folders.read_upload_folders(spark, str(tmp_path)).collect()


def test_uploads_without_manifest_are_ordered_by_filename(spark, tmp_path):
    for name in ("7/b c.png", "7/a.png", "12/z.jpg", "notes/n.txt"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "7" / "empty.png").touch()
    uploads = folders.read_upload_folders(spark, str(tmp_path)).orderBy("part_no")
    assert [
        (row.request_id, row.filename, row.content) for row in uploads.collect()
    ] == [
        (7, "a.png", b"7/a.png"),
        (7, "b c.png", b"7/b c.png"),
        (7, "empty.png", b""),
        (12, "z.jpg", b"12/z.jpg"),
    ]


def test_metric_files_use_modification_time_as_timestamp(spark, tmp_path):
    metric_file = tmp_path / "worker-1" / "progress.prom"
    metric_file.parent.mkdir()
    metric_file.write_text("# TYPE done gauge\ndone 0.5\n")
    os.utime(metric_file, (BASE_TIME.timestamp(), BASE_TIME.timestamp()))
    samples = parse_scrapes(folders.read_metric_files(spark, str(tmp_path)))
    assert collect_sorted_rows(
        samples, "instance", "line_no", "metric", "ts", "value"
    ) == [("worker-1", 2, "done", at(0), 0.5)]


class TestBatchTable:
    SCHEMA = "key string, n int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return BatchTable(spark, str(tmp_path / "table"), self.SCHEMA, keys=["key"])

    def test_replayed_batch_is_ignored_and_later_batch_upserts_rows(self, spark, table):
        assert collect_sorted_rows(table.read()) == []
        table.write(create_df(spark, self.SCHEMA, [("a", 1), ("b", 1)]), 9)
        before = table.read()
        table.write(create_df(spark, self.SCHEMA, [("c", 1)]), 9)
        table.write(create_df(spark, self.SCHEMA, [("a", 2)]), 10)
        assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 1)]
        assert collect_sorted_rows(before) == [("a", 1), ("b", 1)]
        assert spark.read.parquet(table.path).count() == 3

    def test_failed_write_leaves_table_unchanged(self, spark, table, tmp_path):
        table.append(create_df(spark, self.SCHEMA, [("a", 1)]))
        before = snapshot_files(tmp_path)
        with pytest.raises(Exception, match="power cut"):
            table.append(
                spark.range(1, numPartitions=1).selectExpr(
                    "string(raise_error('power cut')) AS key"
                )
            )
        assert snapshot_files(tmp_path) == before and collect_sorted_rows(
            table.read()
        ) == [("a", 1)]

    def test_upsert_writes_only_new_or_better_ranked_rows(self, spark, table):
        table.upsert_better(
            create_df(spark, self.SCHEMA, [("a", 5), ("a", 4), ("b", 1)]), [col("n")]
        )
        for _ in range(2):
            table.upsert_better(
                create_df(spark, self.SCHEMA, [("a", 3), ("b", 1), ("c", 9)]),
                [col("n")],
            )
        assert table.batches() == [0, 1]
        assert collect_sorted_rows(table.read_batch(1)) == [("a", 3), ("c", 9)]


def test_read_hours_prunes_other_partitions(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path), "n int, hour bigint")
    for batch_id, hours in enumerate([(1, 2), (), (2, 3), (-4,)]):
        table.write(
            create_df(spark, table.schema, [(batch_id, hour) for hour in hours]),
            batch_id,
        )
    pruned_df = table.read_hours([2, -4, 9])
    assert (
        collect_sorted_rows(pruned_df) == [(0, 2), (2, 2), (3, -4)]
        and len(pruned_df.inputFiles()) == 3
    )
    assert (
        collect_sorted_rows(table.read_hours([9])) == [] and table.read().count() == 5
    )


def test_scratch_scope_deletes_its_checkpoints_on_exit(spark):
    outer_df = scratch.checkpoint(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    before = files.list_folder(spark, checkpoint_dir)
    with scratch.scratch_scope(spark):
        assert (
            scratch.checkpoint(spark.range(5)).count() == 5
            and files.list_folder(spark, checkpoint_dir) != before
        )
    assert files.list_folder(spark, checkpoint_dir) == before and outer_df.count() == 3


def test_scratch_scope_deletes_only_data_written_in_scope(spark):
    outer_df = scratch.store(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        [inner_dir] = {
            os.path.dirname(path)
            for path in scratch.store(spark.range(3), "inside").inputFiles()
        }
        assert os.path.exists(inner_dir.removeprefix("file://"))
    assert (
        not os.path.exists(inner_dir.removeprefix("file://")) and outer_df.count() == 3
    )


def test_paths_with_spaces_become_valid_uris(spark, tmp_path):
    assert (
        files.as_uri(spark, str(tmp_path / "shared dir"))
        == (tmp_path / "shared dir").as_uri()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def create_fake_spark(master: str, conf: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.scratch_root(
            create_fake_spark("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert os.path.isdir(scratch.scratch_root(create_fake_spark("local[2]", {})))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(create_fake_spark("yarn", {}))
