import shutil

import pytest

from captionmill.cli import build_parser, main
from captionmill.sources.catalog import table_path
from tests.awkward_data import URLS
from tests.fakes import solid
from tests.tables import write_parquet

MODEL_ARGS = "--phrase-model {data}/caption_model.parquet --decoder png"
WEB_ARGS = "--recorded-web {data}/web_responses.parquet"
TASK_LOG_ARGS = "--task-log {data}/task_log.parquet"
FILES_ARGS = "--files {data}/upload_files.parquet"


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    write_parquet(
        tmp_path / "shards" / "a.parquet", "link string", [(url,) for url in URLS]
    )
    write_parquet(
        tmp_path / "manifest.parquet",
        "filename string, url string",
        [("a.parquet", "not needed")],
    )
    input_files = {
        "lists/a.txt": "\n".join(URLS).encode(),
        "old/run-1.csv": b"a,b",
        "pics/a.png": solid(1),
    }
    input_files |= {
        "uploads/1/a.png": solid(1),
        "metrics/m/page.prom": b"progression_number 1",
    }
    for name, content in input_files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    for table in ("upload_requests", "task_log"):
        (tmp_path / table).mkdir()
        shutil.copy(table_path(awkward_dir, table), tmp_path / table)
    return lambda command: main(command.format(data=awkward_dir, tmp=tmp_path).split())


@pytest.mark.parametrize(
    "command",
    [
        "build-pool --meta-dir {tmp}/shards --url-col link --count 5 --output",
        "prepare-pool --manifest {tmp}/manifest.parquet --meta-dir {tmp}/shards --url-col link --count 5 --output",
        f"caption --urls {{tmp}}/lists --cache {{tmp}}/cache --duration 1 {WEB_ARGS} {MODEL_ARGS} --output",
        f"resume --urls {{tmp}}/lists --cache {{tmp}}/cache {TASK_LOG_ARGS} {WEB_ARGS} {MODEL_ARGS} --output",
        f"retry {TASK_LOG_ARGS} --add-to-cache {{tmp}}/cache {WEB_ARGS} {MODEL_ARGS} --output",
        f"finish --urls {{tmp}}/lists --cache {{tmp}}/cache {TASK_LOG_ARGS} {WEB_ARGS} {MODEL_ARGS} --output",
        f"publish --meta-dir {{tmp}}/shards --url-col link {TASK_LOG_ARGS} --output",
        f"merge-results {TASK_LOG_ARGS} --output",
        f"export-results {TASK_LOG_ARGS} --output",
        f"report-runs {TASK_LOG_ARGS} --runs {{data}}/caption_runs.parquet --output",
        "rekey-cache --cache {tmp}/cache --meta-dir {tmp}/shards --url-col link --output",
        "record-jobs --events {data}/job_events.parquet --output",
        "import-results --inbox {tmp}/old --output",
        f"prefetch --meta-dir {{tmp}}/shards --url-col link {WEB_ARGS} --cache",
        "consolidate --worker-caches {data}/image_cache.parquet --decoder png --output {tmp}/damaged --cache",
        f"caption-files --images {{tmp}}/pics {MODEL_ARGS} --output",
        f"caption-uploads --requests {{tmp}}/upload_requests {FILES_ARGS} {MODEL_ARGS} --extensions gif --output",
        f"caption-uploads --requests {{tmp}}/upload_requests --upload-dir {{tmp}}/uploads {MODEL_ARGS} --output",
        "build-dashboard --metric-dir {tmp}/metrics --output",
        "refresh-board --metric-dir {tmp}/metrics --output",
        "build-dashboard --scrapes {data}/metric_scrapes.parquet --output",
        f"stream-urls --inbox {{tmp}}/lists --cache {{tmp}}/cache {WEB_ARGS} {MODEL_ARGS} --output",
        f"stream-uploads --inbox {{tmp}}/upload_requests {FILES_ARGS} {MODEL_ARGS} --output",
        "follow run-progress --inbox {tmp}/task_log --output",
        "query run_summary --data {data} --output",
    ],
    ids=lambda command: command.split()[0],
)
def test_each_command_writes_its_output(run, tmp_path, command):
    assert run(command + " {tmp}/out") == 0
    assert any(
        part_file.stat().st_size for part_file in (tmp_path / "out").rglob("part-*")
    )


def test_invalid_input_logs_error_and_exits_with_status_1(run, caplog):
    assert run("build-pool --meta-dir {tmp}/shards --count 5 --output {tmp}/out") == 1
    assert "no column 'url' in: a.parquet" in caplog.text


def test_unknown_job_is_reported_as_not_found(run, capsys):
    assert run("show-jobs --store {tmp}/store typo") == 0
    assert '"found": false' in capsys.readouterr().out


def test_only_url_stream_has_default_duration():
    def parse_duration(command: str) -> float | None:
        return (
            build_parser()
            .parse_args(f"{command} --inbox in --output out".split())
            .duration
        )

    assert parse_duration("stream-urls --cache cache") == 24
    assert (
        parse_duration("follow usage")
        is parse_duration("stream-uploads --files files")
        is None
    )
    assert parse_duration("follow usage --stop-after 2") == 2
