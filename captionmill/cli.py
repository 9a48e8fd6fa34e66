"""CLI entry point. Run ``python -m captionmill <command> --help``, or pass ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from captionmill.functions.filenames import ALLOWED_EXTENSIONS
from captionmill.functions.urls import KEY_BY_ID, KEY_BY_URL
from captionmill.imaging.decoders import decode_png, decode_with_pillow
from captionmill.imaging.models import PhraseModel, PretrainedModel
from captionmill.operators.captioning import BulkSetup
from captionmill.operators.images import Captioner, generate_captions
from captionmill.operators.runs import select_result_records
from captionmill.operators.uploads import MAX_REQUEST_BYTES, UploadRules
from captionmill.plans import bulk, cache, dashboard, results, url_pool
from captionmill.plans.uploads import (
    UploadStore,
    rebuild_job_store,
    record_job_audit,
    record_upload_audit,
)
from captionmill.queries import discover_queries
from captionmill.session import build_session
from captionmill.sources import folders
from captionmill.sources.catalog import read_table, read_table_stream
from captionmill.sources.results_csv import write_results_csv
from captionmill.sources.scratch import scratch_scope
from captionmill.sources.shards import URL_COLUMN, ShardError, read_shards
from captionmill.sources.tables import write_table
from captionmill.sources.url_lists import read_url_list, read_url_list_stream
from captionmill.sources.web import RETRIES, TIMEOUT_SECONDS, LiveWeb, RecordedWeb, Web
from captionmill.streaming.captions import UploadStream, UrlCaptionStream
from captionmill.streaming.job import StreamJob
from captionmill.streaming.job_status import JobStatusStream
from captionmill.streaming.metrics import SampleIngestStream, UsageStream
from captionmill.streaming.pool import UrlPoolStream
from captionmill.streaming.progress import RunProgressStream

log = logging.getLogger(__name__)

# Streaming jobs that need no extra configuration, as (job class, source table).
_STREAM_JOBS = {
    "url-pool": (UrlPoolStream, "url_metadata"),
    "run-progress": (RunProgressStream, "task_log"),
    "job-status": (JobStatusStream, "job_events"),
    "usage": (UsageStream, "metric_samples"),
    "samples": (SampleIngestStream, "metric_samples"),
}

_DECODERS = {"pillow": decode_with_pillow, "png": decode_png}

_OPTIONS = {
    "--manifest": dict(
        required=True, help="Parquet table of the shards' filename and url"
    ),
    "--meta-dir": dict(required=True, help="folder of Parquet metadata shards"),
    "--urls": dict(required=True, help="URL list: a text file or a folder of them"),
    "--images": dict(required=True, help="folder of image files"),
    "--cache": dict(required=True, help="folder of the shared download cache"),
    "--worker-caches": dict(
        required=True, help="Parquet table of the files in the workers' caches"
    ),
    "--task-log": dict(
        required=True, help="Parquet table of the tasks of earlier runs"
    ),
    "--runs": dict(required=True, help="Parquet table of earlier runs"),
    "--events": dict(required=True, help="Parquet table of upload job events"),
    "--requests": dict(required=True, help="Parquet table of upload requests"),
    "--files": dict(required=True, help="Parquet table of uploaded files"),
    "--upload-dir": dict(
        required=True, help="folder of uploaded files, with a folder per request"
    ),
    "--store": dict(required=True, help="the output folder of an upload command"),
    "--scrapes": dict(required=True, help="Parquet table of raw metric pages"),
    "--metric-dir": dict(
        required=True, help="folder of *.prom files, with a folder per machine"
    ),
    "--inbox": dict(required=True, help="folder in which the input files arrive"),
    "--data": dict(required=True, help="folder of the service's tables"),
    "--output": dict(required=True, help="where to write"),
    "--url-col": dict(default=URL_COLUMN, help="the shards' URL column"),
    "--count": dict(type=int, required=True, help="number of distinct URLs wanted"),
    "--strip-first": dict(
        action="store_true", help="merge URLs that differ only in padding"
    ),
    "--skip-unavailable": dict(
        action="store_true", help="go on without shards that cannot be downloaded"
    ),
    "--retries": dict(
        type=int, default=RETRIES, help="further attempts after a failed request"
    ),
    "--timeout": dict(
        type=float, default=TIMEOUT_SECONDS, help="seconds to wait for an answer"
    ),
    "--recorded-web": dict(
        help="answer requests from this Parquet table instead of the network"
    ),
    "--model": dict(
        default=PretrainedModel.name,
        help="id or folder of a pretrained image-to-text model",
    ),
    "--phrase-model": dict(help="use this Parquet table of phrase weights instead"),
    "--decoder": dict(
        choices=_DECODERS,
        default="pillow",
        help="png needs no library but reads nothing else",
    ),
    "--pictures-per-task": dict(
        type=int, help="size of a captioning task; by default as suits the model"
    ),
    "--key-by": dict(
        choices=[KEY_BY_ID, KEY_BY_URL],
        default=KEY_BY_ID,
        help="what the cache is keyed by",
    ),
    "--http-labels": dict(
        action="store_true", help="label HTTP errors with their status"
    ),
    "--duration": dict(
        type=float, default=bulk.BUDGET_HOURS, help="time budget in hours"
    ),
    "--stop-after": dict(
        type=float, dest="duration", help="stop after so many hours; by default never"
    ),
    "--add-to-cache": dict(help="add the downloads to the shared cache in this folder"),
    "--log-dir": dict(
        help="data folder in which to record the run and its tasks; by default the output"
    ),
    "--extensions": dict(
        nargs="+", default=ALLOWED_EXTENSIONS, help="accepted file types"
    ),
    "--max-request-bytes": dict(
        type=int, default=MAX_REQUEST_BYTES, help="largest accepted request"
    ),
    "--files-per-batch": dict(type=int, default=8, help="input files per micro-batch"),
    "--poll": dict(
        type=float, help="keep running, and look for new files every so many seconds"
    ),
    "job_ids": dict(nargs="+", metavar="JOB_ID"),
    "stream": dict(choices=_STREAM_JOBS),
    "name": dict(
        choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    ),
}
_POOL_OPTIONS = ("--meta-dir", "--output", "--url-col", "--count", "--strip-first")
_WEB_OPTIONS = ("--timeout", "--recorded-web")
_MODEL_OPTIONS = ("--model", "--phrase-model", "--decoder", "--pictures-per-task")
_BULK_OPTIONS = (*_WEB_OPTIONS, *_MODEL_OPTIONS, "--key-by", "--http-labels")
_UPLOAD_OPTIONS = (*_MODEL_OPTIONS, "--extensions", "--max-request-bytes")
_STREAM_OPTIONS = ("--inbox", "--output", "--files-per-batch", "--poll")

_commands: list[tuple[Callable, Sequence[str | tuple[str, ...]]]] = []


def _register_command(
    *options: str | tuple[str, ...]
) -> Callable[[Callable], Callable]:
    """Register a subcommand. A tuple of options defines a required, mutually exclusive group."""

    def register(handler: Callable) -> Callable:
        _commands.append((handler, options))
        return handler

    return register


def _build_web_client(spark: SparkSession, args: argparse.Namespace) -> Web:
    if args.recorded_web:
        return RecordedWeb(
            read_table(spark, args.recorded_web, "web_responses"), args.timeout
        )
    return LiveWeb(args.timeout)


def _build_captioner(spark: SparkSession, args: argparse.Namespace) -> Captioner:
    model = (
        PhraseModel.stored_at(spark, args.phrase_model)
        if args.phrase_model
        else PretrainedModel(args.model)
    )
    return Captioner(
        model, _DECODERS[args.decoder], pictures_per_task=args.pictures_per_task
    )


def _build_bulk_config(spark: SparkSession, args: argparse.Namespace) -> BulkSetup:
    return BulkSetup(
        _build_web_client(spark, args),
        _build_captioner(spark, args),
        args.key_by,
        args.http_labels,
    )


def _build_upload_rules(args: argparse.Namespace) -> UploadRules:
    return UploadRules(args.extensions, args.max_request_bytes)


def _run_stream(job: StreamJob, source_df: DataFrame, args: argparse.Namespace) -> None:
    time_budget = None if args.duration is None else timedelta(hours=args.duration)
    job.run(
        source_df,
        time_budget,
        None if args.poll is None else timedelta(seconds=args.poll),
    )


@_register_command(*_POOL_OPTIONS)
def build_pool(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the first N distinct URLs from a directory of shards to a URL list."""
    url_pool.build_url_pool(
        spark, args.meta_dir, args.output, args.count, args.url_col, args.strip_first
    )


@_register_command(
    "--manifest", *_POOL_OPTIONS, "--timeout", "--retries", "--skip-unavailable"
)
def prepare_pool(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download a manifest's missing shards, then write their URL list."""
    url_pool.prepare_url_pool(
        read_table(spark, args.manifest, "shard_manifest"),
        LiveWeb(args.timeout),
        args.meta_dir,
        args.output,
        count=args.count,
        url_column=args.url_col,
        strip_first=args.strip_first,
        retries=args.retries,
        skip_unavailable=args.skip_unavailable,
    )


@_register_command(
    "--urls", "--cache", "--output", "--duration", "--log-dir", *_BULK_OPTIONS
)
def caption(spark: SparkSession, args: argparse.Namespace) -> None:
    """Caption the images in a URL list, stopping early if the time budget runs out."""
    bulk.caption_url_list(
        spark,
        args.urls,
        args.cache,
        args.output,
        _build_bulk_config(spark, args),
        args.duration,
        args.log_dir,
    )


@_register_command("--urls", "--task-log", "--cache", "--output", *_BULK_OPTIONS)
def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Caption only the URLs in a list that have no result from previous runs."""
    urls_df = read_url_list(spark, args.urls)
    task_log_df = read_table(spark, args.task_log, "task_log")
    bulk.resume_captioning(
        urls_df, task_log_df, args.cache, args.output, _build_bulk_config(spark, args)
    )


@_register_command(
    "--urls", "--task-log", "--cache", "--output", "--retries", *_BULK_OPTIONS
)
def finish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume captioning, retry unavailable URLs, and write a single results table."""
    urls_df = read_url_list(spark, args.urls)
    task_log_df = read_table(spark, args.task_log, "task_log")
    bulk.finish_collection(
        urls_df,
        task_log_df,
        args.cache,
        args.output,
        _build_bulk_config(spark, args),
        args.retries,
    )


@_register_command(
    "--task-log",
    "--output",
    "--retries",
    "--add-to-cache",
    "--key-by",
    *_WEB_OPTIONS,
    *_MODEL_OPTIONS,
)
def retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry URLs that were unavailable in previous runs."""
    config = BulkSetup(
        _build_web_client(spark, args), _build_captioner(spark, args), args.key_by
    )
    task_log_df = read_table(spark, args.task_log, "task_log")
    bulk.retry_unavailable(
        task_log_df, args.output, config, args.retries, args.add_to_cache
    )


@_register_command("--task-log", "--output")
def merge_results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a task log into the results table, keeping the best result per URL."""
    results.merge_run_results(read_table(spark, args.task_log, "task_log"), args.output)


@_register_command("--task-log", "--output")
def export_results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the results in a task log to CSV."""
    write_results_csv(
        select_result_records(read_table(spark, args.task_log, "task_log")), args.output
    )


@_register_command("--meta-dir", "--url-col", "--task-log", "--output")
def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every shard row with its caption, or the reason the caption is missing."""
    task_log_df = read_table(spark, args.task_log, "task_log")
    results.publish_collection(
        read_shards(spark, args.meta_dir, args.url_col), task_log_df, args.output
    )


@_register_command("--task-log", "--runs", "--output")
def report_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each run's final report, and its progress gauges for monitoring."""
    task_log_df = read_table(spark, args.task_log, "task_log")
    runs_df = read_table(spark, args.runs, "caption_runs")
    results.write_run_reports(task_log_df, runs_df, f"{args.output}/reports.txt")
    results.publish_progress_gauges(task_log_df, f"{args.output}/gauges.txt")


@_register_command("--inbox", "--output")
def import_results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load result files that were written without quoting."""
    results.import_unquoted_results(spark, args.inbox, args.output)


@_register_command("--meta-dir", "--url-col", "--cache", "--key-by", *_WEB_OPTIONS)
def prefetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download uncached images without captioning them."""
    cache.prefetch(
        read_shards(spark, args.meta_dir, args.url_col),
        args.cache,
        _build_web_client(spark, args),
        args.key_by,
    )


@_register_command("--worker-caches", "--cache", "--output", "--decoder")
def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge valid files from the worker caches into the shared cache, and report corrupt files."""
    worker_caches_df = read_table(spark, args.worker_caches, "image_cache")
    cache.consolidate_worker_caches(
        worker_caches_df, args.cache, args.output, _DECODERS[args.decoder]
    )


@_register_command("--cache", "--meta-dir", "--url-col", "--output")
def rekey_cache(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a cache keyed by image id into one keyed by URL."""
    old_cache_df = cache.shared_cache(spark, args.cache).read()
    cache.rekey_by_url(
        old_cache_df, read_shards(spark, args.meta_dir, args.url_col), args.output
    )


@_register_command("--images", "--output", *_MODEL_OPTIONS)
def caption_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Caption a directory of image files."""
    captions_df = generate_captions(
        folders.read_image_files(spark, args.images), _build_captioner(spark, args)
    )
    write_table(captions_df.drop("spooled_at"), args.output)


@_register_command(
    "--requests", ("--files", "--upload-dir"), "--output", *_UPLOAD_OPTIONS
)
def caption_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create jobs from upload requests, caption their files, and update the audit log."""
    requests_df = read_table(spark, args.requests, "upload_requests")
    if args.upload_dir:
        files_df = folders.read_upload_folders(spark, args.upload_dir)
    else:
        files_df = read_table(spark, args.files, "upload_files")
    UploadStore(spark, args.output).process(
        requests_df, files_df, _build_captioner(spark, args), _build_upload_rules(args)
    )
    record_upload_audit(
        requests_df, files_df, f"{args.output}/audit", _build_upload_rules(args)
    )


@_register_command("--store", "job_ids")
def show_jobs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the results pages of upload jobs as JSON Lines."""
    for page in UploadStore(spark, args.store).pages(args.job_ids).collect():
        print(json.dumps(page.asDict(), ensure_ascii=False))


@_register_command("--events", "--output")
def record_jobs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the results pages and audit log from upload job events."""
    events_df = read_table(spark, args.events, "job_events")
    rebuild_job_store(events_df, f"{args.output}/pages")
    record_job_audit(events_df, f"{args.output}/audit")


@_register_command(("--scrapes", "--metric-dir"), "--output")
def build_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the CPU and RAM dashboard panels from raw metric scrapes."""
    if args.metric_dir:
        scrapes_df = folders.read_metric_files(spark, args.metric_dir)
    else:
        scrapes_df = read_table(spark, args.scrapes, "metric_scrapes")
    dashboard.build_dashboard(scrapes_df, args.output)


@_register_command("--metric-dir", "--output")
def refresh_board(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new metric files into the per-machine progress, CPU and RAM dashboard."""
    dashboard.MetricBoard(spark, args.output).refresh(args.metric_dir)


@_register_command(*_STREAM_OPTIONS, "--duration", "--cache", *_BULK_OPTIONS)
def stream_urls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Caption URL lists as they arrive."""
    job = UrlCaptionStream(
        spark, args.output, args.cache, _build_bulk_config(spark, args)
    )
    _run_stream(
        job, read_url_list_stream(spark, args.inbox, args.files_per_batch), args
    )


@_register_command(*_STREAM_OPTIONS, "--stop-after", "--files", *_UPLOAD_OPTIONS)
def stream_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Caption upload requests as they arrive."""
    job = UploadStream(
        spark,
        args.output,
        args.files,
        _build_captioner(spark, args),
        _build_upload_rules(args),
    )
    _run_stream(
        job,
        read_table_stream(spark, args.inbox, "upload_requests", args.files_per_batch),
        args,
    )


@_register_command("stream", *_STREAM_OPTIONS, "--stop-after")
def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates the URL pool, run progress, job status, usage panels or sample store."""
    job_cls, table_name = _STREAM_JOBS[args.stream]
    _run_stream(
        job_cls(spark, args.output),
        read_table_stream(spark, args.inbox, table_name, args.files_per_batch),
        args,
    )


@_register_command("name", "--data", "--output")
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a data directory and write its result as Parquet."""
    write_table(discover_queries()[args.name](spark, args.data), args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="captionmill", description="Caption image collections on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _commands:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for option in options:
            if isinstance(option, tuple):
                group = subparser.add_mutually_exclusive_group(required=True)
                for alternative in option:
                    group.add_argument(
                        alternative, **{**_OPTIONS[alternative], "required": False}
                    )
            else:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. If its input or output is unusable, log the error without a stack trace and return 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("captionmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (FileNotFoundError, FileExistsError, ShardError) as error:
        log.error("%s", error)
        return 1
    return 0
