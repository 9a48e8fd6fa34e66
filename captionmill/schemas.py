"""Declared schemas of the service's input tables. The README describes what each table holds."""

TABLE_SCHEMAS = {
    "shard_manifest": "filename string, url string, staged_at timestamp",
    "url_metadata": "shard string, row_no bigint, url string, title string",
    "web_responses": "url string, attempt int, http_status int, elapsed_ms int, redirect_to string, content binary",
    "image_cache": "cache_key string, instance string, stored_at timestamp, content binary",
    "caption_model": "phrase_id bigint, phrase string, bias bigint, weights array<int>",
    "caption_runs": "run_id bigint, started_at timestamp, ended_at timestamp, budget_hours double",
    "task_log": (
        "task_id bigint, run_id bigint, url string, instance string,"
        " submitted_at timestamp, finished_at timestamp, result string"
    ),
    "upload_requests": "request_id bigint, received_at timestamp, content_length bigint",
    "upload_files": "request_id bigint, part_no bigint, filename string, size bigint, content binary",
    "job_events": (
        "event_id bigint, job_id string, ts timestamp, kind string,"
        " filenames array<string>, task_idx int, detail string"
    ),
    "metric_samples": (
        "metric string, instance string, scrape_job string, cpu string, mode string,"
        " ts timestamp, value double, received_at timestamp"
    ),
    "metric_scrapes": "scrape_id bigint, instance string, scraped_at timestamp, body string",
}

# Columns of metric_samples that uniquely identify a time series.
SERIES_KEY_COLUMNS = ("metric", "instance", "scrape_job", "cpu", "mode")
