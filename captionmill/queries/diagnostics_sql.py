"""DuckDB reference SQL for the queries in ``diagnostics``."""

from captionmill.queries.shared_sql import HOST, TASKS_CTE, URLS_CTES, as_utc, tally

POOL_COVERAGE = f"""
WITH {URLS_CTES}, {TASKS_CTE},
states AS (
    SELECT shard,
        CASE WHEN bool_or(t.outcome = 'success') THEN 'captioned'
            WHEN count(finished_at) > 0 THEN 'failed'
            WHEN count(task_id) > 0 THEN 'pending'
            ELSE 'untried' END AS outcome
    FROM urls LEFT JOIN tasks t USING (url) GROUP BY shard, url)
SELECT shard, count(*) AS n_urls, {tally("captioned", "failed", "pending", "untried")} FROM states GROUP BY shard
"""

HOST_AVAILABILITY = f"""
WITH {TASKS_CTE},
marked AS (
    SELECT *, bool_and(outcome = 'url_unavailable') OVER (PARTITION BY url) AS dead
    FROM tasks WHERE outcome <> 'pending')
SELECT {HOST} AS host, count(*) AS tasks, {tally("success", "url_unavailable", "other_error")},
    count(DISTINCT url) AS n_urls, count(DISTINCT url) FILTER (dead) AS dead_urls,
    url_unavailable / count(*) AS unavailable_share
FROM marked GROUP BY host
"""

ERROR_BREAKDOWN = f"""
WITH {TASKS_CTE}
SELECT CASE WHEN result IS NULL THEN 'raised'
        WHEN result = 'URL Unavailable' THEN 'unavailable'
        WHEN result = 'ERROR_EMPTY_URL' THEN 'empty_url'
        WHEN result = 'ERROR_ID_EXTRACTION_FAILED' THEN 'no_id'
        WHEN starts_with(result, 'ERROR_DOWNLOAD_HTTP_') THEN 'http'
        WHEN starts_with(result, 'ERROR_CAPTION_FAILED_') THEN 'caption'
        WHEN starts_with(result, 'ERROR_PROCESS_WRAPPER_') THEN 'wrapper'
        ELSE 'unlabelled' END AS error_kind,
    coalesce(regexp_extract(result, '(?s)^ERROR_(DOWNLOAD_HTTP|CAPTION_FAILED|PROCESS_WRAPPER)_(.*)', 2), '') AS detail,
    count(*) AS tasks, count(DISTINCT run_id) AS n_runs, count(DISTINCT url) AS n_urls,
    min({as_utc("finished_at")}) AS first_at, max({as_utc("finished_at")}) AS last_at
FROM tasks WHERE outcome IN ('url_unavailable', 'other_error') GROUP BY error_kind, detail
"""

URL_AVAILABILITY_CHANGES = f"""
WITH {TASKS_CTE},
tries AS (
    SELECT *, row_number() OVER along AS nth, lag(task_id) OVER along AS previous_task_id,
        lag(outcome) OVER along AS previous
    FROM tasks WHERE outcome IN ('success', 'url_unavailable')
    WINDOW along AS (PARTITION BY url ORDER BY finished_at, task_id))
SELECT task_id, url, {as_utc("finished_at")} AS finished_at, if(outcome = 'success', 'recovered', 'died') AS change,
    previous_task_id, nth - lag(nth, 1, 1) OVER (PARTITION BY url ORDER BY nth) AS streak
FROM tries WHERE outcome <> previous
"""

SLOWEST_TASKS = f"""
WITH {TASKS_CTE}
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY seconds DESC, task_id) AS INTEGER) AS place,
    task_id, url, instance, result, seconds
FROM tasks WHERE outcome <> 'pending' QUALIFY place <= 10
"""

PEAK_TASKS_IN_FLIGHT = f"""
WITH {TASKS_CTE},
flights AS (SELECT * FROM tasks WHERE finished_at IS NULL OR finished_at > submitted_at),
changes AS (
    SELECT run_id, submitted_at AS ts, 1 AS change FROM flights
    UNION ALL SELECT run_id, finished_at, -1 FROM flights WHERE finished_at IS NOT NULL),
levels AS (SELECT run_id, ts, sum(change) OVER (PARTITION BY run_id ORDER BY ts) AS flying FROM changes),
peaks AS (SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY flying DESC, ts) = 1)
SELECT run_id, count(*) AS tasks, CAST(coalesce(flying, 0) AS BIGINT) AS peak, {as_utc("ts")} AS peak_at
FROM tasks LEFT JOIN peaks USING (run_id) GROUP BY ALL
"""

WORKER_THROUGHPUT = f"""
WITH {TASKS_CTE},
placed AS (
    SELECT *, CASE WHEN outcome = 'success' THEN epoch_us(finished_at) - epoch_us(submitted_at) END AS micros
    FROM tasks WHERE outcome <> 'pending' AND instance IS NOT NULL),
whole AS (SELECT run_id, count(*) AS run_tasks, avg(micros) AS run_micros FROM placed GROUP BY run_id)
SELECT run_id, instance, count(*) AS tasks, {tally("success")}, count(*) / run_tasks AS share,
    avg(micros) / 1e6 AS mean_seconds, avg(micros) / nullif(run_micros, 0) AS slowdown
FROM placed JOIN whole USING (run_id) GROUP BY run_id, instance, run_tasks, run_micros
"""

FREQUENT_CAPTIONS = f"""
WITH {TASKS_CTE}
SELECT result AS caption, count(*) AS est_count, CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM tasks WHERE outcome = 'success' GROUP BY result QUALIFY est_count >= 1.5e-3 * total
"""
