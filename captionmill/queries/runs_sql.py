"""DuckDB SQL equivalents of the queries in ``runs``."""

from captionmill.queries.shared_sql import (
    OUTCOME,
    TASKS_CTE,
    as_utc,
    image_id,
    seconds,
    strip,
    tally,
    micros_to_utc,
)

RECORDS_CTES = f"""{TASKS_CTE},
records AS (
    SELECT run_id, coalesce(nullif({image_id("stripped")}, ''), stripped) AS image_id, result AS caption
    FROM (SELECT *, {strip("url")} AS stripped FROM tasks)
    WHERE finished_at IS NOT NULL AND result IS NOT NULL AND stripped <> '')"""

CLASSIFY_TASK_OUTCOMES = f"WITH {TASKS_CTE} SELECT task_id, run_id, outcome FROM tasks"

RUN_SUMMARY = f"""
WITH {TASKS_CTE}
SELECT run_id, count(task_id) AS submitted, {tally("success", "url_unavailable", "other_error", "pending")}
FROM tasks FULL JOIN caption_runs USING (run_id) GROUP BY run_id
"""

RUN_THROUGHPUT = f"""
WITH {TASKS_CTE},
figures AS (
    SELECT run_id, {tally("success")}, any_value({seconds("started_at", "ended_at")}) AS seconds
    FROM caption_runs LEFT JOIN tasks USING (run_id) GROUP BY run_id)
SELECT *, CASE WHEN seconds > 0 THEN success / seconds END AS per_sec, 3600 * per_sec AS per_hour FROM figures
"""

RUN_REPORT_LINES = f"""
SELECT run_id,
    printf('Requested Duration: %.2f hours (%.0f s)', budget_hours, 3600 * budget_hours) AS requested_line,
    printf('Actual Duration: %.2f hours (%.0f s)', seconds / 3600, seconds) AS actual_line,
    printf('Average Throughput (Successful Tasks): %.2f images/sec (%.0f images/hour)', per_sec, per_hour)
        AS throughput_line
FROM ({RUN_THROUGHPUT}) JOIN caption_runs USING (run_id)
"""

RUN_PROGRESS_TICKS = f"""
WITH {TASKS_CTE},
lengths AS (
    SELECT run_id, epoch_us(started_at) AS began,
        max(epoch_us(greatest(submitted_at, finished_at, started_at))) AS ended
    FROM caption_runs JOIN tasks USING (run_id) GROUP BY ALL),
ticks AS (SELECT run_id, began, unnest(generate_series(1, (ended - began) // 30000000 + 1)) AS k FROM lengths),
seen AS (
    SELECT run_id, k, began + k * 30000000 AS tick, epoch_us(submitted_at) < tick AS is_submitted,
        CASE WHEN epoch_us(finished_at) < tick THEN outcome END AS outcome
    FROM ticks JOIN tasks USING (run_id))
SELECT run_id, {micros_to_utc("tick")} AS t, count(*) FILTER (is_submitted) AS submitted,
    {tally("success", "url_unavailable", "other_error")},
    submitted - count(outcome) AS active, success / (30 * k) AS rate
FROM seen GROUP BY run_id, k, tick
"""

RUN_PROGRESS_LINES = f"""
SELECT run_id, t,
    printf('Submitted: %d, Success: %d (URL Unavail: %d, Other Err: %d), ', submitted, success, url_unavailable,
        other_error)
    || printf('Active: %d, Rate: %.2f img/s, Elapsed: %.2f hrs', active, rate, {seconds("started_at", "t")} / 3600)
        AS line
FROM ({RUN_PROGRESS_TICKS}) JOIN caption_runs USING (run_id)
"""

PROGRESS_GAUGES = f"""
WITH {TASKS_CTE}
SELECT run_id, count(finished_at) AS progression_number, count(finished_at) / count(*) AS progression_ratio
FROM tasks GROUP BY run_id
"""

CUT_AT_DEADLINE = f"""
WITH deadlines AS (SELECT run_id, epoch_us(started_at) + round(budget_hours * 3.6e9) AS deadline FROM caption_runs),
cut AS (
    SELECT DISTINCT task_id, run_id, url,
        CASE WHEN epoch_us(finished_at) < deadline THEN {as_utc("finished_at")} END AS finished_at,
        CASE WHEN epoch_us(finished_at) < deadline THEN result END AS result
    FROM task_log JOIN deadlines USING (run_id) WHERE epoch_us(submitted_at) < deadline)
SELECT task_id, run_id, finished_at, result, {OUTCOME} AS outcome FROM cut
"""

EXPORT_RESULTS_CSV = f"WITH {RECORDS_CTES} SELECT image_id, caption FROM records"

MERGE_RUN_RESULTS = f"""
WITH {TASKS_CTE}
SELECT url, task_id, run_id, {as_utc("finished_at")} AS finished_at, result, outcome
FROM tasks t WHERE outcome <> 'pending' AND {strip("url")} <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY outcome = 'success' DESC, t.finished_at DESC, task_id DESC) = 1
"""

PUBLISH_CAPTIONED_COLLECTION = f"""
WITH best AS ({MERGE_RUN_RESULTS}),
listed AS (SELECT *, coalesce({strip("url")}, '') AS stripped FROM url_metadata)
SELECT shard, row_no, listed.url, title,
    CASE WHEN stripped = '' THEN 'no_url' WHEN stripped NOT IN (SELECT url FROM task_log) THEN 'untried'
        ELSE coalesce(outcome, 'pending') END AS status,
    if(outcome = 'success', result, NULL) AS caption, run_id, finished_at
FROM listed LEFT JOIN best ON best.url = stripped
"""
