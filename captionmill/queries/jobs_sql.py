"""DuckDB reference SQL for the queries in ``jobs``."""

from captionmill.queries.shared_sql import as_utc, seconds

JOB_STATE_CTES = f"""happenings AS (SELECT DISTINCT * REPLACE ({as_utc("ts")} AS ts) FROM job_events),
polls AS (SELECT event_id, job_id, ts FROM happenings WHERE kind = 'polled'),
creations AS (
    SELECT job_id, ts AS created_at, filenames FROM happenings WHERE kind = 'created' AND len(filenames) > 0
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ts, event_id) = 1),
results AS (
    SELECT job_id, task_idx, ts AS done_at, kind,
        if(kind = 'failed', 'ERROR: Task failed - ', '') || coalesce(detail, '') AS result
    FROM happenings WHERE kind IN ('finished', 'failed')
    QUALIFY row_number() OVER (PARTITION BY job_id, task_idx ORDER BY ts, event_id) = 1),
named AS (
    SELECT job_id, created_at, CAST(unnest(range(len(filenames))) AS INTEGER) AS task_idx, unnest(filenames) AS filename
    FROM creations),
tasks AS (SELECT * FROM named LEFT JOIN results USING (job_id, task_idx)),
jobs AS (
    SELECT job_id, created_at, count(*) AS total, count(done_at) AS completed,
        count(*) FILTER (kind = 'failed') AS failed, greatest(created_at, max(done_at)) AS last_progress_at
    FROM tasks GROUP BY job_id, created_at)"""

IS_INACTIVE = (
    "last_progress_at < (SELECT max(ts) FROM happenings) - INTERVAL 10 MINUTES"
)

_STATUS = "CASE WHEN completed = total THEN 'complete' WHEN completed < total THEN 'processing' END AS status"
_PROGRESS = "CAST(floor(completed / total * 100) AS INTEGER) AS progress"

JOB_TASK_RESULTS = f"""
WITH {JOB_STATE_CTES}
SELECT job_id, task_idx, filename, result,
    CASE WHEN coalesce(result, '') = '' THEN 'processing'
        WHEN starts_with(result, 'ERROR:') THEN 'error'
        ELSE 'caption' END AS state
FROM tasks
"""

JOB_PROGRESS = f"""
WITH {JOB_STATE_CTES}
SELECT job_id, total, completed, failed, {_STATUS}, {_PROGRESS},
    CASE WHEN completed = total THEN {seconds("created_at", "last_progress_at")} END AS seconds
FROM jobs
"""

JOB_RESULTS_PAGES = f"""
WITH {JOB_STATE_CTES}
SELECT job_id, {_STATUS}, {_PROGRESS}, filenames,
    (SELECT list(result ORDER BY task_idx) FROM tasks t WHERE t.job_id = jobs.job_id) AS results
FROM jobs JOIN creations USING (job_id)
"""

ANSWER_JOB_POLLS = f"""
WITH {JOB_STATE_CTES},
counted AS (
    SELECT event_id, p.job_id, count(task_idx) AS total,
        CASE WHEN total > 0 THEN count(*) FILTER (done_at <= ts) END AS completed
    FROM polls p LEFT JOIN tasks t ON t.job_id = p.job_id AND created_at <= ts GROUP BY event_id, p.job_id)
SELECT event_id, job_id, total > 0 AS found, completed, {_STATUS}, {_PROGRESS} FROM counted
"""

LOOKUP_POLLED_JOBS = f"""
WITH {JOB_STATE_CTES}
SELECT job_id, count(*) AS polls, total IS NOT NULL AS found, {_STATUS}
FROM polls LEFT JOIN jobs USING (job_id) GROUP BY job_id, total, completed
"""

JOB_AUDIT_LOG = f"""
WITH {JOB_STATE_CTES}
SELECT job_id, done_at AS ts, 'ERROR' AS level, 'task_failed' AS event, task_idx, filename
FROM tasks WHERE kind = 'failed'
UNION ALL SELECT job_id, created_at, 'INFO', 'tasks_submitted', NULL, NULL FROM jobs
UNION ALL SELECT job_id, last_progress_at, 'INFO', 'job_complete', NULL, NULL FROM jobs WHERE completed = total
UNION ALL SELECT job_id, ts, 'INFO', 'results_requested', NULL, NULL FROM polls
UNION ALL SELECT job_id, ts, 'ERROR', 'job_not_found', NULL, NULL
FROM polls p WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = p.job_id AND created_at <= ts)
"""

STALLED_JOB_TASKS = f"""
WITH {JOB_STATE_CTES}
SELECT job_id, task_idx, filename,
    CASE WHEN EXISTS (
        SELECT 1 FROM happenings h WHERE h.kind = 'cancelled' AND h.job_id = t.job_id AND h.task_idx = t.task_idx
    ) THEN 'cancelled' ELSE 'lost' END AS reason,
    last_progress_at
FROM tasks t JOIN jobs USING (job_id) WHERE done_at IS NULL AND {IS_INACTIVE}
"""
