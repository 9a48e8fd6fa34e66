"""DuckDB SQL equivalents of the queries in ``uploads``.

``safe_filenames`` has no equivalent because DuckDB does not support Unicode decomposition.
"""

from captionmill.queries.shared_sql import truncate_timestamp

SCREEN_UPLOAD_FILES = r"""
SELECT request_id, part_no,
    CASE WHEN coalesce(f.filename, '') = '' THEN 'unnamed'
        WHEN NOT regexp_matches(f.filename, '\.([pP][nN][gG]|[jJ][pP][eE]?[gG])$') THEN 'type_not_allowed'
        WHEN size <= 0 THEN 'empty_file'
        ELSE 'accepted' END AS verdict
FROM upload_files f
"""

ADMIT_UPLOAD_REQUESTS = f"""
WITH files AS (SELECT * FROM ({SCREEN_UPLOAD_FILES}) JOIN upload_files USING (request_id, part_no))
SELECT request_id, count(part_no) AS n_files, CAST(coalesce(content_length, sum(size), 0) AS BIGINT) AS request_bytes,
    CASE WHEN request_bytes > 104857600 THEN 'too_large'
        WHEN n_files = 0 THEN 'no_file_part'
        WHEN arg_min(verdict, part_no) = 'unnamed' THEN 'no_selection'
        WHEN NOT bool_or(verdict = 'accepted') THEN 'no_valid_files' END AS reject_reason,
    if(reject_reason IS NULL, count(*) FILTER (verdict = 'accepted'), 0) AS total_tasks
FROM upload_requests LEFT JOIN files USING (request_id) GROUP BY request_id, content_length
"""

UPLOAD_TRAFFIC_BY_HOUR = f"""
SELECT {truncate_timestamp("received_at", 3600)} AS hour_start, coalesce(reject_reason, 'admitted') AS verdict,
    count(*) AS requests, CAST(sum(n_files) AS BIGINT) AS n_files,
    CAST(sum(request_bytes) AS BIGINT) AS request_bytes, CAST(sum(total_tasks) AS BIGINT) AS total_tasks
FROM ({ADMIT_UPLOAD_REQUESTS}) JOIN upload_requests USING (request_id) GROUP BY hour_start, verdict
"""
