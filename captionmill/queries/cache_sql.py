"""DuckDB reference SQL for the queries in ``cache``."""

from captionmill.queries.shared_sql import SUCCESSES_CTE, URLS_CTES, seconds

_LATEST_CACHE_CTE = """newest AS (
    SELECT cache_key, instance, coalesce(content, ''::BLOB) AS cached FROM image_cache
    QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY stored_at DESC, instance) = 1)"""

FETCH_IMAGES = f"""
WITH {URLS_CTES},
answers AS (
    SELECT url, http_status, if(http_status < 400, coalesce(content, ''::BLOB), NULL) AS body
    FROM web_responses WHERE attempt = 1 AND elapsed_ms <= 60000)
SELECT url, http_status,
    CASE WHEN http_status IS NULL THEN 'unavailable' WHEN http_status >= 400 THEN 'http' END AS error_kind,
    CASE WHEN error_kind IS NOT NULL THEN 'URL Unavailable' END AS label,
    if(error_kind = 'http', 'ERROR_DOWNLOAD_HTTP_' || http_status, label) AS http_label,
    octet_length(body) AS n_bytes, sha256(body) AS sha256
FROM urls LEFT JOIN answers USING (url)
"""

LOOKUP_IMAGE_CACHE = f"""
WITH {URLS_CTES}, {_LATEST_CACHE_CTE}
SELECT url, cache_key, cached IS NOT NULL AS cache_hit, instance,
    octet_length(cached) AS n_bytes, sha256(cached) AS sha256
FROM urls LEFT JOIN newest USING (cache_key) WHERE cache_key IS NOT NULL
"""

UPDATE_IMAGE_CACHE = f"""
WITH {URLS_CTES}, {_LATEST_CACHE_CTE}, {SUCCESSES_CTE},
added AS (
    SELECT cache_key, url, body FROM urls JOIN successes USING (url) ANTI JOIN newest USING (cache_key)
    WHERE attempt = 1 AND cache_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY place) = 1)
SELECT cache_key, 'added' AS origin, url AS source_url, octet_length(body) AS n_bytes, sha256(body) AS sha256 FROM added
UNION ALL
SELECT cache_key, 'kept', NULL, octet_length(cached), sha256(cached) FROM newest
"""

REKEY_CACHE_BY_URL = f"""
WITH {URLS_CTES}, {_LATEST_CACHE_CTE}
SELECT cache_key, count(url) AS n_urls,
    CASE n_urls WHEN 0 THEN 'orphan' WHEN 1 THEN 'moved' ELSE 'ambiguous' END AS verdict,
    CASE WHEN n_urls = 1 THEN sha256(min(url)) END AS url_key,
    CASE WHEN n_urls = 1 THEN sha256(min(cached)) END AS sha256
FROM newest LEFT JOIN urls USING (cache_key) GROUP BY cache_key
"""

AUDIT_CACHE_HITS = f"""
WITH {URLS_CTES}, {_LATEST_CACHE_CTE}, {SUCCESSES_CTE}
SELECT u.url, cache_key,
    CASE WHEN body IS NULL THEN 'unreachable'
        WHEN body = cached THEN 'same'
        WHEN starts_with(hex(body), hex(cached)) THEN 'truncated'
        ELSE 'different' END AS verdict
FROM urls u JOIN newest USING (cache_key) LEFT JOIN successes s ON s.url = u.url AND attempt = 1
"""

WORKER_CACHE_USAGE = f"""
WITH {_LATEST_CACHE_CTE},
copies AS (
    SELECT instance, stored_at, coalesce(octet_length(content), 0) AS size, cached IS NULL AS redundant
    FROM image_cache LEFT JOIN newest USING (cache_key, instance))
SELECT instance, count(*) AS files, CAST(sum(size) AS BIGINT) AS n_bytes,
    count(*) FILTER (redundant) AS redundant_files, CAST(sum(if(redundant, size, 0)) AS BIGINT) AS redundant_bytes,
    n_bytes / nullif({seconds("min(stored_at)", "max(stored_at)")} / 3600, 0) AS bytes_per_hour
FROM copies GROUP BY instance
"""
