"""DuckDB SQL equivalents of the queries in ``pool``."""

from captionmill.queries.shared_sql import (
    HOST,
    NON_BLANK_CTE,
    URLS_CTES,
    image_id,
    strip,
)

DISTINCT_STRIPPED_URLS = f"""
WITH {NON_BLANK_CTE}
SELECT url, arg_min(shard, place) AS shard, arg_min(row_no, place) AS row_no,
    count(*) AS occurrences, count(DISTINCT raw) AS spellings
FROM non_blank GROUP BY url
"""

FIRST_N_URLS = f"""
WITH {NON_BLANK_CTE},
firsts AS (SELECT * FROM non_blank QUALIFY place = min(place) OVER (PARTITION BY raw))
SELECT row_number() OVER (ORDER BY place) - 1 AS pos, raw AS url, shard, row_no
FROM firsts QUALIFY pos < ceil(count(*) OVER () / 2)
"""

POOL_FUNNEL = f"""
WITH {NON_BLANK_CTE}
SELECT (SELECT count(*) FROM url_metadata) AS loaded, count(*) AS non_blank, count(DISTINCT raw) AS n_unique,
    least(n_unique, 15000000) AS selected, n_unique < 15000000 AS is_short
FROM non_blank
"""

SHARD_YIELD = f"""
WITH {NON_BLANK_CTE},
shards AS (SELECT m.filename AS shard FROM shard_manifest m UNION SELECT shard FROM url_metadata),
firsts AS (SELECT min(shard) AS shard FROM non_blank GROUP BY raw)
SELECT shard,
    (SELECT count(*) FROM url_metadata u WHERE u.shard = s.shard) AS loaded,
    (SELECT count(*) FROM non_blank u WHERE u.shard = s.shard) AS non_blank,
    (SELECT count(DISTINCT raw) FROM non_blank u WHERE u.shard = s.shard) AS n_unique,
    (SELECT count(*) FROM firsts f WHERE f.shard = s.shard) AS n_new,
    (SELECT count(*) FROM firsts f WHERE f.shard <= s.shard) AS pool_size
FROM shards s
"""

VALIDATE_URL_TASKS = f"""
WITH stripped AS (SELECT shard, row_no, nullif({strip("url")}, '') AS url FROM url_metadata),
stems AS (SELECT *, nullif({image_id("url")}, '') AS stem FROM stripped)
SELECT shard, row_no, coalesce(stem, url) AS image_id,
    CASE WHEN url IS NULL THEN 'empty_url' WHEN stem IS NULL THEN 'no_id' END AS error_kind,
    stem || '.jpg' AS cache_key
FROM stems
"""

IMAGE_ID_COLLISIONS = f"""
WITH {URLS_CTES}
SELECT id AS image_id, count(*) AS n_urls, count(DISTINCT {HOST}) AS n_hosts, arg_min(url, place) AS first_url
FROM urls WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

RESOLVE_REDIRECTS = f"""
WITH RECURSIVE {URLS_CTES},
edges AS (SELECT url, redirect_to FROM web_responses WHERE attempt = 1 AND redirect_to IS NOT NULL),
walks AS (
    SELECT url, redirect_to AS reached, 1 AS hops FROM edges SEMI JOIN urls USING (url)
    UNION ALL
    SELECT w.url, e.redirect_to, hops + 1 FROM walks w JOIN edges e ON e.url = w.reached WHERE hops < 30),
arrivals AS (
    SELECT url, reached AS final_url, hops, count(*) OVER (PARTITION BY reached) AS sharing
    FROM walks WHERE reached NOT IN (SELECT url FROM edges))
SELECT url, if(a.hops IS NULL, 'too_many_redirects', 'resolved') AS status, final_url, a.hops, sharing
FROM walks w LEFT JOIN arrivals a USING (url) WHERE w.hops = 1
"""
