"""DuckDB SQL equivalents of the queries in ``metrics``. Intermediate timestamps are epoch microseconds."""

from captionmill.queries.shared_sql import (
    TASKS_CTE,
    as_utc,
    truncate_timestamp,
    tally,
    micros_to_utc,
)

_LABEL_PATTERN = r'[A-Za-z_][A-Za-z0-9_]*="(?:[^"\\]|\\[\\"n])*"'
_LINE_PATTERN = (
    rf"^([A-Za-z_:][A-Za-z0-9_:]*)(\{{(?:{_LABEL_PATTERN}(?: *, *{_LABEL_PATTERN})*,?)?\}})?"
    r"[ \t]+([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|\+Inf|-Inf)(?:[ \t]+([0-9]{1,13}))?$"
)

PARSE_METRIC_SCRAPES = rf"""
WITH pages AS (
    SELECT DISTINCT scrape_id, instance, scraped_at, string_split(body, chr(10)) AS page FROM metric_scrapes),
lines AS (SELECT * EXCLUDE (page), generate_subscripts(page, 1) AS line_no, unnest(page) AS line FROM pages),
matched AS (
    SELECT *, regexp_extract(trim(line, ' ' || chr(9) || chr(13)), '{_LINE_PATTERN}', ['name', 'braces', 'number', 'ms']) AS m
    FROM lines),
labelled AS (
    SELECT *, list_sort([
        regexp_extract(pair, '(?s)^([^=]*)="(.*)"$', ['name', 'escaped'])
        FOR pair IN regexp_extract_all(coalesce(m.braces, ''), '{_LABEL_PATTERN}')]) AS pairs
    FROM matched WHERE m.name <> '')
SELECT scrape_id, CAST(line_no AS INTEGER) AS line_no, instance, m.name AS metric,
    [pair.name || '=' || array_to_string(
        [if(token = '\n', chr(10), right(token, 1)) FOR token IN regexp_extract_all(pair.escaped, '(?s)\\?.')], '')
        FOR pair IN pairs IF pair.escaped <> ''] AS labels,
    {micros_to_utc("coalesce(TRY_CAST(m.ms AS BIGINT) * 1000, epoch_us(scraped_at))")} AS ts,
    TRY_CAST(m.number AS DOUBLE) AS value
FROM labelled WHERE len(list_distinct([pair.name FOR pair IN pairs])) = len(pairs)
"""

SCRAPE_HEALTH = rf"""
WITH samples AS (SELECT scrape_id, count(*) AS parsed FROM ({PARSE_METRIC_SCRAPES}) GROUP BY scrape_id),
pages AS (
    SELECT *, len([line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '^[ \t\r]*[^ \t\r#]')]) AS seen
    FROM (SELECT DISTINCT * FROM metric_scrapes))
SELECT instance, {truncate_timestamp("scraped_at", 3600)} AS hour_start, count(*) AS scrapes, count(*) - count(body) AS failed,
    CAST(coalesce(sum(parsed), 0) AS BIGINT) AS samples,
    CAST(coalesce(sum(seen - coalesce(parsed, 0)), 0) AS BIGINT) AS malformed_lines, count(body) / count(*) AS up_share
FROM pages LEFT JOIN samples USING (scrape_id) GROUP BY instance, hour_start
"""

_READINGS_CTE = """readings AS (
    SELECT DISTINCT metric, instance, mode, struct_pack(scrape_job, cpu) AS labels, epoch_us(ts) AS ts, value
    FROM metric_samples WHERE isfinite(value))"""

_SCRAPED_READINGS_CTE = f"""readings AS (
    SELECT metric, instance, if(list_contains(labels, 'mode=idle'), 'idle', '') AS mode, labels, epoch_us(ts) AS ts,
        max(value) AS value
    FROM ({PARSE_METRIC_SCRAPES}) WHERE isfinite(value) GROUP BY ALL)"""

_ALIGNED_PANELS_CTES = """reach AS (
    SELECT * FROM (SELECT *, unnest(range(ts // 15000000 * 15000000, ts + 300000000, 15000000)) AS step FROM readings)
    WHERE step >= ts),
aligned AS (
    SELECT metric, instance, mode, labels, step, max(ts) AS ts, arg_max(value, ts) AS value FROM reach GROUP BY ALL),
last_minute AS (
    SELECT *, lag(value) OVER (PARTITION BY instance, mode, labels, step ORDER BY ts) AS previous
    FROM reach WHERE metric = 'node_cpu_seconds_total' AND ts > step - 60000000),
ranges AS (
    SELECT instance, mode, labels, step, CAST(count(*) AS INTEGER) AS n, arg_min(value, ts) AS opening,
        arg_max(value, ts) - opening + coalesce(sum(previous) FILTER (value < previous), 0) AS increase,
        (max(ts) - min(ts)) / 1e6 AS span, span / (n - 1) AS gap,
        (min(ts) - step + 60000000) / 1e6 AS head, (step - max(ts)) / 1e6 AS tail
    FROM last_minute GROUP BY instance, mode, labels, step HAVING count(*) >= 2),
rates AS (
    SELECT *, increase * (span
        + least(if(head >= 1.1e0 * gap, gap / 2, head),
            if(increase > 0 AND opening >= 0, span * opening / increase, NULL))
        + if(tail >= 1.1e0 * gap, gap / 2, tail)) / span / 60 AS rate
    FROM ranges),
memory_means AS (
    SELECT instance, step, avg(value) FILTER (metric = 'node_memory_MemAvailable_bytes') AS available,
        avg(value) FILTER (metric = 'node_memory_MemTotal_bytes') AS total
    FROM aligned GROUP BY ALL),
panels AS (
    SELECT *, make_timestamp(step) AS t,
        CASE WHEN round(pct, 6) >= 80 THEN 'red' WHEN pct IS NOT NULL THEN 'green' END AS band
    FROM (
        SELECT 'cpu' AS panel, instance, step, CAST(count(*) AS INTEGER) AS n_series, 100 - 100 * avg(rate) AS pct
        FROM rates WHERE mode = 'idle' GROUP BY instance, step
        UNION ALL
        SELECT 'ram', instance, step, NULL, 100 * (1 - available / nullif(total, 0))
        FROM memory_means WHERE available IS NOT NULL AND total IS NOT NULL))"""

PANELS_CTES = f"{_READINGS_CTE}, {_ALIGNED_PANELS_CTES}"

SCRAPED_PANELS_CTES = f"{_SCRAPED_READINGS_CTE}, {_ALIGNED_PANELS_CTES}"

USAGE_DASHBOARD = (
    f"WITH {SCRAPED_PANELS_CTES} SELECT panel, instance, t, pct, band FROM panels"
)

SELECT_SERIES = f"""
SELECT DISTINCT instance, scrape_job, cpu, {as_utc("ts")} AS ts, value FROM metric_samples s
WHERE metric = 'node_cpu_seconds_total' AND mode = 'idle'
    AND epoch_us(s.ts) >= (SELECT epoch_us(max(ts)) - 3600000000 FROM metric_samples)
"""

ALIGN_SAMPLES = f"""
WITH {PANELS_CTES}
SELECT metric, instance, labels.scrape_job, labels.cpu, mode, {micros_to_utc("step")} AS t, {micros_to_utc("ts")} AS sample_ts, value
FROM aligned
"""

SERIES_RATIO = f"""
WITH {PANELS_CTES}
SELECT instance, labels.scrape_job, labels.cpu, mode, {micros_to_utc("step")} AS t, a.value / nullif(b.value, 0) AS ratio
FROM aligned a JOIN aligned b USING (instance, labels, mode, step)
WHERE a.metric = 'node_memory_MemAvailable_bytes' AND b.metric = 'node_memory_MemTotal_bytes'
"""

COUNTER_RATE = f"""
WITH {PANELS_CTES}
SELECT instance, labels.scrape_job, labels.cpu, mode, {micros_to_utc("step")} AS t, n, increase, rate FROM rates
"""

CPU_USAGE = f"WITH {PANELS_CTES} SELECT instance, t, n_series, pct, band FROM panels WHERE panel = 'cpu'"

MEMORY_USAGE = (
    f"WITH {PANELS_CTES} SELECT instance, t, pct, band FROM panels WHERE panel = 'ram'"
)

OVERLOAD_EPISODES = f"""
WITH {PANELS_CTES},
red AS (
    SELECT *, lag(step) OVER (PARTITION BY panel, instance ORDER BY step) IS DISTINCT FROM step - 15000000 AS opens
    FROM panels WHERE band = 'red'),
placed AS (SELECT *, max(t) FILTER (opens) OVER (PARTITION BY panel, instance ORDER BY step) AS first_t FROM red)
SELECT panel, instance, first_t, max(t) AS last_t, count(*) AS n_steps, max(pct) AS peak_pct FROM placed GROUP BY ALL
"""

HOURLY_USAGE_ROLLUP = f"""
WITH {PANELS_CTES},
scoped AS (
    SELECT panel, t, 'machine' AS scope, instance, pct, band FROM panels
    UNION ALL SELECT panel, t, 'fleet', '', pct, band FROM panels)
SELECT panel, {truncate_timestamp("t", 3600)} AS hour_start, scope, instance, count(*) AS n_steps,
    count(*) FILTER (band = 'red') AS red_steps, avg(pct) AS mean_pct, max(pct) AS max_pct
FROM scoped WHERE pct IS NOT NULL GROUP BY ALL
"""

MACHINE_OUTAGES = f"""
WITH {_READINGS_CTE},
gaps AS (
    SELECT instance, lag(ts) OVER (PARTITION BY instance ORDER BY ts) AS gone, ts AS back
    FROM (SELECT DISTINCT instance, ts FROM readings) QUALIFY back - gone >= 15000000),
drops AS (
    SELECT instance, lag(ts) OVER along AS gone, ts AS back FROM readings WHERE metric = 'node_cpu_seconds_total'
    WINDOW along AS (PARTITION BY instance, mode, labels ORDER BY ts) QUALIFY value < lag(value) OVER along)
SELECT instance, {micros_to_utc("gone")} AS last_seen, {micros_to_utc("back")} AS back_at, (back - gone) / 1e6 AS seconds,
    EXISTS (SELECT 1 FROM drops d WHERE d.instance = g.instance AND d.gone = g.gone AND d.back = g.back) AS rebooted
FROM gaps g
"""

RUN_UTILISATION = f"""
WITH {PANELS_CTES}, {TASKS_CTE},
runs AS (
    SELECT run_id, {tally("success")}, count(DISTINCT instance) AS machines, epoch_us(started_at) AS began,
        epoch_us(coalesce(ended_at, max(finished_at))) AS ended
    FROM caption_runs LEFT JOIN tasks USING (run_id) GROUP BY run_id, started_at, ended_at),
seen AS (
    SELECT run_id, instance, panel, pct
    FROM runs JOIN (SELECT DISTINCT run_id, instance FROM tasks) USING (run_id) JOIN panels USING (instance)
    WHERE step BETWEEN began AND ended AND pct IS NOT NULL)
SELECT run_id, success, machines, count(DISTINCT instance) AS monitored,
    avg(pct) FILTER (panel = 'cpu') AS mean_cpu_pct, max(pct) FILTER (panel = 'ram') AS peak_ram_pct
FROM runs LEFT JOIN seen USING (run_id) GROUP BY ALL
"""

FIT_MACHINE_CAPACITY = f"""
WITH {PANELS_CTES}, {TASKS_CTE},
points AS (
    SELECT p.instance, step, pct, count(task_id) AS done
    FROM panels p LEFT JOIN (SELECT * FROM tasks WHERE outcome = 'success') s
        ON s.instance = p.instance AND epoch_us(finished_at) > step - 60000000 AND epoch_us(finished_at) <= step
    WHERE panel = 'cpu' AND step % 60000000 = 0 GROUP BY ALL)
SELECT instance, count(*) AS n_points, regr_slope(pct, done) AS slope, regr_intercept(pct, done) AS intercept,
    CASE WHEN round(slope, 6) > 0 THEN 60 * (100 - intercept) / slope END AS max_per_hour
FROM points GROUP BY instance HAVING count(DISTINCT done) > 1
"""
