"""SQL expressions and common table expressions (CTEs) shared by the DuckDB query modules."""

_WHITESPACE_PATTERN = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def micros_to_utc(micros: str) -> str:
    """Return SQL that converts epoch microseconds to a timezone-naive UTC timestamp."""
    return f"make_timestamp(CAST({micros} AS BIGINT))"


def as_utc(ts: str) -> str:
    return micros_to_utc(f"epoch_us({ts})")


def truncate_timestamp(ts: str, interval_seconds: int) -> str:
    return micros_to_utc(
        f"epoch_us({ts}) // {interval_seconds}000000 * {interval_seconds}000000"
    )


def image_id(url: str) -> str:
    stem = rf"regexp_extract({url}, '/([^/]+)\.([jJ][pP][eE]?[gG]|[pP][nN][gG]|[gG][iI][fF])$', 1)"
    return f"coalesce(nullif({stem}, ''), split_part(string_split({url}, '/')[-1], '.', 1))"


def tally(*outcomes: str) -> str:
    return ", ".join(
        f"count(*) FILTER (outcome = '{outcome}') AS {outcome}" for outcome in outcomes
    )


HOST = """translate(regexp_extract(url, '://([^/:?#]*)', 1),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

NON_BLANK_CTE = f"""non_blank AS (
    SELECT shard, row_no, url AS raw, {strip("url")} AS url, row_number() OVER (ORDER BY shard, row_no) AS place
    FROM url_metadata WHERE {strip("url")} <> '')"""

URLS_CTES = f"""{NON_BLANK_CTE},
urls AS (
    SELECT url, min(place) AS place, min(shard) AS shard, nullif({image_id("url")}, '') AS id, id || '.jpg' AS cache_key
    FROM non_blank GROUP BY url)"""

SUCCESSES_CTE = """successes AS (
    SELECT url, attempt, coalesce(content, ''::BLOB) AS body
    FROM web_responses WHERE http_status < 400 AND elapsed_ms <= 60000)"""

OUTCOME = f"""CASE WHEN finished_at IS NULL THEN 'pending'
    WHEN result IS NULL OR {strip("url")} = '' THEN 'other_error'
    WHEN result = 'URL Unavailable' THEN 'url_unavailable'
    WHEN contains(result, 'ERROR') THEN 'other_error'
    ELSE 'success' END"""

TASKS_CTE = f"""tasks AS (
    SELECT DISTINCT *, {OUTCOME} AS outcome, {seconds("submitted_at", "finished_at")} AS seconds FROM task_log)"""
