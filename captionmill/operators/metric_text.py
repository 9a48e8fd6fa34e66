"""Parse Prometheus-style metric text, with lines like ``name{label="value"} 1.5 1747051200000``, into typed samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    timestamp_millis,
    transform,
    when,
)

from captionmill.functions.clock import HOUR, period_start
from captionmill.operators.sizing import use_all_cores

_METRIC_PATTERN = "[A-Za-z_:][A-Za-z0-9_:]*+"
_LABEL_PATTERN = r'[A-Za-z_][A-Za-z0-9_]*+="(?:[^"\\]++|\\[\\"n])*+"'
_LABELS_PATTERN = rf"\{{(?:{_LABEL_PATTERN}(?: *, *{_LABEL_PATTERN})*+,?)?\}}"
_NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]Inf"
_SAMPLE_PATTERN = rf"\A({_METRIC_PATTERN})({_LABELS_PATTERN})?[ \t]++({_NUMBER_PATTERN})(?:[ \t]++(\d{{1,13}}))?\z"


def _unescape(text: Column) -> Column:
    """Unescape quotes, newlines and backslashes, splitting on escaped backslashes first to avoid double unescaping."""

    def unescape_segment(segment: Column) -> Column:
        return replace(replace(segment, lit(r"\n"), lit("\n")), lit(r"\""), lit('"'))

    unescaped = array_join(transform(split(text, r"\\\\"), unescape_segment), "\\")
    return when(text.contains("\\"), unescaped).otherwise(text)


def _parse_label_pair(pair: Column) -> Column:
    name = substring_index(pair, "=", 1)
    raw_value = substr(pair, length(name) + 3, length(pair) - length(name) - 3)
    return struct(name.alias("name"), raw_value.alias("value"))


def parse_scrapes(scrapes: DataFrame) -> DataFrame:
    """Return one row per non-blank, non-comment line, with ``scrape_id, line_no, instance, scraped_at``.

    Valid samples have ``metric, labels, ts, value``. ``labels`` is a sorted array of ``name=value`` with empty values
    dropped, so equal label sets compare equal; ``ts`` defaults to the scrape time if the line has no timestamp.
    Lines flagged ``malformed`` keep their text in ``line`` instead.
    """
    responses = scrapes.filter(col("body").isNotNull()).select(
        "scrape_id", "instance", "scraped_at", "body"
    )
    responses = responses.dropDuplicates(["scrape_id"])
    lines = (
        use_all_cores(responses)
        .select("*", posexplode(split("body", "\n")).alias("index", "line"))
        .drop("body")
    )
    line = col("line")
    fields = col("fields")
    pairs = col("pairs")
    lines = lines.withColumn("line", btrim(line, lit(" \t\r"))).filter(
        (line != "") & ~line.startswith("#")
    )

    # Extract all four fields in one regex match. Newline is a safe delimiter because a line cannot contain one.
    lines = lines.withColumn(
        "fields", split(regexp_replace(line, _SAMPLE_PATTERN, "$1\n$2\n$3\n$4"), "\n")
    )
    label_matches = regexp_extract_all(get(fields, 1), lit(_LABEL_PATTERN), 0)
    lines = lines.withColumn(
        "pairs", sort_array(transform(label_matches, _parse_label_pair))
    )
    has_duplicate_labels = size(array_distinct(pairs["name"])) < size(pairs)
    lines = lines.withColumn("malformed", (size(fields) == 1) | has_duplicate_labels)

    labels = transform(
        F.filter(pairs, lambda pair: pair["value"] != ""),
        lambda pair: concat(pair["name"], lit("="), _unescape(pair["value"])),
    )
    sample_cols = {
        "metric": get(fields, 0),
        "labels": labels,
        "ts": coalesce(
            timestamp_millis(nullif(get(fields, 3), lit("")).cast("bigint")),
            "scraped_at",
        ),
        "value": get(fields, 2).cast("double"),
    }
    return lines.select(
        "scrape_id",
        (col("index") + 1).alias("line_no"),
        "instance",
        "scraped_at",
        *[
            when(~col("malformed"), value).alias(name)
            for name, value in sample_cols.items()
        ],
        when(col("malformed"), line).alias("line"),
        "malformed",
    )


def label_value(labels: Column, name: str) -> Column:
    """Return the value of the label ``name`` in a ``labels`` array, or an empty string if it is absent."""
    pair = get(F.filter(labels, lambda pair: pair.startswith(f"{name}=")), 0)
    return coalesce(substr(pair, lit(len(name) + 2)), lit(""))


def compute_scrape_health(scrapes: DataFrame) -> DataFrame:
    """Count total and ``failed`` scrapes, and valid and malformed lines, per instance and hour.

    Missing samples can make a dashboard panel look healthy; ``up_share`` and ``malformed_lines`` expose such gaps.
    """
    group_keys = ["instance", period_start("scraped_at", HOUR).alias("hour_start")]
    scrape_counts = (
        scrapes.select("scrape_id", *group_keys, col("body").isNull().alias("failed"))
        .distinct()
        .groupBy("instance", "hour_start")
        .agg(count("*").alias("scrapes"), count_if("failed").alias("failed"))
    )
    line_aggs = {"samples": count("metric"), "malformed_lines": count_if("malformed")}
    line_counts = (
        parse_scrapes(scrapes)
        .groupBy(*group_keys)
        .agg(*[agg.alias(name) for name, agg in line_aggs.items()])
    )
    health = scrape_counts.join(line_counts, ["instance", "hour_start"], "left").fillna(
        0, list(line_aggs)
    )
    return health.withColumn("up_share", 1 - col("failed") / col("scrapes"))
