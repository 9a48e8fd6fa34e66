"""Format failure labels, and parse and classify stored results.

A result is a single string holding either a caption or a failure label, so outcomes are derived from that string. A
caption that happens to contain ``ERROR`` therefore counts as an error; use ``error_kind`` to distinguish the two.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    struct,
    substr,
    when,
)

from captionmill.functions.text import is_blank

URL_UNAVAILABLE = "URL Unavailable"

# Failure label templates for bulk runs and upload jobs, keyed by error kind. "%s" is replaced by the error detail.
BULK_LABELS = {
    "empty_url": "ERROR_EMPTY_URL",
    "no_id": "ERROR_ID_EXTRACTION_FAILED",
    "unavailable": URL_UNAVAILABLE,
    "http": "ERROR_DOWNLOAD_HTTP_%s",
    "caption": "ERROR_CAPTION_FAILED_%s",
    "wrapper": "ERROR_PROCESS_WRAPPER_%s",
}
UPLOAD_LABELS = {
    "caption": "ERROR: Caption generation failed (%s)",
    "empty_data": "ERROR: Empty image data received",
    "wrapper": "ERROR: Processing wrapper failed (%s)",
    "task": "ERROR: Task failed - %s",
}

FINISHED_OUTCOMES = ("success", "url_unavailable", "other_error")
OUTCOMES = (*FINISHED_OUTCOMES, "pending")

# Audit events logged above INFO level.
ERROR_EVENTS = ("too_large", "no_valid_files", "task_failed", "job_not_found")
WARNING_EVENTS = ("no_file_part", "no_selection", "type_not_allowed", "empty_file")

CRITICAL_THRESHOLD_PCT = 80.0


def get_bulk_labels(http_labels: bool = False) -> dict[str, str]:
    """The labels of a bulk run. HTTP errors read ``URL Unavailable`` unless ``http_labels`` asks for the status."""
    return (
        dict(BULK_LABELS) if http_labels else {**BULK_LABELS, "http": URL_UNAVAILABLE}
    )


def failure_label(
    error_kind: Column, detail: Column, labels: Mapping[str, str]
) -> Column:
    """Format a failure using the templates in ``labels``, or return null if there is no failure."""
    detail = coalesce(detail.cast("string"), lit(""))
    formatted = {
        kind: format_string(fmt, detail) if "%s" in fmt else lit(fmt)
        for kind, fmt in labels.items()
    }
    return coalesce(
        *[when(error_kind == kind, label) for kind, label in formatted.items()]
    )


def result_label(
    caption: Column, error_kind: Column, detail: Column, labels: Mapping[str, str]
) -> Column:
    """Return the failure label if the task failed, otherwise its caption."""
    return coalesce(failure_label(error_kind, detail, labels), caption)


def parse_failure(result: Column) -> Column:
    """Parse a failed bulk task's result into ``struct(error_kind, detail)``."""

    def build_error(kind: str, detail: Column | str = "") -> Column:
        return struct(lit(kind).alias("error_kind"), lit(detail).alias("detail"))

    parsed = when(result.isNull(), build_error("raised"))
    for kind, label in BULK_LABELS.items():
        prefix = label.removesuffix("%s")
        if prefix == label:
            parsed = parsed.when(result == label, build_error(kind))
        else:
            parsed = parsed.when(
                result.startswith(prefix),
                build_error(kind, substr(result, lit(len(prefix) + 1))),
            )
    return parsed.otherwise(build_error("unlabelled"))


def result_outcome(result: Column) -> Column:
    """Classify a finished bulk task. A null result means it raised an exception; an empty caption is a success."""
    return (
        when(result == URL_UNAVAILABLE, "url_unavailable")
        .when(result.isNull() | result.contains("ERROR"), "other_error")
        .otherwise("success")
    )


def task_outcome(finished_at: Column, url: Column, result: Column) -> Column:
    """Classify a logged bulk task. A blank URL has no image id, so it can never succeed."""
    return (
        when(finished_at.isNull(), "pending")
        .when(is_blank(url), "other_error")
        .otherwise(result_outcome(result))
    )


def outcome_counts(outcomes: tuple[str, ...] = OUTCOMES) -> list[Column]:
    """Return a count aggregate for each given value of the ``outcome`` column, aliased to that value."""
    return [count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes]


def display_state(result: Column) -> Column:
    """Return an upload task's display state: ``processing`` (also for an empty caption), ``error`` or ``caption``."""
    return (
        when(result.isNull() | (result == ""), "processing")
        .when(result.startswith("ERROR:"), "error")
        .otherwise("caption")
    )


def log_level(event: Column) -> Column:
    return (
        when(event.isin(*ERROR_EVENTS), "ERROR")
        .when(event.isin(*WARNING_EVENTS), "WARNING")
        .otherwise("INFO")
    )


def threshold_band(pct: Column, threshold: float = CRITICAL_THRESHOLD_PCT) -> Column:
    """Return ``red`` at or above ``threshold``, ``green`` below it, and null for null input.

    The value is first rounded to six decimals so that floating-point error cannot change the band.
    """
    is_critical = F.round(pct, 6) >= threshold
    return when(is_critical, "red").when(pct.isNotNull(), "green")
