"""Format run reports from the columns returned by the run operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, format_string, when

from captionmill.functions.text import format_fixed_point

# Line templates for the final report and the periodic progress report.
REQUESTED_LINE = "Requested Duration: %s hours (%s s)"
ACTUAL_LINE = "Actual Duration: %s hours (%s s)"
COUNT_LINES = {
    "submitted": "Tasks Submitted: %d",
    "success": "Successful Results: %d",
    "url_unavailable": "URL Unavailable Errors: %d",
    "other_error": "Other Errors: %d",
    "pending": "Tasks Pending at End (Not Processed): %d",
}
NOT_STARTED_LINE = "Lines Not Started: %d"
THROUGHPUT_LINE = (
    "Average Throughput (Successful Tasks): %s images/sec (%s images/hour)"
)
PROGRESS_LINE = "Submitted: %d, Success: %d (URL Unavail: %d, Other Err: %d), Active: %d, Rate: %s img/s, Elapsed: %s hrs"


def _format_number_pair(
    template: str, decimal_col: Column, integer_col: Column
) -> Column:
    return when(
        integer_col.isNotNull(),
        format_string(
            template,
            format_fixed_point(decimal_col, 2),
            format_fixed_point(integer_col, 0),
        ),
    )


def requested_line() -> Column:
    return _format_number_pair(
        REQUESTED_LINE, col("budget_hours"), col("budget_hours") * 3600
    )


def actual_line() -> Column:
    return _format_number_pair(ACTUAL_LINE, col("seconds") / 3600, col("seconds"))


def throughput_line() -> Column:
    return _format_number_pair(THROUGHPUT_LINE, col("per_sec"), col("per_hour"))


def format_final_report() -> Column:
    """Format a run's final report as one string, omitting duration and throughput lines whose values are null."""
    count_lines = [
        format_string(template, col_name) for col_name, template in COUNT_LINES.items()
    ]
    return concat_ws(
        "\n", requested_line(), actual_line(), *count_lines, throughput_line()
    )


def format_progress_line() -> Column:
    """Format one line of the periodic progress report."""
    count_cols = ("submitted", "success", "url_unavailable", "other_error", "active")
    hours = col("elapsed") / 3600
    return format_string(
        PROGRESS_LINE,
        *count_cols,
        format_fixed_point(col("rate"), 2),
        format_fixed_point(hours, 2),
    )


def format_gauge_line(gauge_col: str, label_col: str) -> Column:
    """Format ``gauge_col`` as a Prometheus text-format sample, labelled with the integer column ``label_col``."""
    return format_string(
        f'{gauge_col}{{{label_col}="%d"}} %s', label_col, col(gauge_col).cast("string")
    )
