"""Exact timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, timestamp_micros, unix_micros

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Integer division that rounds down. Avoids the implicit cast to double in ``floor(a / b)``."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Integer division that rounds up."""
    return call_function("div", dividend, lit(divisor)) + (dividend % divisor > 0).cast(
        "bigint"
    )


def period_index(ts: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the epoch and ``ts``."""
    return floor_div(unix_micros(ts), micros(interval))


def period_start(ts: Column | str, interval: timedelta) -> Column:
    """Round ``ts`` down to a multiple of ``interval``."""
    return timestamp_micros(period_index(ts, interval) * micros(interval))


def period_end(ts: Column | str, interval: timedelta) -> Column:
    """Round ``ts`` up to a multiple of ``interval``. Timestamps on a boundary are unchanged."""
    return timestamp_micros(
        ceil_div(unix_micros(ts), micros(interval)) * micros(interval)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / 1e6


def descending_time_key(ts: Column | str) -> Column:
    """Return a sort key that orders by ``ts`` descending, for use in struct comparisons."""
    return -unix_micros(ts)
