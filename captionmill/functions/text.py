"""Whitespace handling, caption cleaning and number formatting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    format_number,
    isnull,
    lit,
    ltrim,
    replace,
    translate,
)

# Unicode whitespace plus the four ASCII information separators. Spark's trim only removes spaces by default.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or whitespace-only. Never returns null."""
    return isnull(text) | (ltrim(text, lit(WHITESPACE)) == "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def clean_caption(raw_caption: Column | str) -> Column:
    """Sanitise a caption for an unquoted CSV field: replace newlines with spaces, commas with semicolons, and trim."""
    return strip_text(translate(raw_caption, "\n,", " ;"))


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a double to ``decimals`` places, using half-even rounding on its exact binary value.

    ``format_string`` and ``bround`` round the decimal representation instead.
    """
    return replace(format_number(number, decimals), lit(","))
