"""Filename validation, filename sanitisation and job id generation for the upload service."""

from __future__ import annotations

from collections.abc import Collection

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    pandas_udf,
    regexp_replace,
    sha2,
    substring_index,
    when,
)

from captionmill.functions.text import lower_ascii

# File types that the upload form accepts.
ALLOWED_EXTENSIONS = ("png", "jpg", "jpeg")


def has_allowed_extension(
    filename: Column, extensions: Collection[str] = ALLOWED_EXTENSIONS
) -> Column:
    """Check whether the text after the last dot is in ``extensions``, ignoring ASCII case and without trimming."""
    extension = lower_ascii(substring_index(filename, ".", -1))
    return filename.contains(".") & extension.isin(
        [allowed.lower() for allowed in extensions]
    )


def safe_filename(filename: Column) -> Column:
    """Sanitise a filename to ``A-Za-z0-9_.-``: strip accents, expand ligatures, replace slashes and spaces with ``_``.

    Spark has no built-in Unicode normalisation, so a pandas UDF is used. Only non-ASCII names are passed to it.
    """

    @pandas_udf("string")
    def normalize_nfkd(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFKD")

    is_ascii = octet_length(filename) == length(filename)
    normalized = coalesce(normalize_nfkd(when(~is_ascii, filename)), filename)
    ascii_name = regexp_replace(
        regexp_replace(normalized, r"[^\x00-\x7f]", ""), r"[/\x09-\x0d\x1c-\x20]+", "_"
    )
    return btrim(regexp_replace(ascii_name, "[^A-Za-z0-9_.-]", ""), lit("._"))


def derive_job_id(request_id: Column) -> Column:
    """Derive a deterministic UUID (version 8) from the request id, so a replayed request maps to the same job."""
    request_hash = sha2(concat(lit("upload-request:"), request_id.cast("string")), 256)
    return regexp_replace(
        request_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
