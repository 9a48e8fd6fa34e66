"""Column expressions for binary file content. Null content is always treated as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length, sha2


def or_empty(content: Column | str) -> Column:
    return coalesce(content, lit(b""))


def byte_count(content: Column | str) -> Column:
    return octet_length(or_empty(content)).cast("bigint")


def digest(content: Column | str) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return sha2(or_empty(content), 256)


def fingerprint_columns(content: Column | str) -> list[Column]:
    """Return ``n_bytes`` and ``sha256`` columns, which identify the content without transferring the raw bytes."""
    return [byte_count(content).alias("n_bytes"), digest(content).alias("sha256")]
