"""Derive the image id, cache key and host from an image URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    lit,
    regexp_extract,
    sha2,
    substring_index,
    when,
)

from captionmill.functions.text import lower_ascii

# Extensions that identify the last URL segment as an image filename.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "gif")

KEY_BY_ID = "id"
KEY_BY_URL = "url"


def extract_image_id(url: Column) -> Column:
    """Extract the file stem from a trimmed URL, or return an empty string if it has none.

    Image filenames keep their inner dots (``h/x.v2.PNG`` gives ``x.v2``); any other last segment is truncated at its
    first dot (``h/x.v2.jpg?s=1`` gives ``x``). Query strings and percent-encoding are treated as literal text.
    """
    filename = substring_index(url, "/", -1)
    stem = regexp_extract(
        filename, rf"(?is)\A(.+)\.(?:{'|'.join(IMAGE_EXTENSIONS)})\z", 1
    )
    before_first_dot = substring_index(filename, ".", 1)
    # Both rules give the same result for filenames with one dot, so most rows skip the regex. Otherwise a matched
    # stem starts with the text before the first dot, so greatest() selects the stem.
    has_inner_dot = substring_index(filename, ".", 2) != filename
    return when(
        has_inner_dot & url.contains("/"), greatest(stem, before_first_dot)
    ).otherwise(before_first_dot)


def url_key(url: Column) -> Column:
    return sha2(url, 256)


def cache_key(url: Column, image_id: Column, key_by: str = KEY_BY_ID) -> Column:
    """Return the cache key for an image.

    ``id`` keys (``<image id>.jpg`` regardless of format) match the filenames on the workers' local disks, but URLs
    with the same stem collide. ``url`` keys (the URL's SHA-256) avoid these collisions.
    """
    if key_by == KEY_BY_ID:
        return concat(image_id, lit(".jpg"))
    if key_by == KEY_BY_URL:
        return url_key(url)
    raise ValueError(f"key_by must be {KEY_BY_ID!r} or {KEY_BY_URL!r}, not {key_by!r}")


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host between the first ``://`` and the port, path, query or fragment; empty if absent."""
    return lower_ascii(regexp_extract(url, "://([^/:?#]*)", 1))
