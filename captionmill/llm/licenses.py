"""License notice detection using only built-in Spark SQL functions.

Documents are split into overlapping windows of word bigrams (shingles), and templates into windows at every offset.
MinHash LSH on the windows retrieves candidate templates for each position. Each candidate is then verified by
computing the exact containment of the template's shingles in the surrounding passage.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    contains,
    element_at,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from captionmill.llm.license_templates import (
    CATEGORIES,
    DEFAULT_TEMPLATES,
    LicenseTemplate,
)
from captionmill.llm.tables import join_materialized, keep, row_key, join_on_row_key
from captionmill.operators.sizing import use_all_cores

# An exact six-word match contains a full window, which guarantees an LSH collision. Even a three-word match shares
# half of some window's shingles.
WINDOW_SHINGLES = 4
WINDOW_STRIDE = 2
ROWS_PER_BAND = 2
MIN_WINDOW_SIMILARITY = 0.5

_SHINGLE_COLUMNS = [f"shingle{n}" for n in range(WINDOW_SHINGLES)]
# About 20 MB per broadcast, enough to index 6,000 words of template text.
_INDEX_ROWS_PER_PASS = 200_000


def compute_num_bands(collision_probability: float) -> int:
    """Return the fewest LSH bands that reach ``collision_probability`` for windows at ``MIN_WINDOW_SIMILARITY``."""
    return math.ceil(
        math.log(1 - collision_probability)
        / math.log(1 - MIN_WINDOW_SIMILARITY**ROWS_PER_BAND)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_containment: float = 0.8,
    collision_probability: float = 0.9999,
) -> DataFrame:
    """Add the sorted ``licenses`` found in ``text``, their strictest ``license_category`` and highest ``containment``.

    A template matches when a passage contains its key phrase and at least ``min_containment`` of its shingles.
    Matching ignores case, punctuation and line breaks. Templates must have at least three words.

    Each row is matched on its own full text, even if its id is null or duplicated. Rows with no match, including null
    or empty texts, get an empty list and nulls in the other two columns. Other columns pass through unless an output
    column overwrites them. Empty input returns an empty DataFrame.
    """
    n_bands = compute_num_bands(collision_probability)
    template_table = keep(
        _build_template_table(docs.sparkSession, templates), "license-templates"
    )
    candidates = _retrieve_candidates(use_all_cores(docs), template_table, n_bands)
    strictest_rank = F.max(array_position(lit(list(CATEGORIES)), col("category"))).cast(
        "int"
    )
    matches = (
        join_materialized(candidates, template_table, "template")
        .withColumn(
            "containment",
            _containment(_shingle_set(col("words")), _shingle_set(col("passage"))),
        )
        .filter(
            (col("containment") >= min_containment)
            & contains(_join_words("passage"), _join_words("key_words"))
        )
        .groupBy("row_key")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            element_at(lit(list(CATEGORIES)), strictest_rank).alias("license_category"),
            F.max("containment").alias("containment"),
        )
    )
    annotated_docs = join_on_row_key(docs, keep(matches, "license-findings"))
    return annotated_docs.withColumn(
        "licenses", coalesce("licenses", array().cast("array<string>"))
    )


def _words(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0)


def _join_words(words_col: str) -> Column:
    return concat(lit(" "), concat_ws(" ", words_col), lit(" "))


def _shingle_set(words: Column) -> Column:
    bigrams = transform(
        F.slice(words, 2, size(words)), lambda word, i: concat_ws(" ", words[i], word)
    )
    return array_distinct(bigrams)


def _containment(template_shingles: Column, passage_shingles: Column) -> Column:
    return try_divide(
        size(array_intersect(template_shingles, passage_shingles)),
        size(template_shingles),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if unknown := {template.category for template in templates} - set(CATEGORIES):
        raise ValueError(
            f"unknown license categories {sorted(unknown)}; use one of {CATEGORIES}"
        )
    json_col = lit(json.dumps([template._asdict() for template in templates]))
    schema = "array<struct<license: string, category: string, text: string, key_phrase: string>>"
    df = spark.range(1, numPartitions=1).select(
        posexplode(from_json(json_col, schema)).alias("template", "row")
    )
    words = _words("row.text").alias("words")
    key_words = _words("row.key_phrase").alias("key_words")
    return df.select("template", "row.license", "row.category", words, key_words)


def _compute_window_bands(
    df: DataFrame, last_start: Column, stride: int, n_bands: int
) -> DataFrame:
    """Explode ``words`` into one row per window and LSH band, with its ``start``, shingle hashes and ``band_key``.

    Bands are rows rather than columns so that the generated code stays small enough for the JIT compiler.
    """
    starts = sequence(lit(0), greatest(last_start, lit(0)), lit(stride))
    windows = df.withColumn("start", explode(when(size("words") >= 3, starts)))

    def hash_shingle(i: int) -> Column:
        # A window that extends past the end repeats the last shingle, which leaves its shingle set unchanged.
        position = least(col("start") + i, size("words") - 2)
        return xxhash64(get("words", position), get("words", position + 1))

    def compute_minhash(row: int) -> Column:
        return least(
            *[
                xxhash64(col(name).bitwiseXOR(col(f"seed{row}")))
                for name in _SHINGLE_COLUMNS
            ]
        )

    seeds = [
        struct(
            *[
                xxhash64(lit(band), lit(row)).alias(f"seed{row}")
                for row in range(ROWS_PER_BAND)
            ]
        )
        for band in range(n_bands)
    ]
    hashed = windows.withColumns(
        {name: hash_shingle(i) for i, name in enumerate(_SHINGLE_COLUMNS)}
    )
    # Referencing the shingle columns in the generator makes Spark compute them once per window, not once per band.
    banded = hashed.select(
        "*",
        inline(
            when(greatest(*_SHINGLE_COLUMNS) >= least(*_SHINGLE_COLUMNS), array(*seeds))
        ),
    )
    return banded.select(
        *hashed.columns,
        xxhash64(*map(compute_minhash, range(ROWS_PER_BAND))).alias("band_key"),
    )


def _retrieve_candidates(
    docs: DataFrame, template_table: DataFrame, n_bands: int
) -> DataFrame:
    """Return the distinct LSH candidates as ``row_key``, ``template`` and ``passage`` (an array of words)."""
    index = _compute_window_bands(
        template_table, size("words") - WINDOW_SHINGLES - 1, 1, n_bands
    ).select(
        "band_key",
        "template",
        col("start").alias("offset"),
        size("words").alias("length"),
        array(*_SHINGLE_COLUMNS).alias("wanted"),
    )
    tokenized_docs = docs.select(
        row_key().alias("row_key"), _words("text").alias("words")
    )
    windows = _compute_window_bands(
        tokenized_docs, size("words") - 3, WINDOW_STRIDE, n_bands
    )
    n_shared_shingles = sum(
        array_contains("wanted", col(name)).cast("int") for name in _SHINGLE_COLUMNS
    )
    candidates = _broadcast_join_in_chunks(
        windows, keep(index, "license-index")
    ).filter(n_shared_shingles >= 2)
    # Pad the passage by a quarter of the template length on each side to allow for inserted words.
    padding = shiftright("length", 2) + 1
    passage_start = greatest(col("start") - col("offset") - padding, lit(0))
    passage = F.slice("words", passage_start + 1, col("length") + 2 * padding)
    return candidates.select("row_key", "template", passage.alias("passage")).distinct()


def _broadcast_join_in_chunks(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Broadcast-join the index in chunks. Each window row carries its full text and must never be shuffled."""
    n_chunks = max(1, math.ceil(index.count() / _INDEX_ROWS_PER_PASS))
    chunks = (
        index.filter(pmod(xxhash64(*index.columns), n_chunks) == chunk_id)
        for chunk_id in range(n_chunks)
    )
    return reduce(
        DataFrame.union,
        (windows.join(broadcast(chunk), "band_key") for chunk in chunks),
    )
