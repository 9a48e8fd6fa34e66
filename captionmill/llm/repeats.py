"""Exact substring deduplication of a corpus, using suffix sorting based on prefix-free parsing.

The corpus is parsed into phrases, which are grouped by trigger. An occurrence whose phrase and continuation appeared
earlier is a full duplicate; otherwise, it contains no duplicates if its trigger always has the same context. Only the
remaining dictionary entries, at the boundaries of duplicate spans, need a byte-level sort, so more repetitive text
requires less sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lag,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from captionmill.llm.arrays import (
    RollingHash,
    from_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    find_true_runs,
)
from captionmill.llm.prefix_free import PrefixFreeParser
from captionmill.llm.stages import Columns, add_columns, flat_map, map_groups
from captionmill.llm.tables import (
    join_materialized,
    keep,
    materialize_with_cleanup,
    deduplicate_by_id,
    other_columns,
)
from captionmill.llm.texts import from_bytes, to_bytes
from captionmill.operators.sizing import use_all_cores

# Long texts are parsed in segments of this size, which overlap so that no window is lost at a boundary.
_SEGMENT_BYTES = 1 << 16
# Skewed triggers are detected from a sample containing about this many rows per full group.
_SAMPLES_PER_GROUP = 20


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, group_rows: int = 1000
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document; occurrences may overlap.
    Substrings never cross documents and are matched against the original input. Adds ``removed``, the maximal removed
    spans as ``start`` and ``stop`` byte offsets, and ``kept_bytes``. A span may split a character; ``text`` is
    ``kept_bytes`` without these partial characters.

    A trigger with far more than ``group_rows`` occurrences is salted across several groups, without affecting results.
    Duplicates of whole phrases are detected by two 64-bit fingerprints.

    Null, empty and short texts are unchanged. Rows are deduplicated by id, keeping one with the greatest text.
    Rows with a null id cannot be ordered, so they are returned intact and excluded from matching. Other columns pass
    through unless they share a name with an output column. Empty input produces empty output.
    """
    docs, parser = deduplicate_by_id(docs), PrefixFreeParser(min_bytes)
    spans = materialize_with_cleanup(
        docs.sparkSession,
        "repeats",
        lambda: _find_duplicate_spans(docs, parser, group_rows),
    )
    passthrough_cols = other_columns(docs, ["removed", "kept_bytes"])
    packed = docs.select(
        col("doc_id").cast("long"), struct(*passthrough_cols).alias("document")
    )
    inputs = [col("document.text").cast("binary"), col("starts"), col("stops")]
    deduped = add_columns(
        packed.join(spans, "doc_id", "left"),
        inputs,
        "text string, kept_bytes binary",
        _cut,
    )
    removed = coalesce(arrays_zip("starts", "stops"), array()).cast(
        "array<struct<start: bigint, stop: bigint>>"
    )
    text = when(col("document.text").isNotNull(), col("text"))
    updated = deduped.withColumn("document", col("document").withField("text", text))
    return updated.select("document.*", removed.alias("removed"), "kept_bytes")


def _find_duplicate_spans(
    docs: DataFrame, parser: PrefixFreeParser, group_rows: int
) -> DataFrame:
    """Return the ``starts`` and ``stops`` of the maximal duplicate byte spans for each document that has any."""
    segments = _split_into_segments(docs, parser.depth)
    entries = keep(
        _prune_occurrences(_parse_and_group_phrases(segments, parser, group_rows)),
        "dictionary",
    )
    stop = col("start") + col("count") - 1 + parser.depth
    full_spans = entries.filter("repeated").select(
        "doc_id", "start", stop.alias("stop")
    )

    windows = keep(
        _sort_windows(entries.filter(~col("repeated")), segments, parser), "windows"
    )
    in_group = windows.filter(col("forward").isNull())
    # Each salted group emits only the first of its identical windows, so these partitions stay small.
    by_hash = Window.partitionBy("forward", "backward").orderBy("doc_id", "start")
    cross_group = (
        windows.filter(col("forward").isNotNull())
        .withColumn("nth", row_number().over(by_hash))
        .filter("nth > 1")
    )
    return _merge_spans(
        full_spans.union(in_group.select(full_spans.columns)).union(
            cross_group.select(full_spans.columns)
        )
    )


def _split_into_segments(docs: DataFrame, depth: int) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    texts = texts.filter(col("doc_id").isNotNull() & (length("text") >= depth))
    offset = explode(sequence(lit(0), length("text") - depth, lit(_SEGMENT_BYTES)))
    data = substring("text", col("offset") + 1, _SEGMENT_BYTES + depth - 1)
    return texts.withColumn("offset", offset).select(
        "doc_id", "offset", data.alias("data")
    )


def _parse_phrases(segments: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return one row per phrase occurrence. Duplicates within a batch are flagged immediately with a null ``context``."""

    def parse(
        ids: pa.Array, offsets: pa.Array, segments: pa.Array
    ) -> Iterator[Columns]:
        phrases = parser.parse(*to_bytes(segments))
        doc_id = ids.to_numpy()[phrases.text]
        start = offsets.to_numpy()[phrases.text] + phrases.start
        order = np.lexsort((start, doc_id, phrases.context))
        is_first = np.empty(len(order), bool)
        is_first[order] = run_start_mask(phrases.context[order], phrases.trigger[order])
        columns = (
            doc_id,
            start,
            phrases.count,
            phrases.lead,
            phrases.trigger,
            phrases.context,
        )
        yield [values[is_first] for values in columns]

        # Merge adjacent duplicates into one row, with a pseudo-random trigger to spread rows across shuffle partitions.
        doc_id = doc_id[~is_first]
        start = start[~is_first]
        count = phrases.count[~is_first]
        run_starts = np.flatnonzero(
            run_start_mask(doc_id, start - lengths_to_offsets(count)[:-1])
        )
        doc_id = doc_id[run_starts]
        start = start[run_starts]
        nulls = pa.nulls(len(run_starts))
        yield doc_id, start, np.add.reduceat(count, run_starts), nulls, mix64(
            ((doc_id << 24) + start).view(np.uint64)
        ), nulls

    return flat_map(
        segments,
        "doc_id bigint, start int, count int, lead int, trigger bigint, context bigint",
        parse,
    )


def _parse_and_group_phrases(
    segments: DataFrame, parser: PrefixFreeParser, group_rows: int
) -> DataFrame:
    """Parse phrases and assign a ``group`` key per trigger. Skewed triggers are salted and flagged as ``split``."""
    fraction = min(1.0, _SAMPLES_PER_GROUP / group_rows)
    sampled = _parse_phrases(segments.sample(fraction, seed=0), parser).groupBy(
        "trigger"
    )
    group_counts = sampled.agg(
        ceil(F.count("*") / (fraction * group_rows)).alias("groups")
    )
    skewed_triggers = keep(group_counts.filter(col("groups") > 1), "frequent-triggers")
    is_salted = col("groups").isNotNull()
    salt = pmod(xxhash64("doc_id", "start"), col("groups"))
    group_key = when(is_salted, xxhash64("trigger", salt)).otherwise(col("trigger"))
    phrases = join_materialized(
        _parse_phrases(use_all_cores(segments), parser),
        skewed_triggers,
        "trigger",
        "left",
    )
    return phrases.select(
        group_key.alias("group"),
        is_salted.alias("split"),
        "context",
        "doc_id",
        "start",
        "count",
        "lead",
    )


def _prune_occurrences(phrases: DataFrame) -> DataFrame:
    """Keep ``repeated`` occurrences, plus the first occurrence of each context whose trigger may have other contexts."""
    ordered_window = Window.partitionBy("group").orderBy("context", "doc_id", "start")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_repeated = col("context").isNull() | lag("context").over(
        ordered_window
    ).eqNullSafe(col("context"))
    is_branching = col("split") | (
        F.min("context").over(full_window) < F.max("context").over(full_window)
    )
    flagged = phrases.withColumns(
        {"repeated": is_repeated, "branching": is_branching}
    ).filter("repeated OR branching")
    return flagged.withColumn("group", when(~col("repeated"), col("group"))).drop(
        "context", "branching"
    )


def _sort_windows(
    entries: DataFrame, segments: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Sort each group's windows and return duplicate spans, plus fingerprints of the other windows in salted groups."""

    def sort_batch(
        groups, is_salted, ids, starts, leads, contexts
    ) -> Iterator[Columns]:
        order = np.lexsort((starts.to_numpy(), ids.to_numpy()))
        is_salted, ids, starts, leads = (
            column.to_numpy(False)[order] for column in (is_salted, ids, starts, leads)
        )
        data, offsets = to_bytes(contexts.take(order))
        is_repeated = parser.repeated_windows(data, offsets, leads)

        run_starts, run_stops = find_true_runs(
            np.pad(is_repeated, ((0, 0), (0, 1))).ravel()
        )
        entry_idx, window_idx = np.divmod(run_starts, parser.max_gap + 1)
        start = starts[entry_idx] + window_idx
        nulls = pa.nulls(len(entry_idx))
        yield ids[entry_idx], start, start + (
            run_stops - run_starts
        ) - 1 + parser.depth, nulls, nulls

        in_bounds = (
            np.arange(parser.max_gap) + parser.depth <= np.diff(offsets)[:, None]
        )
        entry_idx, window_idx = np.nonzero(
            is_salted[:, None] & in_bounds & ~is_repeated
        )
        if len(entry_idx):
            start = starts[entry_idx] + window_idx
            data_start = offsets[entry_idx] + window_idx
            forward = RollingHash(data)(data_start, data_start + parser.depth)
            backward = RollingHash(data[::-1].copy())(
                len(data) - data_start - parser.depth, len(data) - data_start
            )
            yield ids[entry_idx], start, start + parser.depth, forward, backward

    with_offset = entries.withColumn(
        "offset", col("start") - col("start") % _SEGMENT_BYTES
    )
    context = substring(
        "data", col("start") - col("offset") + 1, col("count") - 1 + parser.depth
    )
    joined = with_offset.join(segments, ["doc_id", "offset"]).select(
        "group", "split", "doc_id", "start", "lead", context.alias("context")
    )
    return map_groups(
        joined,
        "group",
        "doc_id bigint, start int, stop int, forward bigint, backward bigint",
        sort_batch,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans per document. Spans never nest, so sorting by start also sorts by stop."""

    def get_boundaries(
        field: str, neighbour_offset: int, has_gap: Callable[[Column, Column], Column]
    ) -> Column:
        def is_boundary(span: Column, i: Column) -> Column:
            return coalesce(
                has_gap(span, get("spans", i + neighbour_offset)), lit(True)
            )

        return F.filter("spans", is_boundary)[field]

    doc_spans = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )
    starts = get_boundaries(
        "start", -1, lambda span, prev_span: prev_span["stop"] < span["start"]
    )
    stops = get_boundaries(
        "stop", 1, lambda span, next_span: span["stop"] < next_span["start"]
    )
    return doc_spans.select("doc_id", starts.alias("starts"), stops.alias("stops"))


def _cut(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> Columns:
    data, offsets = to_bytes(texts)
    (start, span_offsets), (stop, _) = from_list_array(starts), from_list_array(stops)
    text_idx = parent_indices(np.diff(span_offsets))
    start, stop = start + offsets[text_idx], stop + offsets[text_idx]

    def drop_ranges(
        start: np.ndarray, stop: np.ndarray, data_type: pa.DataType
    ) -> pa.Array:
        bounds = np.concatenate(
            [[0], np.column_stack([start, stop]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        return from_bytes(
            data[keep_mask],
            offsets - lengths_to_offsets(stop - start)[span_offsets],
            data_type,
        )

    kept_bytes = drop_ranges(start, stop, pa.binary())
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    is_continuation[offsets] = False
    for _ in range(3):
        start, stop = start - is_continuation[start], stop + is_continuation[stop]
    start[1:] = np.maximum(start[1:], stop[:-1])
    return drop_ranges(start, stop, pa.string()), kept_bytes
