"""Near-duplicate detection using SetSketch LSH banding, likelihood-based similarity estimates and exact verification.

Clusters are the connected components of *all* matching pairs, but the cost stays linear for large duplicate groups:

1. Documents with identical shingle sets are collapsed into one representative.
2. Each document that shares an LSH bucket is compared once, against the most central document in its buckets.
3. Buckets whose members now belong to one component are resolved. The rest are pooled by their largest component, so
   a pair of documents is compared once instead of once per band.
4. A document is pruned if too few of its shingles occur outside its component to match a set of any size in its pool.
   This bound is exact. The remaining documents are compared across components in tiles of bounded size, first by
   sketch and then by full shingle set. Each tile emits one edge per matching pair of components.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from captionmill.llm.arrays import (
    RollingHash,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_start_mask,
    slice_by_size,
)
from captionmill.llm.components import connected_components
from captionmill.llm.setsketch import SetSketch
from captionmill.llm.stages import Columns, add_columns, flat_map, map_groups
from captionmill.llm.tables import (
    join_materialized,
    column_named,
    keep,
    materialize_with_cleanup,
    deduplicate_by_id,
)
from captionmill.llm.texts import rows_as_bytes, split_words, to_bytes
from captionmill.operators.sizing import use_all_cores

_PAIR = "doc_id bigint, other_id bigint"
_MAX_MISS_PROBABILITY = 1e-4
_PAIRS_AT_ONCE = 1 << 15
_SHINGLES_PER_SEAT = 2000
# Growth factor of the logarithmic size bins. Sets in the same bin share one bound.
_SIZE_STEP = 1.01


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. The last two fields only affect performance: pools with a bucket larger than ``crowd_size`` are
    pruned by the exact overlap bound, and each task compares about ``tile_size`` by ``tile_size`` documents.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch: SetSketch = SetSketch()
    crowd_size: int = 8
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if self.sketch.miss_probability(self.min_percent / 100) > _MAX_MISS_PROBABILITY:
            raise ValueError(
                f"{self.sketch} would miss links of {self.min_percent} %; use more or shorter bands"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text as a flat array with per-text offsets."""
        words, offsets = split_words(pc.ascii_lower(texts))
        data, bounds = to_bytes(words)
        n_words = np.diff(offsets)
        width = np.minimum(n_words, self.shingle_words)
        counts = (n_words - width + 1) * (n_words > 0)
        starts = concat_ranges(offsets[:-1], counts)
        text_idx = parent_indices(counts)
        shingles = RollingHash(RollingHash(data)(bounds[:-1], bounds[1:]))(
            starts, starts + width[text_idx]
        )
        for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
            text_shingles.sort()
        is_first = run_start_mask(shingles, text_idx)
        return shingles[is_first], lengths_to_offsets(
            np.bincount(text_idx[is_first], minlength=len(texts))
        )

    def is_link(self, overlap, size, other_size):
        """Return whether sets of these sizes match, given ``overlap`` shared shingles. Also accepts arrays."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        return self.is_link(
            len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right)
        )

    def is_plausible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs that could match, based on their sketch registers and set sizes."""
        estimates = self.sketch.similarity(left, right, n_left, n_right)
        return estimates >= self.sketch.least_estimate(self.min_percent / 100)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its cluster's smallest id) and ``kept``.

    Null or blank texts have no shingles and match nothing. Rows are deduplicated by id, keeping the maximum text, so
    duplicate rows produce one result. Rows with a null id are never matched: they are kept with a null component.
    Other columns are ignored, and empty input produces empty output.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        "near-duplicates",
        lambda: _cluster_documents(docs, similarity),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the smallest id in each cluster, plus every row with a null id. All columns are preserved."""
    duplicate_ids = keep(
        find_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id"),
        "copies",
    )
    return join_materialized(
        deduplicate_by_id(docs), duplicate_ids, "doc_id", "anti"
    ).select(*map(column_named, docs.columns))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    sketches = keep(_compute_sketches(use_all_cores(texts), similarity), "sketches")
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    by_set = eligible.groupBy("digest", "n_shingles", "registers")
    sets = keep(
        by_set.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")), "sets"
    )
    representatives = keep(
        sets.filter(col("copies") > 1).select("digest", col("doc_id").alias("leader")),
        "leaders",
    )

    components = _cluster_distinct_sets(
        sets.select("doc_id", "n_shingles", "registers"), texts, similarity
    )
    node = when(col("doc_id").isNotNull(), coalesce("leader", "doc_id"))
    labelled = join_materialized(
        join_materialized(sketches, representatives, "digest", "left").withColumn(
            "node", node
        ),
        components,
        "node",
        "left",
    )
    component = coalesce("component", "node")
    is_kept = component.eqNullSafe(col("doc_id"))
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Columns:
        shingles, offsets = similarity.shingle_sets(texts)
        digest = np.column_stack(
            [
                reduce_lists(np.add, hashes, offsets)
                for hashes in (shingles, mix64(shingles))
            ]
        )
        return (
            np.diff(offsets),
            rows_as_bytes(digest),
            rows_as_bytes(similarity.sketch.registers(shingles, offsets)),
        )

    output_schema = "n_shingles bigint, digest binary, registers binary"
    return add_columns(texts, [col("text")], output_schema, sketch_batch).drop("text")


def _cluster_distinct_sets(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute connected components over documents whose shingle sets are all distinct."""
    members = keep(_get_bucket_members(sets, similarity.sketch), "members")
    rank = struct("centrality", "doc_id")
    hubs = keep(members.groupBy("bucket").agg(F.max(rank).alias("hub")), "hubs")
    hub_pairs = (
        join_materialized(members, hubs, "bucket")
        .groupBy("doc_id")
        .agg(F.max("hub")["doc_id"].alias("other_id"))
    )
    hub_pairs = keep(hub_pairs, "spokes")
    candidate_dfs = [
        join_materialized(df, hub_pairs, "doc_id", "semi") for df in (sets, texts)
    ]
    candidates = keep(candidate_dfs[0].join(candidate_dfs[1], "doc_id"), "candidates")

    candidate_pairs = _filter_pairs_by_sketch(
        hub_pairs.filter(col("doc_id") != col("other_id")), candidates, similarity
    )
    components = connected_components(
        keep(_verify_pairs(candidate_pairs, candidates, similarity), "links")
    )
    unresolved = keep(_find_unresolved_buckets(members, components), "pools")
    if unresolved.isEmpty():
        return components
    eligible = keep(
        _filter_by_overlap_bound(unresolved, candidates, similarity), "hopeful"
    )
    matchable = keep(_filter_by_partner_bounds(eligible, similarity), "matchable")
    new_edges = keep(
        _links_in_tiles(
            _assign_tiles(matchable, candidates, similarity.tile_size), similarity
        ),
        "links",
    )
    return connected_components(components.union(new_edges))


def _get_bucket_members(sets: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return ``bucket``, ``size``, ``doc_id`` and ``centrality`` (summed bucket sizes) for multi-document buckets."""
    band = substring(
        "registers", col("band") * sketch.rows_per_band + 1, sketch.rows_per_band
    )
    bands = sets.withColumn("band", explode(sequence(lit(0), lit(sketch.bands - 1))))
    bucketed = bands.select(xxhash64("band", band).alias("bucket"), "doc_id")
    shared_buckets = keep(
        bucketed.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1),
        "buckets",
    )
    return join_materialized(bucketed, shared_buckets, "bucket").withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("doc_id"))
    )


def _join_pair_columns(
    pairs: DataFrame, candidates: DataFrame, *columns: str
) -> DataFrame:
    """Return each pair's ids, followed by ``columns`` for the first document and then for the second."""
    docs = candidates.select("doc_id", *columns)
    other_columns = [f"other_{name}" for name in columns]
    joined = pairs.join(docs, "doc_id").join(
        docs.toDF("other_id", *other_columns), "other_id"
    )
    return joined.select("doc_id", "other_id", *columns, *other_columns)


def _registers_to_matrix(registers: pa.Array) -> np.ndarray:
    return to_bytes(registers)[0].reshape(len(registers), -1)


def _filter_pairs_by_sketch(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that could match according to their estimated similarity."""

    def filter_batch(
        ids, other_ids, sizes, registers, other_sizes, other_registers
    ) -> Iterator[Columns]:
        matrices = _registers_to_matrix(registers), _registers_to_matrix(
            other_registers
        )
        could_match = similarity.is_plausible(
            *matrices, sizes.to_numpy(), other_sizes.to_numpy()
        )
        yield ids.filter(could_match), other_ids.filter(could_match)

    return flat_map(
        _join_pair_columns(pairs, candidates, "n_shingles", "registers"),
        _PAIR,
        filter_batch,
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that match by exact Jaccard similarity. Shuffles texts, which are smaller than shingle sets."""

    def verify_batch(ids, other_ids, texts, other_texts) -> Iterator[Columns]:
        sides = map(similarity.shingle_sets, (texts, other_texts))
        is_match = list(
            map(
                similarity.are_linked,
                *(np.split(values, offsets[1:-1]) for values, offsets in sides),
            )
        )
        yield ids.filter(is_match), other_ids.filter(is_match)

    return flat_map(_join_pair_columns(pairs, candidates, "text"), _PAIR, verify_batch)


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``pool, doc_id, component`` and the maximum bucket ``size`` for buckets that span multiple components."""
    labelled = join_materialized(
        members, components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "bucket", "size", "doc_id", coalesce("component", "doc_id").alias("component")
    )
    weights = keep(
        labelled.groupBy("component").agg(count("*").alias("weight")),
        "component-weights",
    )
    largest_component = F.max(struct("weight", "component"))["component"].alias("pool")
    mixed_buckets = keep(
        _find_cross_component_keys(
            join_materialized(labelled, weights, "component"),
            "bucket",
            largest_component,
        ),
        "mixed-buckets",
    )
    return (
        join_materialized(labelled, mixed_buckets, "bucket")
        .groupBy("pool", "doc_id", "component")
        .agg(F.max("size").alias("size"))
    )


def _find_cross_component_keys(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return the values of ``key`` that occur in more than one ``component``."""
    key_stats = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("crosses"), *aggregates
    )
    return key_stats.filter("crosses").drop("crosses")


def _filter_by_overlap_bound(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pool members that could still match, adding ``reach``: an upper bound on overlap with another component.

    This avoids an unnecessary all-pairs comparison of documents that only share a long piece of boilerplate.
    """
    in_large_bucket = col("size") > similarity.crowd_size
    large_pools = keep(
        members.filter(in_large_bucket).select("pool").distinct(), "crowded-pools"
    )
    large_pool_docs = keep(
        join_materialized(members, large_pools, "pool")
        .select("doc_id", "component")
        .distinct(),
        "crowd",
    )

    def explode_shingles(ids, components, texts) -> Iterator[Columns]:
        shingles, offsets = similarity.shingle_sets(texts)
        text_idx = parent_indices(np.diff(offsets))
        yield ids.take(text_idx), components.take(text_idx), shingles

    texts = join_materialized(candidates, large_pool_docs, "doc_id").select(
        "doc_id", "component", "text"
    )
    shingles = flat_map(
        texts, "doc_id bigint, component bigint, shingle bigint", explode_shingles
    )
    shared_shingles = keep(
        _find_cross_component_keys(shingles, "shingle"), "crossing-shingles"
    )
    overlap_counts = (
        join_materialized(shingles, shared_shingles, "shingle", "semi")
        .groupBy("doc_id")
        .count()
    )
    # The counts only cover documents in large pools, but are valid for any pool whose members were all counted.
    uncounted_pools = keep(
        join_materialized(members, large_pool_docs, "doc_id", "anti")
        .select("pool")
        .distinct(),
        "uncounted-pools",
    )
    flagged = join_materialized(
        members, uncounted_pools.withColumn("uncounted", lit(True)), "pool", "left"
    )
    with_counts = flagged.join(
        candidates.select("doc_id", "n_shingles"), "doc_id"
    ).join(overlap_counts, "doc_id", "left")
    max_overlap = when(col("uncounted"), col("n_shingles")).otherwise(
        zeroifnull("count")
    )
    eligible = with_counts.filter(
        similarity.is_link(max_overlap, col("n_shingles"), max_overlap)
    )
    return eligible.select(
        "pool",
        "doc_id",
        "component",
        max_overlap.alias("reach"),
        col("n_shingles").alias("size"),
    )


def _filter_by_partner_bounds(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members whose pool contains a set with a size and overlap bound that allow a match.

    An edited copy has enough overlap to match a shorter text, but rarely one of its own length. Each size bin is
    summarized by its minimum ``size`` and maximum ``reach``, so a pool's partner list grows with the logarithm of its
    longest text rather than with its member count.
    """

    def could_match(partner: Column) -> Column:
        return similarity.is_link(
            least("reach", partner["reach"]), col("size"), partner["size"]
        )

    best_case = struct(F.min("size").alias("size"), F.max("reach").alias("reach"))
    size_bins = members.groupBy("pool", floor(log(_SIZE_STEP, "size"))).agg(
        best_case.alias("partner")
    )
    partners = keep(
        size_bins.groupBy("pool").agg(collect_list("partner").alias("partners")),
        "partners",
    )
    return (
        join_materialized(members, partners, "pool")
        .filter(exists("partners", could_match))
        .drop("partners")
    )


def _assign_tiles(
    members: DataFrame, candidates: DataFrame, tile_size: int
) -> DataFrame:
    """Assign each pool's documents to tiles so that every cross-component pair shares a ``tile``.

    At least one document of such a pair is outside the pool's largest component. These *probes* are hash-partitioned
    into the rows of a grid, and all members into its columns. Long documents are weighted more when sizing the grid.
    """
    is_probe = col("component") != col("pool")
    weight = least(ceil(col("size") / _SHINGLES_PER_SEAT), lit(tile_size))
    grids = members.groupBy("pool").agg(
        ceil(F.sum(when(is_probe, weight)) / tile_size).alias("rows"),
        ceil(F.sum(weight) / tile_size).alias("columns"),
    )
    with_grid = join_materialized(
        members, keep(grids.filter(col("rows") > 0), "grids"), "pool"
    )
    row, column = (
        pmod(xxhash64("doc_id"), col(dimension)) for dimension in ("rows", "columns")
    )

    def build_assignments(
        dimension: str, probe_side: bool, tile_id: Callable[[Column], Column]
    ) -> Column:
        indices = sequence(lit(0), col(dimension) - 1)
        return transform(
            indices,
            lambda i: struct(
                tile_id(i).alias("tile"), lit(probe_side).alias("is_probe")
            ),
        )

    member_tiles = build_assignments(
        "rows", False, lambda i: xxhash64("pool", i, column)
    )
    probe_tiles = build_assignments("columns", True, lambda i: xxhash64("pool", row, i))
    assignments = inline(
        when(is_probe, concat(member_tiles, probe_tiles)).otherwise(member_tiles)
    )
    doc_columns = "component", "n_shingles", "reach", "registers", "text"
    return with_grid.join(candidates, "doc_id").select(assignments, *doc_columns)


def _links_in_tiles(tiled_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the component pairs connected by a matching probe and member in the same tile."""

    def compare_tiles(*columns: pa.Array) -> Iterator[Columns]:
        tile, is_probe, component, size, max_overlap = (
            values.to_numpy(zero_copy_only=False) for values in columns[:-2]
        )
        registers, texts, tile = (
            _registers_to_matrix(columns[-2]),
            columns[-1],
            np.cumsum(run_start_mask(tile)),
        )
        get_shingles = functools.lru_cache(2 * similarity.tile_size)(
            lambda i: similarity.shingle_sets(texts[i : i + 1])[0]
        )
        probes = np.flatnonzero(is_probe)
        members = np.flatnonzero(~is_probe)
        starts, stops = (
            np.searchsorted(tile[members], tile[probes], side)
            for side in ("left", "right")
        )
        edges = set()
        for batch in slice_by_size(stops - starts, _PAIRS_AT_ONCE):
            counts = stops[batch] - starts[batch]
            a = np.repeat(probes[batch], counts)
            b = members[concat_ranges(starts[batch], counts)]
            could_match = similarity.is_link(
                np.minimum(max_overlap[a], max_overlap[b]), size[a], size[b]
            )
            a, b = np.compress(
                could_match & (component[a] != component[b]), [a, b], axis=1
            )
            a, b = np.compress(
                similarity.sketch.share_a_band(registers[a], registers[b]),
                [a, b],
                axis=1,
            )
            a, b = np.compress(
                similarity.is_plausible(registers[a], registers[b], size[a], size[b]),
                [a, b],
                axis=1,
            )
            for probe, member, edge in zip(
                a.tolist(),
                b.tolist(),
                zip(*np.sort(component[[a, b]], axis=0).tolist()),
            ):
                if edge not in edges and similarity.are_linked(
                    get_shingles(probe), get_shingles(member)
                ):
                    edges.add(edge)
        yield np.array(list(edges), np.int64).reshape(-1, 2).T

    return map_groups(tiled_docs, "tile", _PAIR, compare_tiles)
