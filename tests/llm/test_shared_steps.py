import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, when

from captionmill.llm.arrays import RollingHash, run_start_mask
from captionmill.llm.components import connected_components
from captionmill.llm.stages import add_columns, map_groups, map_partitions
from captionmill.llm.tables import balanced_sample, deduplicate_by_id
from captionmill.llm.texts import WordCache, split_words
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.tables import create_df


@given(st.lists(st.none() | st.text("ab\xe9 \n\t\x0b\x1f\xa0", max_size=8), max_size=6))
def test_split_words_respects_text_boundaries(texts):
    words, offsets = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [brute_force.WORD_PATTERN.findall(text or "") for text in texts]


def test_rolling_hash_is_position_independent_and_avoids_thue_morse_collision():
    thue_morse = np.array([bin(n).count("1") % 2 for n in range(4096)], np.uint8)
    half_hashes = RollingHash(thue_morse)(np.array([0, 2048]), np.array([2048, 4096]))
    assert half_hashes[0] != half_hashes[1]
    prefix_hash = RollingHash(thue_morse[:4])(np.array([0]), np.array([4]))
    assert RollingHash(thue_morse)(np.array([6]), np.array([10])) == prefix_hash


def test_word_cache_returns_correct_values_after_eviction():
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int32())

    cache = WordCache(compute_lengths, max_bytes=600, step_bytes=50)
    rng = random.Random(1)
    for _ in range(20):
        words = ["the", *("x" * rng.randrange(60) for _ in range(30))]
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses.count("the") == 1 and len(cache_misses) > len(set(cache_misses))


def test_filter_on_added_column_evaluates_udf_once(spark):
    def double(ids: pa.Array) -> list:
        return [ids.to_numpy() * 2, ids]

    doubled_df = add_columns(
        spark.range(5), [col("id")], "twice bigint, same bigint", double
    )
    filtered_df = doubled_df.filter("twice > 4")
    assert collect_sorted_rows(filtered_df) == [(3, 6, 3), (4, 8, 4)]
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_map_groups_preserves_groups_across_arrow_batches(spark):
    def count_by_key(keys: pa.Array):
        group_starts = np.flatnonzero(run_start_mask(keys.to_numpy()))
        yield keys.take(group_starts), np.diff(group_starts, append=len(keys))

    keys_df = spark.range(45_000).select(least(col("id") % 9, lit(2)).alias("key"))
    assert collect_sorted_rows(
        map_groups(keys_df, "key", "key bigint, size bigint", count_by_key)
    ) == [(0, 5000), (1, 5000), (2, 35_000)]


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, "c", 4),
        (2, "c", 4),
        (3, None, 5),
        *[(None, "d", 6)] * 2,
    ]
    deduplicated_df = deduplicate_by_id(
        create_df(spark, "doc_id bigint, text string, document int", rows)
    )
    assert_rows(deduplicated_df, [rows[1], rows[3], *rows[5:]])


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(
        "id", when(col("id") < 4900, col("id") < 300).alias("label")
    )
    sample = collect_sorted_rows(balanced_sample(df, "label", 200))
    assert 160 < len(sample) <= 200 and 70 < sum(label for _, label in sample) < 130
    assert (
        collect_sorted_rows(balanced_sample(df.repartition(3), "label", 200)) == sample
    )


@pytest.mark.parametrize("links_per_task", [150, 10**6])
def test_connected_components_handles_long_paths_and_large_stars(
    spark, no_broadcasts, links_per_task
):
    nodes = random.Random(3).sample(range(-(10**12), 10**12), 500)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((max(nodes[200:450]), node) for node in nodes[200:450]),
    ]
    edges += zip(nodes[450::2], nodes[451::2])
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), links_per_task
    )
    assert_rows(
        components_df,
        [
            pair
            for pair in brute_force.components(nodes, edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_connected_components_uses_all_cores_for_small_graphs(spark, monkeypatch):
    partition_counts = []

    def spy_map_partitions(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_partitions(df, *args)

    monkeypatch.setattr("captionmill.llm.components.map_partitions", spy_map_partitions)
    edges = [(n + 1, n) for n in range(0, 2000, 2)]
    assert_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), edges
    )
    assert min(partition_counts) >= spark.sparkContext.defaultParallelism


def test_connected_components_handles_empty_input(spark):
    assert (
        connected_components(create_df(spark, "a bigint, b bigint", [])).collect() == []
    )
