import random
from itertools import groupby

import pytest
from pyspark.sql.functions import broadcast, col, count, floor, spark_partition_id, when

from captionmill.operators import joins
from captionmill.operators.grouping import first_per_key
from captionmill.operators.joins import lookup_join, salted_join
from captionmill.operators.ordering import (
    add_row_index,
    add_running_totals,
    collapse_streaks,
)
from captionmill.operators.sizing import is_source_size_within
from tests.comparing import assert_rows, collect_sorted_rows
from tests.tables import create_df, write_parquet


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "key string, rank int, note string",
        [("a", 2, "x"), ("a", 1, None), (None, 5, "y")],
    )
    assert_rows(
        first_per_key(df, ["key"], ["rank"], count("*").alias("n")),
        [("a", 1, None, 2), (None, 5, "y", 1)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    keys = [0] * 60 + [None] * 30 + [99] * 30 + list(range(20))
    df = create_df(
        spark, "key int, n int", [(key, n % 3) for n, key in enumerate(keys)]
    )
    lookup_df = create_df(
        spark,
        "key int, name string",
        [(key, f"k{key}") for key in [None, *range(0, 30, 2)]],
    )
    assert collect_sorted_rows(
        salted_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(("partitions", "other_columns"), [(8, []), (1, ["id"])])
def test_salted_join_distributes_skewed_key_across_partitions(
    spark, no_broadcasts, partitions, other_columns
):
    key = when(col("id") % 4 > 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 8000, 1, partitions).select(key, *other_columns)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = salted_join(
            skewed_df, spark.range(8000).toDF("key"), "key", "inner"
        )
        sizes = [
            n
            for _, n in joined_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 8000 and max(sizes) < 3000


def test_lookup_join_skips_salting_only_for_known_small_table(spark, tmp_path):
    write_parquet(tmp_path / "small.parquet", "key bigint", [(1,)])
    small_df = spark.read.parquet(str(tmp_path))
    large_df = spark.range(10**9).toDF("key")
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("key bigint")
    assert (
        is_source_size_within(small_df, 10_000)
        and not is_source_size_within(small_df, 10)
        and not is_source_size_within(unknown_size_df, 10**15)
    )
    assert lookup_join(large_df, small_df, "key").sameSemantics(
        large_df.join(small_df, "key", "left")
    )
    assert not lookup_join(large_df, unknown_size_df, "key").sameSemantics(
        large_df.join(unknown_size_df, "key", "left")
    )


def test_filter_keys_are_broadcast_only_within_size_limit(spark, monkeypatch):
    images_df = create_df(
        spark, "key string, content binary", [("a", b"1"), ("b", b"2")]
    )
    keys_df = create_df(spark, "key string", [("a",), ("c",)])
    for limit, expected_right_df in ((10**6, broadcast(keys_df)), (100, keys_df)):
        monkeypatch.setattr(joins, "KEY_LIST_BYTES", limit)
        filtered_df = joins.filter_images_by_keys(images_df, keys_df)
        assert filtered_df.sameSemantics(
            images_df.join(expected_right_df, "key", "semi")
        )
        assert collect_sorted_rows(filtered_df) == [("a", b"1")]


def test_add_row_index_is_consecutive_across_partitions(spark):
    values = random.Random(2).sample(range(10**9), 3000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_df = add_row_index(
            create_df(spark, "x bigint", [(value,) for value in values]), ["x"]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert indexed_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows(indexed_df, enumerate(sorted(values)))


def test_add_row_index_handles_empty_input(spark):
    assert (
        collect_sorted_rows(add_row_index(create_df(spark, "x bigint", []), ["x"]))
        == []
    )


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_running_totals_are_independent_of_block_width(spark, block_width):
    rng = random.Random(block_width)
    rows = [
        (rng.choice("aaab"), rng.randint(0, 60), rng.randint(-3, 5)) for _ in range(200)
    ]
    block = floor(col("at") / block_width)
    amounts_df = create_df(spark, "key string, at int, n int", rows)
    totals_df = add_running_totals(
        amounts_df, ["key"], ["at"], block, {"sum": col("n")}
    )
    assert_rows(
        totals_df,
        [
            (key, ts, n, sum(m for k, t, m in rows if k == key and t <= ts))
            for key, ts, n in rows
        ],
    )


@pytest.mark.parametrize("block_width", [1, 3, 10, 1000])
def test_streaks_are_independent_of_block_width(spark, block_width):
    rng = random.Random(block_width)
    rows = [
        (key, ts, rng.choice(values))
        for key, values in (("a", "xy"), ("b", "xxxxxxy"))
        for ts in range(150)
    ]
    expected = []
    for (key, value), streak_rows in groupby(rows, lambda row: (row[0], row[2])):
        times = [ts for _, ts, _ in streak_rows]
        expected.append(
            (
                key,
                value,
                len(times),
                times[-1],
                times[-1] + 1 if times[-1] < 149 else None,
            )
        )
    block = floor(col("at") / block_width)
    streaks_df = collapse_streaks(
        create_df(spark, "key string, at int, value string", rows),
        ["key"],
        ["at"],
        block,
        "value",
    )
    boundary_cols = [col(name)["at"].alias(name) for name in ("last", "next")]
    assert_rows(streaks_df.select("key", "value", "length", *boundary_cols), expected)
