import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from captionmill.llm.prefix_free import PrefixFreeParser
from captionmill.llm.queries import repeated_passages
from captionmill.llm.repeats import deduplicate_substrings
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    read_column_by_key,
    create_docs_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df


@given(
    st.lists(
        st.lists(st.integers(0, 2), max_size=60).map(bytes), min_size=1, max_size=4
    ),
    st.integers(8, 21),
)
def test_every_window_belongs_to_exactly_one_phrase(texts, window_size):
    parser = PrefixFreeParser(window_size)
    phrases = parser.parse(
        np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    )
    covered_windows = [
        (text_index, start + n)
        for text_index, start, count in zip(*phrases[:3])
        for n in range(count)
    ]
    assert covered_windows == [
        (n, start)
        for n, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]
    assert (phrases.lead + parser.trigger_bytes <= window_size).all()


def assert_matches_brute_force(spark, texts: dict, min_bytes: int, **options) -> None:
    expected = [
        (doc_id, [dict(start=start, stop=stop) for start, stop in spans], kept_bytes)
        for doc_id, (spans, kept_bytes) in brute_force.repeats(texts, min_bytes).items()
    ]
    deduplicated_df = deduplicate_substrings(
        create_docs_df(spark, texts).repartition(5), min_bytes, **options
    )
    assert_rows(deduplicated_df.select("doc_id", "removed", "kept_bytes"), expected)


@pytest.mark.parametrize(("min_bytes", "group_rows"), [(8, 1000), (13, 3), (24, 1000)])
def test_matches_brute_force_on_small_alphabet(spark, min_bytes, group_rows):
    rng = random.Random(min_bytes)
    texts = [
        "".join(rng.choices(["a", "a", "ab" * 3, "\0", "\xe9"], k=rng.randrange(90)))
        for _ in range(300)
    ]
    texts_by_id = dict(zip(rng.sample(range(-999, 999), 300), texts))
    assert_matches_brute_force(spark, texts_by_id, min_bytes, group_rows=group_rows)


@pytest.mark.parametrize("group_rows", [10, 1000])
def test_deduplicates_copies_shared_passages_and_periodic_text(
    spark, no_broadcasts, group_rows
):
    rng = random.Random(2)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 20)
    long_text = generate_text(rng, 30_000)
    texts = [replace_random_words(rng, original, rng.randrange(5)) for _ in range(60)]
    texts += [
        f"{generate_text(rng, rng.randrange(9))}{passage[: rng.randrange(90, 110)]}{generate_text(rng, 9)}"
        for _ in range(200)
    ]
    texts += ["z" * size for size in (99, 100, 101, 70_000)] + [
        "la di da " * 500,
        long_text,
        long_text[1234:],
    ]
    assert_matches_brute_force(
        spark,
        dict(zip(rng.sample(range(10**6), len(texts)), texts)),
        100,
        group_rows=group_rows,
    )


def test_drops_partially_removed_utf8_characters_from_text(spark):
    deduplicated_df = deduplicate_substrings(
        create_docs_df(spark, ["\xe9shared text\xe8", "<©shared text\xe9>"]),
        min_bytes=8,
    )
    assert collect_sorted_rows(
        deduplicated_df.filter("doc_id = 1"), "text", "kept_bytes"
    ) == [("<>", b"<\xc2\xa9>")]


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "abcde"),
        (4, "fghij"),
        (None, "abcdefghij"),
        (5, "abcdefghij"),
        (5, "abcdefghij"),
    ]
    deduplicated_df = deduplicate_substrings(
        with_conflicting_columns(
            create_df(spark, DOCS_SCHEMA, [*rows, (6, "abcdefghij!"), (6, "a")])
        ),
        min_bytes=8,
    )
    assert_rows(deduplicated_df.select("doc_id", "text"), [*rows[:-1], (6, "!")])
    assert_columns_preserved(deduplicated_df, "removed", "kept_bytes")
    assert deduplicate_substrings(create_docs_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = brute_force.repeat_digests(
        read_column_by_key(sample_dir, "documents", "text"), 100
    )
    assert_rows(repeated_passages(spark, sample_dir), expected)
