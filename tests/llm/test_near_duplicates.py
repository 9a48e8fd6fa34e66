import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from captionmill.llm import near_duplicates
from captionmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from captionmill.llm.queries import near_duplicate_classes
from captionmill.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from captionmill.llm.setsketch import SetSketch
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    create_docs_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df


def sketches(*sets: np.ndarray) -> np.ndarray:
    return SetSketch().registers(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    registers = sketches(
        elements[:1], elements[:700], elements[300:], elements[:0], elements
    )
    assert np.array_equal(
        SetSketch.merge(SetSketch.merge(registers[0], registers[1]), registers[2]),
        registers[4],
    )
    assert not registers[3].any() and np.array_equal(
        sketches(elements[::-1])[0], registers[4]
    )


@pytest.mark.parametrize(
    ("left", "right", "shared"), [(9, 9, 8), (400, 500, 400), (300, 300, 100)]
)
def test_estimates_are_unbiased_and_similar_sets_share_a_band(left, right, shared):
    sketch = SetSketch()
    trials = 300
    jaccard = shared / (left + right - shared)
    elements = np.random.default_rng(2).integers(
        0, 2**64, (trials, left + right - shared), np.uint64
    )
    left_sketches = sketches(*elements[:, :left])
    right_sketches = sketches(*elements[:, -right:])
    estimates = sketch.similarity(
        left_sketches, right_sketches, np.full(trials, left), np.full(trials, right)
    )
    assert abs(
        estimates.mean() - jaccard
    ) < 0.01 and estimates.min() > sketch.least_estimate(jaccard)
    equal_bands = (
        (left_sketches == right_sketches).reshape(trials, sketch.bands, -1).all(axis=2)
    )
    assert equal_bands.mean() > 0.9 * jaccard**sketch.rows_per_band or jaccard < 0.8
    assert sketch.miss_probability(0.8) < 1e-6


def generate_near_duplicate_corpus(rng: random.Random) -> dict[int, str]:
    """Generate clusters near the similarity threshold, a long transitive chain, and non-duplicates sharing boilerplate."""
    original = generate_text(rng, 100)
    boilerplate = generate_text(rng, 80)
    chain_words = generate_text(rng, 600).split()
    texts = [original] * 30 + [
        replace_random_words(rng, original, rng.randrange(1, 9)) for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(6, 30))}" for _ in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 9)]
    texts += [generate_text(rng, rng.randrange(8)) for _ in range(40)]
    return dict(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(2),
        SimilarityConfig(5, tile_size=7),
        SimilarityConfig(3, 90, crowd_size=10**6),
    ],
)
def test_components_match_brute_force(spark, no_broadcasts, similarity):
    texts = generate_near_duplicate_corpus(random.Random(similarity.shingle_words))
    expected = brute_force.near_duplicates(
        texts, similarity.shingle_words, similarity.min_percent
    )
    assert_rows(
        find_near_duplicates(create_docs_df(spark, texts), similarity), expected
    )


def test_large_cluster_just_below_threshold_skips_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(7)
    probe_sizes = []
    links_in_tiles = near_duplicates._links_in_tiles

    def spy_links_in_tiles(tiled_df, similarity):
        probe_sizes.extend(
            row.n_shingles for row in tiled_df.filter("is_probe").collect()
        )
        return links_in_tiles(tiled_df, similarity)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_links_in_tiles)
    original = generate_text(rng, 200)
    excerpt = " ".join(original.split()[:140])
    texts = dict(
        enumerate(
            [
                original,
                excerpt,
                *(
                    replace_random_words(rng, original, n_edits)
                    for n_edits in [2, 17] * 150
                ),
            ]
        )
    )
    assert_rows(
        find_near_duplicates(create_docs_df(spark, texts), SimilarityConfig(2)),
        brute_force.near_duplicates(texts, 2, 80),
    )
    assert set(probe_sizes) == {len(excerpt.split()) - 1}


def test_threshold_boundary_short_texts_and_ascii_case_folding(spark):
    texts = ["a b c d e", "a b c d e f", "g h i j", "g h i j k"]
    texts += ["One", "oNE\n", "\xc9", "\xe9", "x y x y", "y x y", "", " ", None]
    rows = collect_sorted_rows(
        find_near_duplicates(create_docs_df(spark, texts), SimilarityConfig(2)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert [row[1] for row in sorted(rows)] == [4, 5, 3, 4, 1, 1, 1, 1, 2, 2, 0, 0, 0]
    assert [row[2] for row in sorted(rows)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        11,
        12,
    ]


def test_edge_case_rows(spark):
    rng = random.Random(6)
    long_text = generate_text(rng, 150_000)
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "a"), (3, "a"), (3, "b")]
    rows += [(4, long_text), (5, replace_random_words(rng, long_text, 500))]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_df(spark, DOCS_SCHEMA, [*rows, (6, None), (7, None)])
        )
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a"), (None, "a"), (3, "b"), (4, long_text), (6, None), (7, None)],
    )
    assert_columns_preserved(deduplicated_df)


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="would miss links"):
        SimilarityConfig(min_percent=50)
    assert SimilarityConfig(min_percent=50, sketch=SetSketch(bands=96, rows_per_band=3))


def test_empty_input(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", NEAR_DUPLICATE_CLASSES
    )
    assert_rows(
        near_duplicate_classes(spark, sample_dir),
        collect_sorted_rows(pa.table(expected)),
    )
