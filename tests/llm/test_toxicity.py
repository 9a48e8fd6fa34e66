"""Tests for toxicity scoring. The insults and surrounding sentences are synthetic test data."""

import random
import statistics
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from captionmill.llm.queries import document_toxicity
from captionmill.llm.string_kernel import (
    DEGREE,
    GAP_DECAY,
    MAX_SKIPPED,
    SubsequenceKernel,
)
from captionmill.llm.toxicity import (
    sample_labelled_documents,
    extract_normalized_words,
    score_toxicity,
    train_toxicity_model,
)
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    read_column_by_key,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df

INSULTS = ["nitwit", "blockhead", "dunce"]
LABELLED_SCHEMA = "text string, toxic int"


def subsequence_weights(word: str) -> Counter:
    padded, weights = f"\0{word}\0", Counter()
    for first, second, third in combinations(range(len(padded)), 3):
        if third - first - 2 <= MAX_SKIPPED:
            weights[padded[first], padded[second], padded[third]] += GAP_DECAY ** (
                third - first - 2
            )
    return weights


def kernel(left: str, right: str) -> float:
    def dot(a: str, b: str) -> float:
        return sum(
            weight * subsequence_weights(b)[subsequence]
            for subsequence, weight in subsequence_weights(a).items()
        )

    return (dot(left, right) / (dot(left, left) * dot(right, right)) ** 0.5) ** DEGREE


@given(
    *[st.lists(st.text("ab\xe9", min_size=1, max_size=7), min_size=1, max_size=3)] * 2
)
def test_subsequence_kernel_matches_brute_force(words, landmarks):
    values = SubsequenceKernel(tuple(landmarks)).times(
        pa.array(words), np.eye(len(landmarks))
    )
    assert np.allclose(
        values, [[kernel(word, landmark) for landmark in landmarks] for word in words]
    )


def test_normalizes_obfuscated_words():
    words, offsets = extract_normalized_words(
        pa.array(["A d.u-N*c3e, or a b", "c d", "so D U N C E", None])
    )
    assert words.to_pylist() == ["a", "dunce", "or", "a", "b", "c", "d", "so", "dunce"]
    assert offsets.tolist() == [0, 5, 7, 9, 9]


@pytest.mark.parametrize(
    "separator",
    [",", ";", ":", "/", "\N{EM DASH}", "\xa0", "\N{IDEOGRAPHIC SPACE}", "\x0b"],
)
def test_splits_words_on_separators_and_rejoins_single_letters(separator):
    assert extract_normalized_words(pa.array([f"listen{separator}dunce"]))[
        0
    ].to_pylist() == ["listen", "dunce"]
    assert extract_normalized_words(pa.array([separator.join("dunce")]))[
        0
    ].to_pylist() == ["dunce"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic_rows = [
        (
            f"{generate_text(rng, 5)} {rng.choice(INSULTS)} {generate_text(rng, rng.randrange(30))}.",
            1,
        )
        for _ in range(200)
    ]
    clean_rows = [
        (f"{generate_text(rng, rng.randrange(5, 35))}.", 0) for _ in range(400)
    ]
    return train_toxicity_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*toxic_rows, *clean_rows, (None, 0), ("nitwit", None)],
        )
    )


def test_flags_obfuscated_insults_but_not_clean_text(spark, model):
    rng = random.Random(2)
    insult_variants = [*INSULTS, "NITWIT!!", "n.i.t.w.i.t", "d u n c e"]
    insult_variants += ["nitwiit", "blockxhead", "blokhead", "bl0ckhead", "dunnce"]
    texts = [
        f"{generate_text(rng, 6)} {word} {generate_text(rng, 6)}"
        for word in insult_variants
    ] + [generate_text(rng, 30) for _ in range(300)]
    flagged_df = score_toxicity(create_docs_df(spark, texts), model).filter(
        "score >= 0.5"
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(
        range(len(insult_variants))
    )


def test_score_toxicity_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text(random.Random(3), 200_000)} dunce nitwit dunce"
    long_word = "ka" * 200_000
    rows = [(1, None), (2, ""), (3, "1 + 1"), (4, long_word)]
    rows += [(None, "dunce"), (5, "dunce"), (5, "dunce"), (6, long_text)]
    scored_df = score_toxicity(
        with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows)), model
    )
    assert_rows(
        scored_df.selectExpr("doc_id", "score >= 0.5"),
        [(row[0], n >= 4) for n, row in enumerate(rows)],
    )
    assert (
        collect_sorted_rows(scored_df.filter("doc_id <= 3"), "score", "worst_word")
        == [(0.0, None)] * 3
    )
    assert (
        collect_sorted_rows(scored_df.filter("doc_id = 5"), "worst_word")
        == [("dunce",)] * 2
    )
    assert_columns_preserved(scored_df, "score")
    assert score_toxicity(create_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [("all is well", 0)], [("dunce", 1), ("dunce", 0)]]
)
def test_score_is_zero_when_training_data_has_no_toxic_signal(spark, rows):
    scored_df = score_toxicity(
        create_docs_df(spark, ["dunce"]),
        train_toxicity_model(create_df(spark, LABELLED_SCHEMA, rows)),
    )
    assert collect_sorted_rows(scored_df, "score", "worst_word") == [(0.0, None)]


def test_conflicting_labels_resolve_to_toxic_and_unlabelled_documents_are_dropped(
    spark,
):
    labels_df = create_df(
        spark,
        "doc_id bigint, toxic int",
        [(0, 0), (0, 1), (1, None), (2, 0), (None, 1), (9, 1)],
    )
    assert collect_sorted_rows(
        sample_labelled_documents(
            create_docs_df(spark, ["a", "b", "c", "d"]), labels_df
        )
    ) == [("a", 1), ("c", 0)]


def test_held_out_accuracy_on_sample_documents(spark, data_root):
    labels = read_column_by_key(str(data_root / "sf0.1"), "labels", "toxic")
    rows = document_toxicity(spark, str(data_root / "sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert statistics.mean(predicted for label, predicted in held_out if label) > 0.9
    assert (
        statistics.mean(predicted for label, predicted in held_out if not label) < 0.01
    )
