import random
import statistics

import pyarrow as pa
import pytest

from captionmill.llm.language import (
    LanguageIdentifier,
    identify_languages,
    train_language_model,
)
from captionmill.llm.queries import document_languages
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

# Three synthetic languages that share most of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su vo pa",
    "bb": "ka lo mi ne su ri zen",
    "cc": "ka lo mi ne su d\xfcl f\xe9",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(600)
    ]
    return train_language_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "aa"), ("123", "digits"), ("kalo", None)],
        )
    )


def test_scores_are_calibrated_on_single_words(model):
    rng = random.Random(2)
    labels = rng.choices(list(SYLLABLES), k=3000)
    words = pa.array([generate_text(rng, 1, SYLLABLES[lang]) for lang in labels])
    predicted, scores, rejected = LanguageIdentifier(model).predict(
        words, min_score=0.6
    )
    is_correct = predicted == labels
    assert (
        model.languages == ("aa", "bb", "cc")
        and abs(scores.mean() - is_correct.mean()) < 0.08
    )
    assert is_correct[rejected].mean() < 0.6 < 0.85 < is_correct[~rejected].mean()


def test_rejects_unknown_languages(spark, model):
    unknown_language_texts = [
        "Это совсем другой язык " * 20,
        "日本語の文章です",
        "which thought through tight twitchy ghosts " * 20,
    ]
    for row in identify_languages(
        create_docs_df(spark, unknown_language_texts), model
    ).collect():
        assert row.rejected and row.lang_pred in SYLLABLES and 0 < row.score <= 1


def test_edge_case_rows(spark, model):
    rng = random.Random(3)
    mostly_cc = f"{generate_text(rng, 2000, SYLLABLES['aa'])} {generate_text(rng, 200_000, SYLLABLES['cc'])}"
    uppercase = "RIZEN!! ZENRI!!"
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 ?! "),
        (None, uppercase),
        (4, uppercase),
        (4, uppercase),
        (5, mostly_cc),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows)), model
    )
    expected = [("und", True)] * 3 + [("bb", False)] * 3 + [("cc", False)]
    assert_rows(
        predictions_df.select("doc_id", "lang_pred", "rejected"),
        [(row[0], *e) for row, e in zip(rows, expected)],
    )
    assert (
        collect_sorted_rows(predictions_df.filter("lang_pred = 'und'"), "score")
        == [(0.0,)] * 3
    )
    assert_columns_preserved(predictions_df, "score", "rejected")
    assert identify_languages(create_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "language"),
    [([], "und"), ([("kalo", None)], "und"), ([("0" * 200 + "kalo", "aa")] * 9, "aa")],
)
def test_trains_on_empty_or_minimal_data(spark, rows, language):
    predictions_df = identify_languages(
        create_docs_df(spark, ["kalo", "7"]),
        train_language_model(create_df(spark, LABELLED_SCHEMA, rows)),
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (0, language, False),
        (1, "und", True),
    ]


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = read_column_by_key(sample_dir, "documents", "lang")
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert (
        statistics.mean(
            row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
        )
        > 0.98
    )
    assert statistics.mean(row.rejected for row in rows) < 0.005
