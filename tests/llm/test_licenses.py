import random
import re

import pytest

from captionmill.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from captionmill.llm.licenses import (
    MIN_WINDOW_SIMILARITY,
    ROWS_PER_BAND,
    compute_num_bands,
    scan_licenses,
)
from captionmill.llm.queries import document_licenses
from tests.comparing import assert_rows, collect_sorted_rows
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


def quoted_licenses(text: str) -> list[str]:
    """Return the licenses in ``text`` by computing exact containment for every template, without LSH retrieval."""

    def tokenize(value: str) -> list[str]:
        return re.findall(r"[^\W_]+", value.lower())

    tokens, licenses = tokenize(text), set()
    bigrams = set(zip(tokens, tokens[1:]))
    normalized_text = f" {' '.join(tokens)} "
    for template in DEFAULT_TEMPLATES:
        template_bigrams = set(
            zip(tokenize(template.text), tokenize(template.text)[1:])
        )
        if f" {' '.join(tokenize(template.key_phrase))} " in normalized_text and len(
            template_bigrams & bigrams
        ) >= 0.8 * len(template_bigrams):
            licenses.add(template.license)
    return sorted(licenses)


def test_num_bands_is_minimum_for_target_recall():
    band_miss_prob = 1 - MIN_WINDOW_SIMILARITY**ROWS_PER_BAND
    assert (
        band_miss_prob ** compute_num_bands(0.9999)
        <= 0.0001
        < band_miss_prob ** (compute_num_bands(0.9999) - 1)
    )


def test_retrieval_matches_brute_force_for_shifted_and_edited_notices(
    spark, monkeypatch
):
    monkeypatch.setattr("captionmill.llm.licenses._INDEX_ROWS_PER_PASS", 8000)
    rng = random.Random(5)
    notices = [
        replace_random_words(rng, template.text, n_edits)
        for template in DEFAULT_TEMPLATES
        for n_edits in (0, 0, 0, 1, 2)
    ]
    notices += ["ALL RIGHTS\nRESERVED"] * 200
    texts = [
        f"{generate_text(rng, rng.randrange(6))} {notice} {generate_text(rng, rng.randrange(6))}"
        for notice in notices
    ]
    licenses_by_id = dict(
        collect_sorted_rows(
            scan_licenses(create_docs_df(spark, texts)), "doc_id", "licenses"
        )
    )
    assert licenses_by_id == dict(enumerate(map(quoted_licenses, texts)))
    assert all(
        licenses_by_id[5 * n] == [template.license]
        for n, template in enumerate(DEFAULT_TEMPLATES)
    )


def test_custom_template_requires_word_proximity_and_valid_category(spark):
    template = LicenseTemplate(
        "Own", "permissive", "you may copy this text as you like", "copy this"
    )
    split_notice = (
        f"you may copy this text {generate_text(random.Random(1), 40)} text as you like"
    )
    texts = ["You may copy this text as you like!", split_notice]
    assert collect_sorted_rows(
        scan_licenses(create_docs_df(spark, texts), [template]), "doc_id", "licenses"
    ) == [(0, ["Own"]), (1, [])]
    with pytest.raises(ValueError, match="categories"):
        scan_licenses(
            create_docs_df(spark, texts), [template._replace(category="free")]
        )


def test_edge_case_rows(spark, no_broadcasts):
    mit = "Released under the MIT License."
    no_match = ([], None, None)
    two_notices = (
        f"{mit} {generate_text(random.Random(1), 100_000)} All rights reserved."
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "MIT"),
        (None, mit),
        (4, mit),
        (4, mit),
        (4, "other text here"),
        (5, two_notices),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))
    )
    mit_match = ["MIT"], "permissive", 1.0
    expected = [
        *[no_match] * 3,
        *[mit_match] * 3,
        no_match,
        (["All-Rights-Reserved", "MIT"], "reserved", 1.0),
    ]
    matches_df = scanned_df.select(
        "doc_id", "licenses", "license_category", "containment"
    )
    assert_rows(matches_df, [(row[0], *match) for row, match in zip(rows, expected)])
    assert_columns_preserved(scanned_df, "licenses")
    assert scan_licenses(create_docs_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = [
        (doc_id, quoted_licenses(text))
        for doc_id, text in read_column_by_key(sample_dir, "documents", "text").items()
    ]
    assert any(licenses for _, licenses in expected)
    assert_rows(
        document_licenses(spark, sample_dir).select("doc_id", "licenses"), expected
    )
