import random

import duckdb
import pyarrow as pa
import pytest

from captionmill.llm.quality import (
    extract_domain,
    fit_beta_prior,
    evaluate_quality,
    compute_text_stats,
)
from captionmill.llm.queries import document_quality
from captionmill.llm.queries_sql import DOCUMENT_QUALITY
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.tables import create_df

DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_stats_match_brute_force(spark):
    rng = random.Random(7)
    fragments = [
        "a",
        "b",
        "a b c",
        "#",
        "<|>",
        "\N{SUNRISE}",
        "\xa0",
        "\x1f",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        "x\nx\r\nx\n\n\n",
        "ab c d a bc d",
        generate_text(rng, 200_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    stats_df = compute_text_stats(
        create_df(
            spark,
            DOCS_WITH_SOURCE_SCHEMA,
            [(n, text, None) for n, text in enumerate(texts)],
        )
    )
    expected = [(n, *brute_force.text_counts(text)) for n, text in enumerate(texts)]
    assert_rows(stats_df.select("doc_id", *COUNT_COLUMNS), expected)
    assert "Python" not in stats_df._jdf.queryExecution().executedPlan().toString()


def test_host_filter_rejects_spam_host_but_not_low_volume_host(spark):
    valid_text = generate_text(random.Random(1), 60)
    host_counts = {
        "farm": (5, 45),
        "unlucky": (1, 2),
        None: (1, 30),
        **{f"site{n}": (27, 3) for n in range(12)},
    }
    rows = [
        (0, text, host)
        for host, (n_valid, n_spam) in host_counts.items()
        for text in [valid_text] * n_valid + ["buy now"] * n_spam
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(create_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows))
    )
    assert (
        quality_df.count() == len(rows)
        and not quality_df.filter("base_failed AND kept").count()
    )
    assert dict(
        collect_sorted_rows(quality_df.filter("NOT base_failed"), "host", "kept")
    ) == {host: host != "farm" for host in host_counts}
    rates = dict(collect_sorted_rows(quality_df, "host", "host_failure_rate"))
    assert (
        rates[None] is None
        and rates["site0"] < rates["unlucky"] < 0.5 < rates["farm"] < 0.9
    )


def test_base_rule_boundaries(spark):
    unique_words = [f"w{n}" for n in range(50)]
    word_lists = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["a"] * 25,
        unique_words[:24] + ["a"] * 26,
    ]
    quality_df = evaluate_quality(
        create_df(
            spark,
            DOCS_WITH_SOURCE_SCHEMA,
            [(n or None, " ".join(words), None) for n, words in enumerate(word_lists)],
        )
    )
    assert dict(collect_sorted_rows(quality_df, "doc_id", "kept")) == {
        None: False,
        1: True,
        2: True,
        3: False,
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    host_counts = [
        (
            n_docs := rng.randint(1, 80),
            rng.binomialvariate(n_docs, rng.betavariate(3, 12)),
        )
        for _ in range(60_000)
    ]
    assert fit_beta_prior(
        create_df(spark, "documents bigint, failures bigint", host_counts)
    ) == pytest.approx((3, 12), rel=0.12)


def test_extracts_domain_from_url(spark):
    urls = [
        "https://WWW.Example.org:8080/a?b",
        "http://me@news.example.org",
        "no url",
        None,
    ]
    domains_df = create_df(spark, "url string", [(url,) for url in urls]).select(
        extract_domain("url")
    )
    assert [row[0] for row in domains_df.collect()] == [
        "example.org",
        "news.example.org",
        None,
        None,
    ]


def test_empty_input(spark):
    assert (
        evaluate_quality(create_df(spark, DOCS_WITH_SOURCE_SCHEMA, [])).collect() == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    documents = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    assert_rows(
        document_quality(spark, sample_dir),
        collect_sorted_rows(pa.table(documents.query("documents", DOCUMENT_QUALITY))),
    )
