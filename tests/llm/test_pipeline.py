import random

import pytest

import corpus_pipeline
from captionmill.llm.queries import TABLE_SCHEMAS, load_table
from captionmill.llm.sentence_pieces import decode_pieces
from captionmill.llm.tables import keep
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import write_parquet


def write_corpus(data_dir, documents, benchmark) -> str:
    write_parquet(data_dir / "documents.parquet", TABLE_SCHEMAS["documents"], documents)
    write_parquet(data_dir / "benchmark.parquet", TABLE_SCHEMAS["benchmark"], benchmark)
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts, benchmark_item, passage = (
        {n: generate_text(rng, 200) for n in range(40)},
        generate_text(rng, 30),
        generate_text(rng, 60),
    )
    texts |= {
        40: None,
        41: "",
        42: "совсем другой язык",
        43: texts[0],
        44: replace_random_words(rng, texts[1], 1),
    }
    texts |= {
        45: f"{passage}.\n{generate_text(rng, 99)}",
        46: f"{passage}!\n{generate_text(rng, 99)}",
        47: passage[:300],
    }
    texts |= {
        48: f"{generate_text(rng, 99)} {replace_random_words(rng, benchmark_item, 3)}",
        49: generate_text(rng, 50_000),
        None: generate_text(rng, 50),
    }
    rows = [
        (doc_id, text, None if doc_id in (2, 42) else "aa", None, None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, [*rows, rows[3]], [(1, benchmark_item)])

    docs_df, removed_ids_by_stage = load_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == corpus_pipeline.COLUMNS
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = keep(stage(spark, with_conflicting_columns(docs_df), data_dir), name)
        removed_ids_by_stage[name] = input_ids - {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
    assert list(removed_ids_by_stage.values()) == [
        {40, 41, 42},
        {43, 44},
        {47},
        {48},
        set(),
    ]

    texts[46] = texts[46].removeprefix(passage)
    expected = [
        (doc_id, text, "aa", len(text), True)
        for doc_id, text in texts.items()
        if doc_id in input_ids
    ]
    assert_rows(
        decode_pieces(docs_df).select(
            "doc_id", "text", "lang", "n_chars", "round_trip"
        ),
        expected,
    )


@pytest.mark.parametrize("documents", [[], [(1, "just one", "en", "web", 8)]])
def test_end_to_end_on_empty_or_single_document_corpus(spark, tmp_path, documents):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents, []))
    assert collect_sorted_rows(result_df, *corpus_pipeline.COLUMNS) == documents
