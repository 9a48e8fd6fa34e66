import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from captionmill.llm.queries import token_file_index
from captionmill.llm.re_pair import MIN_PAIR_FREQUENCY, Grammar, pack, unpack
from captionmill.llm.token_files import (
    DEFAULT_TOKENIZER,
    TokenEncoder,
    read_token_files,
    write_token_files,
)
from captionmill.llm.vocabularies import read_vocabulary
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    read_column_by_key,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df

EDGE_CASE_FRAGMENTS = [
    *"ab.,'s 1\n\t\xa0\x85\xe9 　\x1c",
    "  ",
    "'ll",
    "<|endoftext|>",
    "\N{SUNRISE}",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_buffer(read_vocabulary(None, DEFAULT_TOKENIZER))


def build_expected_token_stream(tokenizer: Tokenizer, rows) -> list[tuple]:
    """Return ``(doc_id, start, n_tokens, ids)`` for each row. ``rows`` must already be in stream order."""
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (row[0], start, len(tokens), np.array(tokens, "<u4").tobytes())
        for row, start, tokens in zip(rows, starts, ids)
    ]


@given(
    st.lists(st.sampled_from([[0], [1], [1] * 7, [2, 3, 1], [5_000_000]]), max_size=80),
    st.data(),
)
@settings(deadline=None, max_examples=60)
def test_grammar_round_trips_any_slice(chunks, data):
    ids = np.array([symbol for chunk in chunks for symbol in chunk], np.int32)
    grammar = Grammar.of(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert len(grammar) == len(ids) and np.array_equal(
        grammar.expand(start, stop), ids[start:stop]
    )
    assert np.array_equal(unpack(pack(grammar.sequence)), grammar.sequence)


def test_repeated_pairs_become_nested_rules():
    grammar = Grammar.of(
        np.tile(np.random.default_rng(1).integers(0, 50_000, 500), 100)
    )
    assert (
        len(grammar.sequence) + 3 * len(grammar.rules) < 2000
        and grammar.lengths.max() >= 500
    )


def test_repeated_passage_compresses_to_one_symbol_in_mostly_unique_input():
    passage = np.arange(200)
    unique_ids = np.arange(200, 50_200)
    grammar = Grammar.of(
        np.concatenate(
            [chunk for filler in np.split(unique_ids, 5) for chunk in (filler, passage)]
        )
    )
    assert len(grammar.sequence) == len(
        unique_ids
    ) + 5 and grammar.lengths.max() == len(passage)


@given(
    st.lists(st.sampled_from([[0], [1], [2], [1] * 5, [2, 3, 1], [4, 4]]), max_size=120)
)
def test_remaining_pairs_are_below_min_frequency(chunks):
    grammar = Grammar.of(
        np.array([symbol for chunk in chunks for symbol in chunk], np.int32)
    )
    symbols = "".join(map(chr, grammar.sequence))
    assert all(
        symbols.count(symbols[n : n + 2]) < MIN_PAIR_FREQUENCY
        for n in range(len(symbols) - 1)
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_regardless_of_word_splitting(name):
    rng = random.Random(1)
    tokenizer_json = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], name), ""
    ).decode()
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(5000)
    ]
    reference = Tokenizer.from_str(tokenizer_json)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert TokenEncoder(tokenizer_json).encode(pa.array(texts)).to_pylist() == expected


def test_shards_across_partitions_form_one_stream_with_random_access(
    spark, library, tmp_path
):
    rng = random.Random(2)
    texts = {
        doc_id: generate_text(rng, rng.randrange(80))
        for doc_id in rng.sample(range(-2000, 2000), 400)
    }
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            create_docs_df(spark, texts),
            f"{tmp_path}/tokens",
            end_id=2,
            shard_bytes=4000,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    shards_df = spark.read.parquet(f"{tmp_path}/tokens/shards")
    expected = build_expected_token_stream(library, sorted(texts.items()))
    assert shards_df.count() > 2 * shards_df.select("part").distinct().count() > 2
    assert_rows(read_token_files(spark, f"{tmp_path}/tokens"), expected)
    expected_in_range = [row for row in expected if -90 <= row[0] <= 300]
    assert_rows(
        read_token_files(spark, f"{tmp_path}/tokens", (-90, 300)), expected_in_range
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_docs_df(spark, texts), f"{tmp_path}/tokens", end_id=2)


def test_token_files_handle_edge_case_rows(spark, library, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "b"),
        (4, generate_text(random.Random(1), 300_000)),
        (None, "a"),
        (None, "a"),
        (None, "z"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, [*reversed(rows), (3, "b"), (3, "a")])
    )
    write_token_files(docs_df, f"{tmp_path}/odd", end_id=2)
    assert_rows(
        read_token_files(spark, f"{tmp_path}/odd"),
        build_expected_token_stream(library, rows),
    )
    write_token_files(docs_df.limit(0), f"{tmp_path}/none", end_id=2)
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []


def test_token_file_index_matches_reference_on_sample_documents(
    spark, sample_dir, library
):
    stream = build_expected_token_stream(
        library, sorted(read_column_by_key(sample_dir, "documents", "text").items())
    )
    assert_rows(
        token_file_index(spark, sample_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in stream],
    )
