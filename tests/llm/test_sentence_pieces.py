import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from captionmill.llm.piece_lattice import PieceLattice, suffix_array
from captionmill.llm.queries import piece_ids
from captionmill.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from captionmill.llm.vocabularies import read_vocabulary
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    read_column_by_key,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_vocabulary(None, DEFAULT_MODEL))


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(read_vocabulary(None, DEFAULT_MODEL))


@given(st.lists(st.sampled_from([1, 2, 300]), max_size=50), st.integers(1, 20))
def test_suffixes_are_sorted_to_the_given_depth(symbols, depth):
    prefixes = [
        symbols[start : start + depth]
        for start in suffix_array(np.array(symbols, np.uint16), depth)
    ]
    assert prefixes == sorted(
        symbols[start : start + depth] for start in range(len(symbols))
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text() | st.text("ae nt.=\n"), max_size=8))
def test_matches_sentencepiece_on_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_matches_sentencepiece_on_random_piece_sequences(codec, library):
    rng = random.Random(1)
    texts = [
        library.decode(rng.choices(range(259, len(library)), k=6))
        + " " * rng.randrange(40)
        for _ in range(5000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("ab", max_size=10), min_size=1, max_size=4))
def test_unigram_model_selects_highest_scoring_segmentation(words):
    scores = {
        "a": -3.0,
        "b": -2.5,
        "ab": -4.0,
        "ba": -3.5,
        "aab": -8.0,
        "abab": -6.0,
        "bb": -5.5,
    }

    def compute_best_score(word: str) -> float:
        path_scores = [
            score + compute_best_score(word[len(piece) :])
            for piece, score in scores.items()
            if word.startswith(piece)
        ]
        return max(path_scores, default=0)

    ids, _, offsets = PieceLattice(
        dict(enumerate(scores.items())), is_bpe=False
    ).segment(pa.array(words))
    for word, word_pieces in zip(
        words, np.split(np.array(list(scores))[ids], offsets[1:-1])
    ):
        assert "".join(word_pieces) == word and sum(
            scores[piece] for piece in word_pieces
        ) == compute_best_score(word)


def test_edge_case_rows_round_trip(spark, library):
    rows = [(1, None), (2, ""), (None, " a\0\n"), (3, "b"), (3, "b")]
    rows += [(4, generate_text(random.Random(1), 150_000)), (5, "a" * 30_000)]
    encoded_df = encode_pieces(
        with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))
    )
    assert_rows(
        encoded_df.select("doc_id", "ids"),
        [(doc_id, library.encode(text or "")) for doc_id, text in rows],
    )
    assert_rows(
        decode_pieces(encoded_df).select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_columns_preserved(encoded_df, "ids")
    assert decode_pieces(encode_pieces(create_docs_df(spark, []))).collect() == []


def test_decodes_null_special_and_invalid_ids(spark, library):
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [1, *library.encode("hi"), 2],
        [utf8_lead_byte_id],
        [*library.encode("a"), 10**6, None],
    ]
    decoded_df = decode_pieces(
        create_df(spark, "n int, ids array<int>", list(enumerate(id_lists)))
    )
    assert_rows(decoded_df.drop("ids"), enumerate(["", "hi", "�", "a ⁇  ⁇ "]))


def test_matches_sentencepiece_on_sample_documents(spark, sample_dir, library):
    expected_ids = {
        doc_id: library.encode(text)
        for doc_id, text in read_column_by_key(sample_dir, "documents", "text").items()
    }
    assert_rows(
        piece_ids(spark, sample_dir),
        [(doc_id, ids, len(ids), True) for doc_id, ids in expected_ids.items()],
    )
