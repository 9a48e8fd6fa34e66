"""Encode and decode documents with a SentencePiece model.

The ``sentencepiece`` library only loads the model and normalises text. Segmentation is done by ``piece_lattice``, which
produces the same token ids as the library. Models with user-defined symbols are not supported.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from captionmill.llm.arrays import lengths_to_offsets, to_list_array
from captionmill.llm.piece_lattice import UNKNOWN_PIECE, PieceLattice
from captionmill.llm.stages import Columns, add_columns, cache_per_worker, sanitize_text
from captionmill.llm.texts import WordCache, encode_by_word, from_bytes, to_bytes
from captionmill.llm.vocabularies import read_vocabulary
from captionmill.operators.sizing import use_all_cores

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and the decoded text of its unknown piece.
_SPACE, _UNKNOWN_TEXT = "▁", " ⁇ "


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Tokenise the full ``text`` into ``ids``. With ``verify``, add ``round_trip``: whether they decode to the same text.

    A round trip can fail because of model normalisation or U+2581, which SentencePiece treats as a space. Null text is
    treated as empty and yields no ids. Rows are encoded independently and are not deduplicated. Other columns pass
    through unless they share a name with an output column. Empty input produces empty output.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, PieceCodec, read_vocabulary(model_path, DEFAULT_MODEL)
    )

    def encode(texts: pa.Array) -> Columns:
        ids = get_codec().encode(texts)
        return (
            [ids, pc.equal(get_codec().decode(ids), texts.cast(pa.binary()))]
            if verify
            else [ids]
        )

    output_ddl = "ids array<int>" + (", round_trip boolean" if verify else "")
    return add_columns(use_all_cores(docs), [sanitize_text()], output_ddl, encode)


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into ``text``, replacing that column if it exists.

    Null is treated as an empty list. Control pieces decode to an empty string, out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    get_codec = cache_per_worker(
        df.sparkSession, PieceCodec, read_vocabulary(model_path, DEFAULT_MODEL)
    )

    def decode(ids: pa.Array) -> Columns:
        return [get_codec().decode(ids)]

    decoded = add_columns(df, [col("ids").cast("array<bigint>")], "text binary", decode)
    return decoded.withColumn("text", sanitize_text())


class PieceCodec:
    """Encodes and decodes batches of texts with the serialised ``model``."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        vocabulary, byte_ids, piece_bytes = {}, {}, []
        for piece_id in range(len(processor)):
            text = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte_ids[int(text[1:-1], 16)] = piece_id
                piece_bytes.append(bytes([int(text[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(
                    _UNKNOWN_TEXT.encode() * processor.is_unknown(piece_id)
                )
            else:
                piece_bytes.append(text.replace(_SPACE, " ").encode())
                if not processor.is_unused(piece_id):
                    vocabulary[piece_id] = text, processor.get_score(piece_id)
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._byte_ids = np.array(
            [byte_ids[byte] for byte in sorted(byte_ids)], np.int32
        )
        self._adds_space = processor.normalize("a").startswith(_SPACE)
        self._spans_words = any(
            re.search(f"[^{_SPACE}]{_SPACE}", text) for text, _ in vocabulary.values()
        )
        self._lattice = PieceLattice(
            vocabulary, is_bpe=not _is_unigram_model(processor)
        )
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = pa.array(
            [self._model.normalize(text) for text in texts.fill_null("").to_pylist()],
            pa.string(),
        )
        return encode_by_word(normalised, self._word_starts, self._memo)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark the start of each run of spaces. The mask is all false if any piece spans a word boundary."""
        is_space = np.zeros(len(data), bool)
        if not self._spans_words:
            first, second, third = _SPACE.encode()
            is_space[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_space[3:] &= ~is_space[:-3]
        return is_space

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words with byte fallback. Without byte pieces, each run of unknown characters becomes one unknown id."""
        pieces, first_code_points, offsets = self._lattice.segment(words)
        is_unknown = pieces == UNKNOWN_PIECE
        id_counts = np.ones(len(pieces), np.int64)
        if len(self._byte_ids):
            code_points = first_code_points[is_unknown]
            id_counts[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, "right"
            )
            fallback_ids = self._byte_ids[
                np.frombuffer(
                    code_points.tobytes().decode("utf-32-le").encode(), np.uint8
                )
            ]
        else:
            follows_unknown = np.concatenate([[False], is_unknown])
            follows_unknown[offsets] = False
            id_counts[is_unknown & follows_unknown[:-1]] = 0
            fallback_ids = self._model.unk_id()
        ids = np.repeat(pieces, id_counts)
        ids[ids == UNKNOWN_PIECE] = fallback_ids
        return to_list_array(ids, lengths_to_offsets(id_counts)[offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        pieces = ids.flatten().fill_null(UNKNOWN_PIECE).to_numpy()
        pieces = np.where(
            (pieces >= 0) & (pieces < len(self._spellings)),
            pieces,
            self._model.unk_id(),
        )
        data, offsets = to_bytes(self._spellings.take(pieces))
        texts = from_bytes(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
            pa.binary(),
        )
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


def _is_unigram_model(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model. The library does not expose the model type, but only unigram supports n-best encoding."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
