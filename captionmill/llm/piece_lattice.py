"""Vectorized SentencePiece segmentation using a suffix array.

The words are concatenated and indexed. A binary search for each vocabulary piece finds the range of suffixes that start
with it, and each occurrence becomes a lattice edge. Edges are sorted by position and relaxed for all words at once.

Relaxation depends on the model type. A unigram model keeps the highest-scoring path (Viterbi). A BPE model keeps the
one edge whose piece is *compatible* with the previous piece, meaning that BPE splits their concatenation into exactly
those two. A sequence is the BPE output if and only if all adjacent pairs are compatible, so merges never have to be
replayed on the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from captionmill.llm.arrays import GOLDEN_GAMMA, concat_ranges, run_start_mask
from captionmill.llm.texts import to_code_points

# Piece id for an out-of-vocabulary character. Any piece may follow it, as at the start of a word.
UNKNOWN_PIECE = -1

_SYMBOLS_PER_KEY = 4
_VERDICT_BITS = 21


class Segmentation(NamedTuple):
    """The flattened ``pieces`` of all words, the first code point of each piece, and per-word offsets."""

    pieces: np.ndarray
    first_codes: np.ndarray
    offsets: np.ndarray


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of positive 16-bit ``symbols`` by prefix doubling, sorted to ``depth`` symbols."""
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(_SYMBOLS_PER_KEY, np.uint16)]).astype(
        ">u2"
    )
    keys = np.ndarray(size, ">u8", padded, strides=(2,)).astype(np.uint64)
    prefix_len = _SYMBOLS_PER_KEY
    order = np.argsort(keys)
    while prefix_len < depth:
        rank = np.zeros(size + prefix_len, np.int64)
        rank[order] = np.cumsum(run_start_mask(keys[order]))
        keys = rank[:size] * (size + 1) + rank[prefix_len:]
        prefix_len = 2 * prefix_len
        order = np.argsort(keys)
    return order


class PieceLattice:
    """Segments words into the pieces of ``vocabulary``, which maps each id to a piece and its score."""

    def __init__(self, vocabulary: dict[int, tuple[str, float]], is_bpe: bool):
        self._is_bpe = is_bpe
        self._texts = {UNKNOWN_PIECE: ""} | {
            piece_id: text for piece_id, (text, _) in vocabulary.items()
        }
        self._score_of = dict(vocabulary.values())
        self._ids = np.array(list(vocabulary), np.int32)
        # The last element of these arrays holds the length and score of UNKNOWN_PIECE (index -1).
        self._lengths = np.ones(self._ids.max() + 2, np.int32)
        self._scores = np.full(len(self._lengths), min(self._score_of.values()) - 10)
        self._scores[self._ids] = [score for _, score in vocabulary.values()]

        codes, offsets = to_code_points(
            pa.array([text for text, _ in vocabulary.values()])
        )
        self._lengths[self._ids] = lengths = np.diff(offsets) - 1
        self._depth = int(lengths.max())
        alphabet = np.unique(codes[codes > 0])
        self._symbol_of = np.ones(alphabet.max() + 2, np.uint16)
        self._symbol_of[alphabet] = np.arange(len(alphabet)) + 2
        in_piece = np.arange(self._depth) < lengths[:, None]
        padded = np.zeros(in_piece.shape, np.uint16)
        padded[in_piece] = self._symbol_of[codes[concat_ranges(offsets[:-1], lengths)]]
        self._lowest, self._highest = self._as_strings(padded), self._as_strings(
            np.where(in_piece, padded, 0xFFFF)
        )
        order = np.argsort(self._lowest)
        self._ids, self._lowest, self._highest = (
            self._ids[order],
            self._lowest[order],
            self._highest[order],
        )
        self._verdicts = np.full(1 << _VERDICT_BITS, -1, np.int64)

    def _as_strings(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows, ">u2").view(f"S{2 * self._depth}").ravel()

    def segment(self, words: pa.Array) -> Segmentation:
        codes, offsets = to_code_points(words)
        start, piece = self._edges(self._symbol_of.take(codes, mode="clip"))
        stop = start + self._lengths[piece]

        # A position that no edge spans is a cut point: the paths on either side are independent.
        n_nodes = len(codes) + 1
        n_spanning = np.cumsum(
            np.bincount(start + 1, minlength=n_nodes)
            - np.bincount(stop, minlength=n_nodes)
        )
        is_cut = n_spanning == 0
        last_cut = np.maximum.accumulate(np.where(is_cut, np.arange(n_nodes), 0))
        position = stop - last_cut[start]
        order = np.argsort(
            position.astype(np.min_scalar_type(position.max(initial=0))), kind="stable"
        )
        start = start[order]
        stop = stop[order]
        piece = piece[order]

        last_piece = np.full(n_nodes, UNKNOWN_PIECE, np.int32)
        best_score = np.full(n_nodes, -np.inf)
        bounds = np.cumsum(np.bincount(position)).tolist()
        for step in map(slice, bounds, bounds[1:]):
            starts = start[step]
            stops = stop[step]
            pieces = piece[step]
            if self._is_bpe:
                selected = self._may_follow(
                    np.where(is_cut[starts], UNKNOWN_PIECE, last_piece[starts]), pieces
                )
            else:
                path_scores = (
                    np.where(is_cut[starts], 0, best_score[starts])
                    + self._scores[pieces]
                )
                np.maximum.at(best_score, stops, path_scores)
                selected = path_scores == best_score[stops]
            last_piece[stops[selected]] = pieces[selected]

        is_piece_end = is_cut.copy()
        cursors = np.flatnonzero(is_cut)[1:]
        while len(cursors):
            cursors = cursors - self._lengths[last_piece[cursors]]
            cursors = cursors[~is_cut[cursors]]
            is_piece_end[cursors] = True
        # Each offset marks the end of a word's null terminator, which is not a piece.
        is_piece_end[offsets] = False
        ends = np.flatnonzero(is_piece_end)
        pieces = last_piece[ends]
        return Segmentation(
            pieces, codes[ends - self._lengths[pieces]], np.searchsorted(ends, offsets)
        )

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of each piece match, adding ``UNKNOWN_PIECE`` where no one-character piece fits."""
        order = suffix_array(symbols, self._depth)
        padded = np.concatenate([symbols, np.zeros(self._depth, np.uint16)]).astype(
            ">u2"
        )
        suffixes = self._as_strings(sliding_window_view(padded, self._depth)[order])
        first_match = np.searchsorted(suffixes, self._lowest)
        counts = np.searchsorted(suffixes, self._highest, "right") - first_match
        start = order[concat_ranges(first_match, counts)]
        piece = np.repeat(self._ids, counts)
        is_unknown = np.ones(len(symbols), bool)
        is_unknown[start[self._lengths[piece] == 1]] = False
        unknown = np.flatnonzero(is_unknown)
        return np.concatenate([start, unknown]), np.concatenate(
            [piece, np.full(len(unknown), UNKNOWN_PIECE, np.int32)]
        )

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the BPE compatibility of each piece pair in a fixed-size cache, computing it on a miss."""
        keys = (left.astype(np.int64) + 1) * len(self._lengths) + right + 1
        slots = (
            keys.view(np.uint64) * np.uint64(GOLDEN_GAMMA)
            >> np.uint64(64 - _VERDICT_BITS)
        ).view(np.int64)
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            pairs = zip(
                *(side.tolist() for side in np.divmod(new_keys, len(self._lengths)))
            )
            is_compatible = np.array(
                [
                    self._stay_apart(self._texts[a - 1], self._texts[b - 1])
                    for a, b in pairs
                ]
            )
            entries[misses] = self._verdicts[slots[misses]] = (
                keys[misses] << 1 | is_compatible[inverse]
            )
        return entries & 1 == 1

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE on the concatenation (highest score first, leftmost on ties) yields just these pieces."""
        parts, scores = list(left + right), self._score_of
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in scores
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == [text for text in (left, right) if text]
