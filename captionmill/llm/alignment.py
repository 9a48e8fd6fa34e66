"""Batched Smith-Waterman local alignment of word sequences, with a cheap upper bound on the alignment score."""

from __future__ import annotations

import numpy as np

from captionmill.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell packs its score into the high bits and the alignment's start index in the passage into these low bits.
_ORIGIN_BITS = 32

# Passages per batch and hash width, chosen so that a batch's word-pair lookup tables fit in the CPU cache.
_TABLES_AT_ONCE, _CODE_BITS = 16, 15
# Item hashes are gathered in rows of this size, which is much faster than gathering them individually.
_ROW_CODES = 8


def align(
    items: np.ndarray,
    item_offsets: np.ndarray,
    passages: np.ndarray,
    passage_offsets: np.ndarray,
) -> np.ndarray:
    """Return a ``(score, start, stop)`` row per item-passage pair: the best local score and its passage word span."""
    item_lengths = np.diff(item_offsets)
    passage_lengths = np.diff(passage_offsets)
    result = np.zeros((len(item_lengths), 3), np.int64)
    for length in np.unique(item_lengths):
        pairs = np.flatnonzero(item_lengths == length)
        valid_mask = (
            np.arange(passage_lengths[pairs].max()) < passage_lengths[pairs, None]
        )
        padded = np.zeros(valid_mask.shape, passages.dtype)
        padded[valid_mask] = passages[
            concat_ranges(passage_offsets[pairs], passage_lengths[pairs])
        ]
        result[pairs] = _align_rows(
            items[item_offsets[pairs, None] + np.arange(length)], padded, valid_mask
        )
    return result


def _align_rows(
    items: np.ndarray, passages: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Fill the DP matrices row by row. The gap penalty is linear, so a cumulative maximum resolves a whole row."""
    scale = 1 << _ORIGIN_BITS
    pairs = np.arange(len(items))
    zero_score_row = np.arange(passages.shape[1] + 1)
    gap_penalties = zero_score_row * GAP * scale
    row = np.tile(zero_score_row, (len(items), 1))
    best = np.zeros(len(items), np.int64)
    stop = np.zeros(len(items), np.int64)
    for words in items.T:
        diagonal = row[:, :-1] + np.where(
            valid_mask & (passages == words[:, None]), MATCH * scale, MISMATCH * scale
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] + GAP * scale), zero_score_row[1:]
        )
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        best_col = row.argmax(axis=1)
        improved = row[pairs, best_col] >> _ORIGIN_BITS > best >> _ORIGIN_BITS
        best[improved], stop[improved] = (
            row[pairs, best_col][improved],
            best_col[improved],
        )
    return np.column_stack([best >> _ORIGIN_BITS, best % scale, stop])


def hash_word_pairs(words: np.ndarray) -> list[np.ndarray]:
    """Return two arrays of short nonzero hashes, pairing each hashed word with the words one and two positions back."""
    scaled = words * np.uint64(GOLDEN_GAMMA)
    shift = np.uint64(64 - _CODE_BITS)
    return [
        np.maximum(((np.roll(scaled, lag) + words) >> shift).astype(np.uint16), 1)
        for lag in (1, 2)
    ]


class ScoreUpperBound:
    """Upper bound on the alignment score of an item and a passage, computed with two lookups per item word.

    After the first match, a match adds 2 if it directly follows the previous one in both sequences, 1 if at most one
    word separates them in each sequence, and nothing otherwise. Only nearby word pairs shared by both texts can
    therefore increase the score. Hash collisions can only raise the bound.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        self._row_counts = -(-lengths // _ROW_CODES)
        self._first_rows = lengths_to_offsets(self._row_counts)[:-1]
        hashes = np.zeros((2, self._row_counts.sum() * _ROW_CODES), np.uint16)
        hashes[:, concat_ranges(self._first_rows * _ROW_CODES, lengths)] = (
            hash_word_pairs(words)
        )
        self._codes = [lag_hashes.reshape(-1, _ROW_CODES) for lag_hashes in hashes]

    def __call__(
        self,
        hashes: list[np.ndarray],
        starts: np.ndarray,
        stops: np.ndarray,
        items: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Bound each passage's score against its items. ``starts`` and ``stops`` index ``hash_word_pairs`` output."""
        bounds = np.empty(len(items), np.int64)
        for i in range(0, len(starts), _TABLES_AT_ONCE):
            batch = slice(i, i + _TABLES_AT_ONCE)
            batch_offsets = offsets[i : i + _TABLES_AT_ONCE + 1]
            lengths = stops[batch] - starts[batch]
            item_slice = slice(batch_offsets[0], batch_offsets[-1])
            gains = np.zeros(len(lengths) << _CODE_BITS, np.uint8)
            bases = np.arange(len(lengths)) << _CODE_BITS
            positions = concat_ranges(starts[batch], lengths)
            word_bases = np.repeat(bases, lengths)
            gains[word_bases + hashes[1][positions]] = MATCH + GAP
            gains[word_bases + hashes[0][positions]] = MATCH
            bounds[item_slice] = MATCH + self._total(
                gains, np.repeat(bases, np.diff(batch_offsets)), items[item_slice]
            )
        return bounds

    def _total(
        self, gains: np.ndarray, bases: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        counts = self._row_counts[items]
        rows = concat_ranges(self._first_rows[items], counts)
        word_bases = np.repeat(bases, counts * _ROW_CODES)
        adjacent, gapped = (
            gains.take(word_bases + hashes.take(rows, axis=0).ravel())
            for hashes in self._codes
        )
        best = np.maximum(adjacent, (gapped > 0) * np.uint8(MATCH + GAP))
        return np.add.reduceat(
            best, lengths_to_offsets(counts)[:-1] * _ROW_CODES, dtype=np.int32
        )
