"""The gap-weighted subsequence kernel (Lodhi et al., 2002) for words, and a support vector machine that uses it.

Two words are similar if they share a three-character subsequence, contiguous or not. Word boundaries count as
characters. Each skipped character applies a decay factor, so ``idiot`` remains similar to ``idxiot`` and ``idit``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from captionmill.llm.arrays import (
    GOLDEN_GAMMA,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from captionmill.llm.texts import to_code_points

GAP_DECAY = 0.6
MAX_SKIPPED = 3
# The normalised kernel is raised to this power, which makes it local enough to isolate a few words.
DEGREE = 3

# Each subsequence is packed into one integer sort key: word index, character hash and skip count.
_HASH_BITS, _SKIP_BITS = 44, 2
_INDEX_BITS = 17
_WORDS_PER_BATCH = 1024


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's L2-normalised sparse feature vector, as word indices, subsequence hashes and weights."""
    code_points, offsets = to_code_points(words)
    padded = np.concatenate([[0], code_points, np.zeros(MAX_SKIPPED + 2)]).astype(
        np.uint64
    )
    word_idx = parent_indices(np.diff(offsets))
    remaining_chars = offsets[word_idx + 1] - np.arange(len(word_idx))
    word_bits = word_idx.view(np.uint64) << np.uint64(_HASH_BITS + _SKIP_BITS)
    packed = []
    for last in range(2, MAX_SKIPPED + 3):
        starts = np.flatnonzero(remaining_chars >= last)
        outer = padded[starts] << np.uint64(42) | padded[starts + last]
        tag = word_bits[starts] | np.uint64(last - 2)
        for middle in range(1, last):
            hashes = (outer | padded[starts + middle] << np.uint64(21)) * np.uint64(
                GOLDEN_GAMMA
            ) >> np.uint64(64 - _HASH_BITS)
            packed.append(hashes << np.uint64(_SKIP_BITS) | tag)
    sorted_keys = np.sort(np.concatenate(packed)).view(np.int64)
    features = sorted_keys >> _SKIP_BITS
    run_starts = np.flatnonzero(run_start_mask(features))
    weights = np.add.reduceat(
        (GAP_DECAY ** np.arange(MAX_SKIPPED + 1))[
            sorted_keys & ((1 << _SKIP_BITS) - 1)
        ],
        run_starts,
    )
    features = features[run_starts]
    word_idx = features >> _HASH_BITS
    return (
        word_idx,
        features & ((1 << _HASH_BITS) - 1),
        weights / np.sqrt(np.bincount(word_idx, weights * weights))[word_idx],
    )


class SubsequenceKernel:
    """Computes the kernel between words and fixed ``landmarks``, using an inverted index of the landmark features."""

    def __init__(self, landmarks: tuple[str, ...]):
        self.size = len(landmarks)
        landmark_idx, features, weights = _extract_features(
            pa.array(landmarks, pa.string())
        )
        order = np.argsort(features)
        self._landmark = landmark_idx[order]
        self._feature = features[order]
        self._weight = weights[order]
        self._slots = np.searchsorted(
            self._feature >> (_HASH_BITS - _INDEX_BITS),
            np.arange((1 << _INDEX_BITS) + 1),
        )
        self._slot_sizes = np.diff(self._slots).astype(np.int32)

    def times(self, words: pa.Array, right: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix (one row per word, one column per landmark) by ``right``."""
        starts = range(0, max(len(words), 1), _WORDS_PER_BATCH)
        return np.concatenate(
            [
                self._values(words[start : start + _WORDS_PER_BATCH]) @ right
                for start in starts
            ]
        )

    def _values(self, words: pa.Array) -> np.ndarray:
        word_idx, features, weights = _extract_features(words)
        slots = features >> (_HASH_BITS - _INDEX_BITS)
        hits = np.flatnonzero(self._slot_sizes[slots])
        sizes = self._slot_sizes[slots[hits]]
        query_idx = np.repeat(hits, sizes)
        posting_idx = concat_ranges(self._slots[slots[hits]], sizes)
        products = (
            weights[query_idx]
            * self._weight[posting_idx]
            * (features[query_idx] == self._feature[posting_idx])
        )
        cosines = np.bincount(
            word_idx[query_idx] * self.size + self._landmark[posting_idx],
            products,
            len(words) * self.size,
        )
        values = cosines.astype(np.float64)
        for _ in range(DEGREE - 1):
            values *= cosines
        return values.reshape(len(words), self.size)


@dataclass(frozen=True, eq=False)
class KernelMachine:
    """Kernel SVM. A word's margin is the dot product of its ``landmarks`` kernel values and ``weights``, plus ``bias``."""

    landmarks: tuple[str, ...]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        landmarks: list[str],
        words: list[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> KernelMachine:
        """Minimise the squared hinge loss over the Nyström features of ``words`` using Newton's method."""
        kernel = SubsequenceKernel(tuple(landmarks))
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel.times(pa.array(landmarks, pa.string()), np.eye(len(landmarks)))
        )
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = np.column_stack(
            [kernel.times(pa.array(words, pa.string()), whitening), np.ones(len(words))]
        )

        def loss(coef: np.ndarray) -> float:
            return (
                coef @ coef
                + sample_weights @ np.maximum(1 - labels * (features @ coef), 0) ** 2
            )

        coef = np.zeros(features.shape[1])
        for _ in range(30):
            support = labels * (features @ coef) < 1
            weighted = features[support].T * sample_weights[support]
            target = np.linalg.solve(
                weighted @ features[support] + np.eye(len(coef)),
                weighted @ labels[support],
            )
            next_coef = min((coef + (target - coef) / 2**n for n in range(6)), key=loss)
            if loss(next_coef) > loss(coef) * (1 - 1e-4):
                break
            coef = next_coef
        return cls(tuple(landmarks), whitening @ coef[:-1], float(coef[-1]))
