"""SetSketch (Ertl, VLDB 2021): one-byte registers that are mergeable like HyperLogLog and support LSH like MinHash.

Each element generates an ascending sequence of exponentially spaced points and assigns them to random registers. Each
register stores the truncated logarithm of the minimum point assigned to it.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np

from captionmill.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices

# With these parameters, 256 register values cover cardinalities from 1 to 100 million.
_BASE = 1.1
_RATE = 20

_SETS_PER_BATCH = 256
_REGISTER_BITS = np.uint64(24)


@dataclass(frozen=True)
class SetSketch:
    """LSH band configuration of a sketch. The default false negative rate is 1 in 2 million at similarity 0.8."""

    bands: int = 48
    rows_per_band: int = 6

    @property
    def size(self) -> int:
        return self.bands * self.rows_per_band

    def miss_probability(self, similarity: float) -> float:
        """Return an upper bound on the probability that two sets with this Jaccard similarity share no band."""
        return (1 - similarity**self.rows_per_band) ** self.bands

    def registers(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers per list of 64-bit ``elements``. An empty set has all-zero registers."""
        minima = np.full((len(offsets) - 1, self.size), np.inf)
        for start in range(0, len(minima), _SETS_PER_BATCH):
            bounds = offsets[start : start + _SETS_PER_BATCH + 1]
            self._lower(
                minima[start : start + _SETS_PER_BATCH],
                elements[bounds[0] : bounds[-1]],
                np.diff(bounds),
            )
        levels = np.floor(1 - np.log(minima / (self.size * _RATE)) / math.log(_BASE))
        return np.clip(levels, 0, 255).astype(np.uint8)

    def _lower(
        self, minima: np.ndarray, elements: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Update ``minima`` in place, sampling points per element until they are too large to affect its set."""
        set_idx = parent_indices(sizes)
        last_points = np.zeros(len(elements))
        n_draws = 0
        while len(elements):
            steps = np.arange(n_draws, n_draws + max(1, n_draws // 2), dtype=np.uint64)
            hashes = mix64(elements + (steps * np.uint64(GOLDEN_GAMMA))[:, None])
            uniform = ((hashes >> _REGISTER_BITS).view(np.int64) + 0.5) / 2.0 ** (
                64 - int(_REGISTER_BITS)
            )
            points = last_points - np.cumsum(np.log(uniform), axis=0)
            low_bits = hashes & np.uint64((1 << int(_REGISTER_BITS)) - 1)
            register_idx = ((low_bits * np.uint64(self.size)) >> _REGISTER_BITS).view(
                np.int64
            )
            np.minimum.at(
                minima.reshape(-1),
                (set_idx * self.size + register_idx).ravel(),
                points.ravel(),
            )
            active = points[-1] < minima.max(axis=1)[set_idx]
            elements = elements[active]
            set_idx = set_idx[active]
            last_points = points[-1][active]
            n_draws = n_draws + len(steps)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def share_a_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of sketches matches on all registers of at least one band."""
        matches = (left == right).reshape(-1, self.bands, self.rows_per_band)
        return functools.reduce(np.logical_and, np.moveaxis(matches, 2, 0)).any(axis=1)

    def similarity(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum likelihood estimate of Jaccard similarity for each pair of sketches, given the set sizes.

        The likelihood is based on the number of registers in which each side is greater. The log-likelihood is concave,
        so ternary search finds the maximum.
        """
        n_greater = np.count_nonzero(left > right, axis=1)
        n_less = np.count_nonzero(left < right, axis=1)
        left_fraction = n_left / (n_left + n_right)

        def prob_greater(size_fraction: np.ndarray, jaccard: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * jaccard, 1e-12
            )
            return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / math.log(
                _BASE
            )

        def log_likelihood(jaccard: np.ndarray) -> np.ndarray:
            p_greater = prob_greater(left_fraction, jaccard)
            p_less = prob_greater(1 - left_fraction, jaccard)
            n_equal = self.size - n_greater - n_less
            return (
                n_greater * np.log(p_greater)
                + n_less * np.log(p_less)
                + n_equal * np.log1p(-p_greater - p_less)
            )

        low = np.zeros(len(left_fraction))
        high = np.minimum(n_left, n_right) / np.maximum(n_left, n_right)
        for _ in range(16):
            third = (high - low) / 3
            is_increasing = log_likelihood(low + third) < log_likelihood(high - third)
            low = low + third * is_increasing
            high = high - third * ~is_increasing
        return (low + high) / 2

    def least_estimate(self, similarity: float) -> float:
        """Return ``similarity`` minus six standard errors. About 1 in 10 million estimates falls below this bound."""
        return similarity - 6 * math.sqrt(
            (similarity * (1 - similarity) + 4 / self.size) / self.size
        )
