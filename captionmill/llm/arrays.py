"""NumPy helpers for ragged arrays, stored as a flat array of values plus list offsets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

# Polynomial hashes modulo 2**64 collide on some regular patterns of about 1,000 values, so long spans use BLAKE2b.
_MAX_POLYNOMIAL_LENGTH = 256


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any of ``keys`` differs from its previous value."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each list with ``ufunc``, returning ``fill_value`` for empty lists."""
    non_empty = offsets[:-1] < offsets[1:]
    result = np.full((len(non_empty), *values.shape[1:]), fill_value, values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class RollingHash:
    """Computes 64-bit hashes of arbitrary spans of an unsigned integer array, in constant time per short span."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._powers = np.full(len(values) + 1, GOLDEN_GAMMA, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash each span. Equal spans have equal hashes, regardless of their position or source array."""
        size, lengths = len(self._values), stops - starts
        shift = self._powers[size - starts] * np.uint64(
            pow(GOLDEN_GAMMA, -size, 1 << 64)
        )
        hashes = mix64(
            (self._sums[stops] - self._sums[starts]) * shift + lengths.astype(np.uint64)
        )
        for i in np.flatnonzero(lengths > _MAX_POLYNOMIAL_LENGTH):
            digest = hashlib.blake2b(
                self._values[starts[i] : stops[i]], digest_size=8
            ).digest()
            hashes[i] = int.from_bytes(digest, "little")
        return hashes
