"""Re-Pair grammar compression (Larsson and Moffat, 2000) of a sequence of ids, with random access.

Re-Pair repeatedly replaces the most frequent adjacent pair with a new symbol. Here, each pass replaces every occurrence
that is more frequent than the two pairs it overlaps, so only a few passes are needed. Compression stops when no pair is
frequent enough for a rule. An infrequent pair can never become frequent, so it is pruned from later passes.
"""

from __future__ import annotations

import functools
import struct
from dataclasses import dataclass

import numpy as np

from captionmill.llm.arrays import lengths_to_offsets, concat_ranges, find_true_runs

# Storing a rule costs three symbols, so it must replace more than three pairs to save space.
MIN_PAIR_FREQUENCY = 4

_PACKED_HEADER = struct.Struct("<IB")


@dataclass(frozen=True, eq=False)
class Grammar:
    """Symbols below ``alphabet`` are terminal ids. ``alphabet + n`` expands to ``rules[n]``, covering ``lengths[n]`` ids."""

    alphabet: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        sequence = ids.astype(np.int32)
        alphabet_size = int(ids.max(initial=0)) + 1
        rules = [np.zeros((0, 2), np.int32)]
        lengths = np.ones(alphabet_size, np.int32)
        # Positions of both symbols of each candidate pair. Replacing a pair leaves a gap at its right position.
        left = np.arange(len(sequence) - 1)
        right = left + 1
        while len(left) >= MIN_PAIR_FREQUENCY:
            overlaps = np.append(right[:-1] == left[1:], False)
            selected, rule_ids, pairs, active = _find_replacements(
                sequence.take(left), sequence.take(right), overlaps, len(lengths)
            )
            sequence[left.take(selected)] = len(lengths) + rule_ids
            sequence[right.take(selected)] = -1
            overlapping = selected.compress(overlaps.take(selected))
            left[overlapping + 1] = left.take(overlapping)
            left = left.take(active)
            right = right.take(active)
            rules.append(pairs)
            lengths = np.concatenate(
                [lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]]
            )
        return cls(
            alphabet_size,
            np.concatenate(rules),
            lengths[alphabet_size:],
            sequence.compress(sequence >= 0),
        )

    @functools.cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.alphabet, np.int32), self.lengths])

    @functools.cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths[self.sequence])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids from ``start`` to ``stop``, expanding only the symbols that overlap that range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        base = self._offsets[first]
        ids = np.empty(self._offsets[last] - base, np.int32)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - base
        while len(symbols):
            ids[positions] = symbols
            rule_idx = np.flatnonzero(symbols >= self.alphabet)
            (left, right), positions = (
                self.rules.take(symbols[rule_idx] - self.alphabet, axis=0).T,
                positions[rule_idx],
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths[left]]
            )
        return ids[start - base : stop - base]


def _find_replacements(
    left: np.ndarray, right: np.ndarray, overlaps: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, ...]:
    """Select the (``left``, ``right``) pairs to replace in one pass; ``overlaps`` marks those that overlap the next.

    Returns the non-overlapping indices to replace, the new rule id for each, the symbol pair of each new rule, and the
    indices that remain candidates for later passes.
    """
    keys = np.multiply(left, n_symbols, dtype=np.int64)
    keys += right
    # Pairs overlap within a run of one symbol, so skip every other one. A unique key excludes it from the counts.
    starts, stops = find_true_runs(overlaps[:-1] & (keys[:-1] == keys[1:]))
    skips_per_run = (stops - starts + 1) // 2
    skipped = np.repeat(starts + 1, skips_per_run) + 2 * concat_ranges(0, skips_per_run)
    keys[skipped] = n_symbols * n_symbols + np.arange(len(skipped))
    keys, order = _sort_with_indices(keys, n_symbols * n_symbols + len(skipped))
    # After sorting, a pair is frequent if the same key appears MIN_PAIR_FREQUENCY - 1 positions later.
    run_starts, match_stops = find_true_runs(
        keys[: 1 - MIN_PAIR_FREQUENCY] == keys[MIN_PAIR_FREQUENCY - 1 :]
    )
    counts = match_stops - run_starts + MIN_PAIR_FREQUENCY - 1

    # Break ties with a hash shared by all occurrences of a pair, so that duplicate passages get the same rules.
    by_rank = np.argsort(counts << 32 | run_starts * 0x9E3779B1 & 0xFFFFFFFF)
    ranks_and_gaps = np.zeros(2 * len(run_starts) + 1, np.int32)
    ranks_and_gaps[2 * by_rank + 1] = np.arange(1, len(run_starts) + 1)
    bounds = np.concatenate(
        [[0], np.column_stack([run_starts, run_starts + counts]).ravel(), [len(keys)]]
    )
    rank = np.empty(len(keys), np.int32)
    rank[order] = np.repeat(ranks_and_gaps, np.diff(bounds))

    is_local_max = rank > 0
    is_local_max[1:] &= (rank[1:] > rank[:-1]) | ~overlaps[:-1]
    is_local_max[:-1] &= (rank[:-1] > rank[1:]) | ~overlaps[:-1]

    candidates = np.flatnonzero(is_local_max)
    pair_ids = rank.take(candidates) - 1
    is_frequent = np.bincount(pair_ids, minlength=len(run_starts)) >= MIN_PAIR_FREQUENCY
    accepted = np.flatnonzero(is_frequent.take(pair_ids))
    pairs = np.column_stack(
        np.divmod(keys[run_starts[by_rank[is_frequent]]], n_symbols)
    ).astype(np.int32)
    selected = candidates.take(accepted)
    active = rank > 0
    active[skipped] = active[skipped - 1]
    active[selected] = False
    return (
        selected,
        (np.cumsum(is_frequent, dtype=np.int32) - 1).take(pair_ids.take(accepted)),
        pairs,
        np.flatnonzero(active),
    )


def _sort_with_indices(keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ``keys`` and their original indices. If both fit in one integer, pack them for a much faster sort."""
    index_bits = len(keys).bit_length()
    if limit.bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    keys <<= index_bits
    keys |= np.arange(len(keys))
    keys.sort()
    order = keys & ((1 << index_bits) - 1)
    keys >>= index_bits
    return keys, order


def pack(values: np.ndarray) -> bytes:
    """Bit-pack non-negative integers at the minimum bit width: a count and width header, then one plane per bit."""
    values, width = values.ravel(), int(values.max(initial=0)).bit_length()
    planes = (np.packbits(values & (1 << bit) != 0).tobytes() for bit in range(width))
    return b"".join([_PACKED_HEADER.pack(len(values), width), *planes])


def unpack(packed: bytes) -> np.ndarray:
    count, width = _PACKED_HEADER.unpack_from(packed)
    planes = np.frombuffer(packed, np.uint8, offset=_PACKED_HEADER.size).reshape(
        width, (count + 7) // 8
    )
    value_bytes = np.zeros((4, count), np.uint8)
    for bit, plane in enumerate(planes):
        value_bytes[bit // 8] |= np.unpackbits(plane, count=count) * np.uint8(
            1 << bit % 8
        )
    return np.ascontiguousarray(value_bytes.T).view("<i4").ravel()
