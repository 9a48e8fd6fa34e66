"""Fixed-depth suffix sorting using prefix-free parsing (Boucher et al., 2019).

A *trigger* is a byte string whose minimum rolling hash is at its first or last position. This depends only on the
string's content, so identical texts are parsed identically. Unlike requiring a zero hash, it also bounds the gap
between triggers. A *phrase* spans from one trigger through the next.

A *window* of ``depth`` bytes therefore consists of a phrase suffix and a prefix of the parse that follows. Two windows
are equal if and only if both parts are, so the sort orders of the dictionary's phrase suffixes and of the parse's
suffixes together order all windows. Equal windows belong to phrases with the same closing trigger, so phrases can be
partitioned by trigger and sorted independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from captionmill.llm.arrays import RollingHash, concat_ranges

_HASHED_BYTES = 4


class PhraseOccurrences(NamedTuple):
    """Phrase occurrences. Each covers the ``count`` windows from ``start`` whose first trigger is its closing trigger.

    That trigger begins ``lead`` bytes after ``start``. ``context`` is a fingerprint of all bytes in those windows.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    trigger: np.ndarray
    context: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    depth: int

    def __post_init__(self) -> None:
        if self.depth < 2 * _HASHED_BYTES:
            raise ValueError(f"repeats must be at least {2 * _HASHED_BYTES} bytes long")

    @property
    def trigger_bytes(self) -> int:
        """The maximum trigger length that guarantees a complete trigger in every window."""
        return (self.depth + _HASHED_BYTES + 1) // 2

    @property
    def max_gap(self) -> int:
        """The maximum distance between the starts of consecutive triggers."""
        return self.trigger_bytes - _HASHED_BYTES

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of every trigger in ``data``."""
        if len(data) < self.trigger_bytes:
            return np.zeros(0, np.int64)
        ngrams = np.ndarray(
            len(data) - _HASHED_BYTES + 1,
            "<u4",
            np.ascontiguousarray(data),
            strides=(1,),
        )
        hashes = ngrams * np.uint32(0x9E3779B1)
        rolling_min, width = hashes, 1
        while width <= self.max_gap:
            step = min(width, self.max_gap + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[self.max_gap :])
        )

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> PhraseOccurrences:
        """Parse the texts delimited by ``offsets``. Each window within a text maps to exactly one phrase occurrence."""
        triggers = self.triggers(data)
        text_idx = np.searchsorted(offsets, triggers, "right") - 1
        first = np.maximum(np.concatenate([[0], triggers + 1])[:-1], offsets[text_idx])
        last = np.minimum(triggers, offsets[text_idx + 1] - self.depth)
        triggers, text_idx, first, last = (
            values[first <= last] for values in (triggers, text_idx, first, last)
        )
        fingerprint = RollingHash(data)
        return PhraseOccurrences(
            text=text_idx,
            start=first - offsets[text_idx],
            count=last - first + 1,
            lead=triggers - first,
            trigger=fingerprint(triggers, triggers + self.trigger_bytes),
            context=fingerprint(first, last + self.depth),
        )

    def repeated_windows(
        self, data: np.ndarray, offsets: np.ndarray, lead: np.ndarray
    ) -> np.ndarray:
        """Given contexts in corpus order, return a mask with ``[n, k]`` set if window k of context n occurs earlier."""
        lengths = np.diff(offsets)
        trigger_col = self.max_gap - 1
        aligned = np.zeros((len(lead), trigger_col + self.depth), np.uint8)
        aligned.ravel()[
            concat_ranges(
                np.arange(len(lead)) * aligned.shape[1] + trigger_col - lead, lengths
            )
        ] = data
        dictionary = _SortedRows(aligned[:, :trigger_col][:, ::-1])
        parse = _SortedRows(aligned[:, trigger_col:])

        is_repeated = np.zeros((len(lead), self.max_gap), bool)
        for prefix_len in range(self.max_gap):
            window_idx = lead - prefix_len
            contexts = np.flatnonzero(
                (window_idx >= 0) & (window_idx + self.depth <= lengths)
            )
            rank = dictionary.ranks(contexts, prefix_len) * len(lead) + parse.ranks(
                contexts, self.depth - prefix_len
            )
            duplicates = np.delete(contexts, np.unique(rank, return_index=True)[1])
            is_repeated[duplicates, window_idx[duplicates]] = True
        return is_repeated


class _SortedRows:
    """The lexicographic order of a byte matrix's rows, with the longest common prefix (LCP) length of adjacent rows."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
        differs = np.diff(rows[order], axis=0) != 0
        self._shared = np.concatenate(
            [
                [rows.shape[1]],
                np.where(differs.any(1), differs.argmax(1), rows.shape[1]),
            ]
        )
        self._place = np.argsort(order)

    def ranks(self, row_indices: np.ndarray, prefix_len: int) -> np.ndarray:
        """Return the dense ranks of the given rows by their first ``prefix_len`` bytes."""
        return np.cumsum(self._shared < prefix_len)[self._place[row_indices]]
