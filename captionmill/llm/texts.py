"""Convert text batches to bytes, code points and words within a task. Null texts are always treated as empty."""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from captionmill.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    slice_by_size,
    to_list_array,
)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array from a byte buffer and its ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    """Convert each row of ``matrix`` to one binary value."""
    return from_bytes(
        matrix,
        np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize,
        pa.binary(),
    )


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the flattened words with per-text offsets."""
    data, offsets = to_bytes(texts)
    in_word = ~is_ascii_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return from_bytes(
        data[in_word], lengths_to_offsets(ends - starts + 1)
    ), np.searchsorted(starts, offsets)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` with per-text offsets. Each text is zero-terminated."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\0"
    )
    code_points = np.frombuffer(
        str(to_bytes(terminated)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(terminated).to_numpy())


def to_normalized_code_points(
    texts: pa.Array, keep_digits: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_code_points``, but lowercase letters and map non-letters to zero, optionally keeping digits."""
    code_points, offsets = to_code_points(texts)
    return _build_case_folding_table(keep_digits).take(code_points), offsets


@functools.cache
def _build_case_folding_table(keep_digits: bool) -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    keep_mask = (
        np.char.isalnum(characters) if keep_digits else np.char.isalpha(characters)
    )
    table = code_points * keep_mask
    for code_point in np.flatnonzero(keep_mask & np.char.isupper(characters)):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


class WordCache:
    """Memoizes an expensive per-word function in bounded memory.

    The cache is direct-mapped: each word hashes to one slot, and a full comparison detects collisions. Frequent words
    tend to appear first, so a slot keeps its first word, and a full cache evicts the newer half of its entries.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        max_bytes: int = 32 << 20,
        step_bytes: int = 1 << 17,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._step_bytes = step_bytes
        self._slots = np.full(max_bytes // 8, -1, np.int32)
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        encoded = pc.dictionary_encode(words)
        data, offsets = to_bytes(encoded.dictionary)
        slots = RollingHash(data)(offsets[:-1], offsets[1:]) % np.uint64(
            len(self._slots)
        )
        indices = self._slots[slots]
        cached_words = self._words.take(pa.array(indices, mask=indices < 0))
        is_miss = (
            pc.not_equal(cached_words, encoded.dictionary)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        new_words = encoded.dictionary.filter(is_miss)
        vacant_positions = np.flatnonzero(indices < 0)[::-1]
        indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._slots[slots[vacant_positions]] = indices[vacant_positions]

        batches = slice_by_size(
            pc.binary_length(new_words).to_numpy(), self._step_bytes
        )
        values = pa.concat_arrays(
            [self._values, *(self._compute(new_words[batch]) for batch in batches)]
        )
        self._words, self._values = pa.concat_arrays([self._words, new_words]), values
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
            self._slots[self._slots >= half] = -1
        return values.take(indices.take(encoded.indices.to_numpy()))


def encode_by_word(
    texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray], cache: WordCache
) -> pa.ListArray:
    """Split each text before the bytes flagged by ``boundary_fn``, encode the pieces via ``cache`` and concatenate."""
    data, offsets = to_bytes(texts)
    is_boundary = np.append(boundary_fn(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encodings = cache(from_bytes(data, boundaries))
    return to_list_array(
        encodings.values,
        encodings.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
    )
