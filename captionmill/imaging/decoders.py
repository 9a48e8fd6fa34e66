"""Image decoders. Each converts file bytes to a ``height x width x 3`` uint8 RGB array and raises on invalid input."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
from numpy.lib.stride_tricks import as_strided

Decoder = Callable[[bytes], np.ndarray]

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PNG_PALETTE_TYPE = 3

# Decompress rows in bands, so memory use scales with the actual data rather than the size declared in the header.
_BAND_BYTES = 16 * 1024 * 1024
_BAND_ROWS = 1024
# One vectorised diagonal step costs about as much as processing this many bytes in a Python loop.
_BYTES_PER_STEP = 64


def decode_with_pillow(data: bytes) -> np.ndarray:
    """Decode JPEG, GIF or any other format Pillow supports. Pillow must be installed on the executors."""
    from PIL import Image

    with Image.open(io.BytesIO(data)) as image:
        return np.asarray(image.convert("RGB"))


def decode_png(data: bytes) -> np.ndarray:
    """Decode a complete 8-bit, non-interlaced PNG with NumPy as the only dependency. Alpha is dropped, not blended."""
    chunks = _parse_png_chunks(data)
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if (
        bit_depth != 8
        or colour_type not in PNG_SAMPLES
        or any(methods)
        or not width * height
    ):
        raise ValueError("unsupported PNG header")
    samples = PNG_SAMPLES[colour_type]
    bands = []
    for scanlines in _inflate(chunks.get(b"IDAT", b""), height, 1 + width * samples):
        bands.append(
            _unfilter(
                scanlines,
                bands[-1][-1] if bands else np.zeros(width * samples, np.uint8),
                samples,
            )
        )
    pixels = (np.concatenate(bands) if len(bands) > 1 else bands[0]).reshape(
        height, width, samples
    )
    if colour_type == PNG_PALETTE_TYPE:
        palette = np.frombuffer(chunks.get(b"PLTE", b""), np.uint8).reshape(-1, 3)
        try:
            return palette.take(pixels[..., 0], axis=0)
        except IndexError:
            raise ValueError("PNG palette is too short") from None
    if samples >= 3:
        return pixels[..., :3]
    rgb = np.empty((height, width, 3), np.uint8)
    rgb[..., 0] = rgb[..., 1] = rgb[..., 2] = pixels[..., 0]
    return rgb


def _parse_png_chunks(data: bytes) -> dict[bytes, bytearray]:
    """Validate the PNG signature and chunk CRCs, and return the concatenated payloads by chunk type."""
    if not data.startswith(PNG_SIGNATURE + b"\x00\x00\x00\x0dIHDR"):
        raise ValueError("not a PNG file")
    chunks: dict[bytes, bytearray] = {}
    start = len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        end = start + 8 + int.from_bytes(data[start : start + 4], "big")
        if data[end : end + 4] != zlib.crc32(data[start + 4 : end]).to_bytes(4, "big"):
            raise ValueError("PNG file is cut off or damaged")
        chunks.setdefault(data[start + 4 : start + 8], bytearray()).extend(
            data[start + 8 : end]
        )
        start = end + 4
    return chunks


def _inflate(compressed: bytes, height: int, line_bytes: int) -> Iterator[np.ndarray]:
    decompressor = zlib.decompressobj()
    band_rows = min(max(1, _BAND_BYTES // line_bytes), _BAND_ROWS)
    for start_row in range(0, height, band_rows):
        expected_bytes = min(band_rows, height - start_row) * line_bytes
        raw = decompressor.decompress(compressed, expected_bytes)
        compressed = decompressor.unconsumed_tail
        if len(raw) != expected_bytes:
            raise ValueError("PNG data is shorter than its header says")
        yield np.frombuffer(raw, np.uint8).reshape(-1, line_bytes)
    if decompressor.decompress(compressed, 1) or not decompressor.eof:
        raise ValueError("PNG data does not end where its header says")


def _unfilter(scanlines: np.ndarray, above: np.ndarray, samples: int) -> np.ndarray:
    """Reverse the PNG filter (None, Sub, Up, Average or Paeth) specified by each scanline's first byte."""
    filter_types = scanlines[:, 0]
    rows = scanlines[:, 1:]
    bytewise_filters = filter_types.tobytes().translate(None, b"\0\1\2")
    if bytewise_filters and max(bytewise_filters) > 4:
        raise ValueError("unknown PNG row filter")
    loop_bytes = len(bytewise_filters) * rows.shape[1]
    diagonal_steps = len(rows) + rows.shape[1] // samples
    unfilter_fn = (
        _unfilter_diagonals
        if loop_bytes > _BYTES_PER_STEP * diagonal_steps
        else _unfilter_rows
    )
    return unfilter_fn(filter_types, rows.copy(), above, samples)


def _unfilter_diagonals(
    filter_types: np.ndarray, rows: np.ndarray, above: np.ndarray, samples: int
) -> np.ndarray:
    """Unfilter one anti-diagonal per vectorised step, since a pixel depends only on those above and to its left."""
    height = len(rows)
    width = rows.shape[1] // samples
    diagonals = np.zeros((height + width + 1, height + 1, samples), np.int16)
    diag_stride, row_stride, sample_stride = diagonals.strides
    pixels = as_strided(
        diagonals[1:],
        (height + 1, width, samples),
        (diag_stride + row_stride, diag_stride, sample_stride),
    )
    pixels[0], pixels[1:] = above.reshape(width, samples), rows.reshape(
        height, width, samples
    )
    filter_masks = [
        (filter_types == filter_type).repeat(samples).reshape(height, samples)
        for filter_type in range(1, 5)
    ]
    for step in range(2, len(diagonals)):
        top = max(0, step - 1 - width)
        bottom = min(height, step - 1)
        left = diagonals[step - 1, top + 1 : bottom + 1]
        up = diagonals[step - 1, top:bottom]
        up_left = diagonals[step - 2, top:bottom]
        current = diagonals[step, top + 1 : bottom + 1]
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        for mask, prediction in zip(filter_masks, (left, up, (left + up) >> 1, paeth)):
            current += mask[top:bottom] * prediction
        current &= 255
    return pixels[1:].astype(np.uint8).reshape(height, -1)


def _unfilter_rows(
    filter_types: np.ndarray, rows: np.ndarray, above: np.ndarray, samples: int
) -> np.ndarray:
    """Unfilter row by row. This is faster for small images and those with few Average or Paeth rows."""
    for filter_type, row in zip(filter_types.tolist(), rows):
        if filter_type == 1:
            row[:] = row.reshape(-1, samples).cumsum(axis=0, dtype=np.uint8).ravel()
        elif filter_type == 2:
            row += above
        elif filter_type in (3, 4):
            predict = _average_predictor if filter_type == 3 else _paeth
            line = [0] * samples + row.tolist()
            prev_line = [0] * samples + above.tolist()
            for i in range(samples, len(line)):
                line[i] = (
                    line[i]
                    + predict(line[i - samples], prev_line[i], prev_line[i - samples])
                ) & 255
            row[:] = line[samples:]
        above = row
    return rows


def _average_predictor(left: int, up: int, _up_left: int) -> int:
    return (left + up) // 2


def _paeth(left: int, up: int, up_left: int) -> int:
    dist_left = abs(up - up_left)
    dist_up = abs(left - up_left)
    dist_up_left = abs(left + up - 2 * up_left)
    if dist_left <= dist_up and dist_left <= dist_up_left:
        return left
    return up if dist_up <= dist_up_left else up_left
