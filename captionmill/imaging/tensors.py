"""Preprocess RGB images into input tensors for a vision model."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TensorSpec:
    """Input size and per-channel normalisation parameters. The defaults match the CLIP family of image encoders."""

    size: int = 384
    means: tuple[float, float, float] = (0.48145466, 0.4578275, 0.40821073)
    deviations: tuple[float, float, float] = (0.26862954, 0.26130258, 0.27577711)


def to_tensor(image: np.ndarray, spec: TensorSpec) -> np.ndarray:
    """Resize to a square (horizontally, then vertically) and normalise. Return a ``3 x size x size`` float array."""
    height, width, _ = image.shape
    channels = np.ascontiguousarray(image.transpose(2, 0, 1), dtype=np.float32)
    horizontally_resized = _round_and_clip(
        channels @ _bicubic_weights(width, spec.size).T
    )
    tensor = _round_and_clip(_bicubic_weights(height, spec.size) @ horizontally_resized)
    for channel, mean, std in zip(tensor, spec.means, spec.deviations):
        channel -= 255 * mean
        channel *= 1 / (255 * std)
    return tensor


def _round_and_clip(values: np.ndarray) -> np.ndarray:
    return np.rint(values, out=values).clip(0, 255, out=values)


@functools.lru_cache(maxsize=128)
def _bicubic_weights(source_size: int, target_size: int) -> np.ndarray:
    """Return the ``target_size x source_size`` matrix that resamples one axis.

    Uses Keys' cubic kernel (a = -0.5), with its support widened when downsampling.
    """
    scale = source_size / target_size
    centres = (np.arange(target_size)[:, None] + 0.5) * scale
    x = np.abs(np.arange(source_size) + 0.5 - centres) / max(scale, 1.0)
    weights = np.select(
        [x < 1, x < 2],
        [1.5 * x**3 - 2.5 * x**2 + 1, -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2],
    )
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)
