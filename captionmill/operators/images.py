"""Decoding, preprocessing and captioning of a binary column ``content``.

Each operator is a single Python stage that replaces ``content`` with its output columns, so pixels and tensors
reach the JVM only when they are the output. A bad image fails only its own row: ``error_kind`` identifies the failed
step and ``error_detail`` holds the exception type.

Rows with a ``spooled_at`` path are read from that file just before processing, which keeps their bytes out of joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from captionmill.functions.text import clean_caption
from captionmill.imaging.decoders import Decoder, decode_png
from captionmill.imaging.models import CaptionModel, load_once
from captionmill.imaging.tensors import TensorSpec, to_tensor
from captionmill.operators.python_stage import (
    EXECUTION_INFO_TYPE,
    compute_columns,
    call_with_execution_info,
)
from captionmill.operators.sizing import in_tasks_of, use_all_cores
from captionmill.sources.folders import with_file_content

# Takes a batch of RGB images and returns one tuple of values per image.
ImageStage = Callable[[Sequence[np.ndarray]], Sequence[tuple]]

BATCH_SIZE = 32
# One to two minutes of work for a real model on one core, which caps the cost of a straggler or a retry.
IMAGES_PER_TASK = 64

_CAPTIONS_PER_OUTPUT_BATCH = 2048


@dataclass(frozen=True)
class Captioner:
    """Captioning configuration: the model, the image decoder and the inference batch size.

    ``pictures_per_task`` overrides the model attribute of the same name, which fast models should define.
    """

    model: CaptionModel
    decoder: Decoder = decode_png
    batch_size: int = BATCH_SIZE
    pictures_per_task: int | None = None

    @property
    def task_size(self) -> int:
        return self.pictures_per_task or getattr(
            self.model, "pictures_per_task", IMAGES_PER_TASK
        )


def map_images(
    images: DataFrame,
    load_stage: Callable[[], ImageStage],
    output_schema: str,
    decoder: Decoder = decode_png,
    batch_size: int = BATCH_SIZE,
    repartition: Callable[[DataFrame], DataFrame] = use_all_cores,
    deadline: float | None = None,
    rows_per_reply: int = 1,
) -> DataFrame:
    """Replace ``content`` with the ``output_schema`` columns that a stage computes from the decoded images.

    ``error_kind`` is ``empty_data``, ``undecodable``, ``stage_failed`` or null. A stage that cannot be loaded or a
    missing decoder library is not a row-level error and fails the job. With a ``deadline`` (a ``time.time()`` value),
    each row gets a ``stamp`` and tasks stop at the deadline with partial results; unprocessed rows have nulls in all
    other outputs. ``rows_per_reply`` is passed to ``compute_columns``.
    """
    nulls = (None,) * len(StructType.fromDDL(output_schema))

    def open_task() -> AbstractContextManager:
        get_stage = cache(load_stage)

        def process(contents: list[bytes | None]) -> list[tuple]:
            return _process_batch(decoder, get_stage(), nulls, contents)

        def process_with_deadline(contents: list[bytes | None]) -> list[tuple]:
            results, execution_info = call_with_execution_info(
                deadline, partial(process, contents)
            )
            return [
                (*values, execution_info)
                for values in results or [(None, None, *nulls)] * len(contents)
            ]

        return nullcontext(process if deadline is None else process_with_deadline)

    return compute_columns(
        (
            with_file_content(repartition(images.drop("content")))
            if "spooled_at" in images.columns
            else repartition(images)
        ),
        ["content"],
        f"error_kind string, error_detail string, {output_schema}"
        + ("" if deadline is None else f", stamp {EXECUTION_INFO_TYPE}"),
        open_task,
        batch_size,
        drop=["content"],
        rows_per_reply=rows_per_reply,
    )


def _process_batch(
    decoder: Decoder, stage: ImageStage, nulls: tuple, contents: list[bytes | None]
) -> list[tuple]:
    results = [("empty_data", "ValueError", *nulls)] * len(contents)
    images = {}
    for index, content in enumerate(contents):
        try:
            if content:
                images[index] = decoder(content)
        except ImportError:
            raise
        except Exception as error:
            results[index] = ("undecodable", type(error).__name__, *nulls)
    for index, result in zip(
        images, _run_stage(stage, nulls, list(images.values())), strict=True
    ):
        results[index] = result
    return results


def _run_stage(
    stage: ImageStage, nulls: tuple, images: list[np.ndarray]
) -> list[tuple]:
    """Run the stage on a batch; on failure, retry each image individually to isolate the failing ones."""
    try:
        return [(None, None, *values) for values in stage(images)] if images else []
    except Exception as error:
        if len(images) == 1:
            return [("stage_failed", type(error).__name__, *nulls)]
        return [
            result for image in images for result in _run_stage(stage, nulls, [image])
        ]


def _make_per_image_stage(
    func: Callable[[np.ndarray], tuple],
) -> Callable[[], ImageStage]:
    return lambda: lambda images: [func(image) for image in images]


def decode_images(images: DataFrame, decoder: Decoder = decode_png) -> DataFrame:
    """Decode each image into ``height``, ``width`` and ``rgb`` (row-major from the top, three bytes per pixel)."""
    stage = _make_per_image_stage(lambda image: (*image.shape[:2], image.tobytes()))
    return map_images(images, stage, "height int, width int, rgb binary", decoder)


def inspect_images(images: DataFrame, decoder: Decoder = decode_png) -> DataFrame:
    """Like ``decode_images``, but return the digest ``rgb_sha256`` instead of the pixel data."""
    stage = _make_per_image_stage(
        lambda image: (*image.shape[:2], hashlib.sha256(image.tobytes()).hexdigest())
    )
    return map_images(
        images, stage, "height int, width int, rgb_sha256 string", decoder
    )


def map_tensors(
    images: DataFrame,
    func: Callable[[np.ndarray], tuple],
    output_schema: str,
    spec: TensorSpec = TensorSpec(),
    decoder: Decoder = decode_png,
) -> DataFrame:
    """Convert each image to a channels-first tensor and apply ``func`` to it within the same task."""
    return map_images(
        images,
        _make_per_image_stage(lambda image: func(to_tensor(image, spec))),
        output_schema,
        decoder,
    )


def preprocess_images(
    images: DataFrame, spec: TensorSpec = TensorSpec(), decoder: Decoder = decode_png
) -> DataFrame:
    """Return each tensor flattened as ``pixel_values``. At 1.7 MB per row, prefer ``map_tensors`` unless storing it."""
    return map_tensors(
        images,
        lambda tensor: (tensor.ravel(),),
        "pixel_values array<float>",
        spec,
        decoder,
    )


def summarise_tensors(
    images: DataFrame, spec: TensorSpec = TensorSpec(), decoder: Decoder = decode_png
) -> DataFrame:
    """Return each tensor's element count, channel means, and five samples (``probes``) along each channel's diagonal."""
    diagonal = [min(quarter * spec.size // 4, spec.size - 1) for quarter in range(5)]

    def summarise(tensor: np.ndarray) -> tuple:
        return (
            tensor.size,
            tensor.mean(axis=(1, 2)).tolist(),
            tensor[:, diagonal, diagonal].ravel().tolist(),
        )

    output_schema = "n_values int, channel_means array<double>, probes array<double>"
    return map_tensors(images, summarise, output_schema, spec, decoder)


def generate_captions(
    images: DataFrame,
    captioner: Captioner,
    empty_kind: str = "caption",
    deadline: float | None = None,
) -> DataFrame:
    """Generate a cleaned ``caption`` for each image, along with the model's ``phrase_id``.

    ``error_kind`` is ``empty_kind`` for missing bytes and ``caption`` for any other failure. The images are counted
    first to size the tasks, so materialise downloads beforehand. ``deadline`` is passed to ``map_images``.
    """
    captioned = map_images(
        images,
        partial(load_once, captioner.model),
        "caption string, phrase_id bigint",
        captioner.decoder,
        captioner.batch_size,
        partial(in_tasks_of, rows_per_task=captioner.task_size),
        deadline,
        _CAPTIONS_PER_OUTPUT_BATCH,
    )
    error_kind = col("error_kind")
    return captioned.withColumns(
        {
            "caption": clean_caption("caption"),
            "error_kind": when(error_kind == "empty_data", empty_kind).when(
                error_kind.isNotNull(), "caption"
            ),
        }
    )
