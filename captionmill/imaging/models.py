"""Captioning models.

A model object is a lightweight, hashable reference to its weights. It is serialised with each task and loaded once
per Python worker, so the weights are never transferred through Spark.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import SparkSession

from captionmill.sources import files


class CaptionPrediction(NamedTuple):
    """A model's raw output; ``phrase_id`` is set by models that choose from a fixed list."""

    text: str
    phrase_id: int | None = None


PredictFn = Callable[[Sequence[np.ndarray]], Sequence[CaptionPrediction]]


class CaptionModel(Protocol):
    """Interface for captioning models.

    A model may also define ``pictures_per_task``, the number of images it can caption in about a minute.
    """

    def load(self) -> PredictFn:
        """Load the weights and return a function that predicts one caption per RGB image in a batch."""


@functools.lru_cache(maxsize=2)
def load_once(model: CaptionModel) -> PredictFn:
    """Load a model and cache it in the Python worker, which Spark reuses across tasks."""
    return model.load()


@dataclass(frozen=True)
class PhraseModel:
    """A lightweight model for trial runs: a linear classifier over a pixel grid that selects a phrase from a list.

    ``path`` is a Parquet table of ``phrase_id``, ``phrase``, ``bias`` and ``weights``. Scores are exact integers and
    ties are broken by lowest id, so captions do not depend on batching.
    """

    path: str
    grid: int = 4
    # Gives instances with the same path separate cache entries, since the model may have been retrained in between.
    version: uuid.UUID = field(default_factory=uuid.uuid4)
    pictures_per_task: int = 100_000

    @classmethod
    def stored_at(cls, spark: SparkSession, path: str) -> PhraseModel:
        files.require_exists(spark, path, "phrase model")
        return cls(files.qualify_path(spark, path))

    def load(self) -> PredictFn:
        table = files.read_parquet_in_task(self.path).sort_by("phrase_id").to_pydict()
        phrases = [
            CaptionPrediction(*pair)
            for pair in zip(table["phrase"], table["phrase_id"])
        ]
        weights = np.array(table["weights"], np.int64)
        bias = np.array(table["bias"], np.int64)
        # Matrix multiplication is much faster in float64, and stays exact unless the weights are very large.
        exact_dtype = (
            np.float64 if 255 * np.abs(weights, dtype=float).sum() < 2**52 else np.int64
        )
        transposed_weights = np.ascontiguousarray(weights.T, exact_dtype)
        centres = 2 * np.arange(self.grid) + 1

        @functools.lru_cache(maxsize=1024)
        def get_grid_indices(shape: tuple[int, ...]) -> tuple[np.ndarray, ...]:
            axes = [
                *(centres * size // (2 * self.grid) for size in shape[:2]),
                *map(np.arange, shape[2:]),
            ]
            return tuple(
                indices.ravel() for indices in np.meshgrid(*axes, indexing="ij")
            )

        def predict(images: Sequence[np.ndarray]) -> list[CaptionPrediction]:
            features = np.array(
                [image[get_grid_indices(image.shape)] for image in images]
            ).astype(np.int64)
            scores = (features.astype(exact_dtype) @ transposed_weights).astype(
                np.int64
            ) + bias
            return [
                phrases[best_index] for best_index in scores.argmax(axis=1).tolist()
            ]

        return predict


@dataclass(frozen=True)
class PretrainedModel:
    """A ``transformers`` image-to-text model, such as BLIP, run with beam search and no prompt.

    ``name`` is a model id or a directory accessible to all executors. The job fails, with no fallback model, unless
    ``torch`` and ``transformers`` are installed on the executors. ``threads`` should equal ``spark.task.cpus``.
    """

    name: str = "Salesforce/blip-image-captioning-base"
    beams: int = 4
    max_tokens: int = 50
    device: str = "cpu"
    threads: int = 1

    def load(self) -> PredictFn:
        try:
            import torch
            from transformers import AutoModelForImageTextToText, AutoProcessor
        except ImportError as error:
            raise ImportError(
                "PretrainedModel needs torch and transformers on every executor"
            ) from error

        torch.set_num_threads(self.threads)
        processor = AutoProcessor.from_pretrained(self.name)
        model = (
            AutoModelForImageTextToText.from_pretrained(self.name)
            .to(self.device)
            .eval()
        )

        def predict(images: Sequence[np.ndarray]) -> list[CaptionPrediction]:
            batch = processor(
                images=list(images),
                input_data_format="channels_last",
                return_tensors="pt",
            )
            with torch.inference_mode():
                output_ids = model.generate(
                    **batch.to(self.device),
                    num_beams=self.beams,
                    max_length=self.max_tokens,
                )
            return [
                CaptionPrediction(text)
                for text in processor.batch_decode(output_ids, skip_special_tokens=True)
            ]

        return predict
