"""Queries that run individual stages of the captioning pipeline on stored images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from captionmill.imaging.decoders import decode_with_pillow
from captionmill.imaging.models import PretrainedModel
from captionmill.operators import images
from captionmill.queries.inputs import load_phrase_captioner
from captionmill.sources.catalog import load_table


def _load_uploaded_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "upload_files").select(
        "request_id", "part_no", "content"
    )


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and pixel digest of each uploaded file, or its decode error."""
    decoded = images.inspect_images(_load_uploaded_images(spark, data_dir))
    return decoded.select(
        "request_id", "part_no", "error_kind", "width", "height", "rgb_sha256"
    )


def preprocess_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the model input tensor for each decodable upload."""
    tensors = images.summarise_tensors(_load_uploaded_images(spark, data_dir))
    return tensors.filter(col("error_kind").isNull()).drop("error_kind", "error_detail")


def generate_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caption every file in the worker caches."""
    entries = load_table(spark, data_dir, "image_cache").select(
        "cache_key", "instance", "content"
    )
    captions = images.generate_captions(entries, load_phrase_captioner(spark, data_dir))
    return captions.select(
        "cache_key", "instance", "phrase_id", "caption", "error_kind"
    )


def caption_with_pretrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caption every cached file with the default pretrained model. Executors need the ``pretrained`` extra."""
    entries = load_table(spark, data_dir, "image_cache").select(
        "cache_key", "instance", "content"
    )
    captions = images.generate_captions(
        entries, images.Captioner(PretrainedModel(), decode_with_pillow)
    )
    return captions.select("cache_key", "instance", "caption", "error_kind")
