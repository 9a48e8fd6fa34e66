"""Tests for image decoding, preprocessing and captioning. Corrupt inputs are synthetic and intentional."""

import contextlib
import struct
import sys
import zlib
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from captionmill.imaging import decoders
from captionmill.imaging.decoders import PNG_SAMPLES, PNG_SIGNATURE, decode_png
from captionmill.imaging.models import CaptionPrediction, PretrainedModel
from captionmill.imaging.tensors import TensorSpec, to_tensor
from captionmill.operators import images
from captionmill.operators.images import Captioner
from captionmill.sources.folders import read_image_files
from tests import brute_force
from tests.comparing import assert_rows, collect_sorted_rows
from tests.fakes import FakeCaptionModel, read_call_counts, encode_png, png_chunk, solid
from tests.tables import create_df

PALETTE = np.random.default_rng(1).integers(0, 256, (256, 3), np.uint8)


@given(
    st.data(),
    st.sampled_from(list(PNG_SAMPLES)),
    st.lists(st.integers(0, 4), min_size=1, max_size=5),
)
def test_png_round_trip(data, colour_type, filters):
    dimensions = st.integers(1, 6)
    samples = data.draw(
        arrays(
            np.uint8,
            st.tuples(dimensions, dimensions, st.just(PNG_SAMPLES[colour_type])),
        )
    )
    if colour_type == 3:
        encoded = encode_png(samples, 3, filters, PALETTE.tobytes())
        expected = PALETTE[samples[..., 0]]
    else:
        channels = [0, 1, 2] if colour_type in (2, 6) else [0, 0, 0]
        encoded = encode_png(samples, colour_type, filters)
        expected = samples[..., channels]
    assert np.array_equal(decode_png(encoded), expected)


@pytest.mark.parametrize("colour_type", [0, 2, 4, 6])
@pytest.mark.parametrize("shape", [(1, 1), (1, 9), (23, 1), (23, 17)])
def test_png_round_trip_with_diagonal_decoding_across_row_bands(
    monkeypatch, shape, colour_type
):
    monkeypatch.setattr(decoders, "_BYTES_PER_STEP", -1)
    monkeypatch.setattr(decoders, "_BAND_ROWS", 7)
    samples = np.random.default_rng(2).choice(
        [0, 1, 2, 128, 254, 255], (*shape, PNG_SAMPLES[colour_type])
    )
    expected = samples[..., [0, 1, 2] if colour_type in (2, 6) else [0, 0, 0]]
    assert np.array_equal(
        decode_png(encode_png(samples, colour_type, [4, 3, 4, 1, 2, 0])), expected
    )


def build_png(header: tuple, scanlines: bytes) -> bytes:
    chunks = {
        b"IHDR": struct.pack(">IIBBBBB", *header),
        b"IDAT": zlib.compress(scanlines, 1),
        b"IEND": b"",
    }
    return PNG_SIGNATURE + b"".join(png_chunk(*chunk) for chunk in chunks.items())


def test_large_paeth_filtered_png_uses_vectorised_decoding(monkeypatch):
    monkeypatch.delattr(decoders, "_paeth")
    image = decode_png(
        build_png(
            (1024, 768, 8, 2, 0, 0, 0),
            b"\4\7\7\7" + bytes(3069) + (b"\4" + bytes(3072)) * 767,
        )
    )
    assert image.shape == (768, 1024, 3) and (image == 7).all()


def test_decode_png_accepts_very_large_image():
    assert decode_png(
        build_png((15_000, 14_000, 8, 0, 0, 0, 0), bytes(15_001 * 14_000))
    ).shape == (14_000, 15_000, 3)


def test_decode_png_detects_truncation_and_bit_flip_at_every_offset():
    valid_png = solid(7)
    for i in range(len(valid_png)):
        for corrupt_png in (
            valid_png[:i],
            valid_png[:i] + bytes([valid_png[i] ^ 1]) + valid_png[i + 1 :],
        ):
            with pytest.raises(ValueError):
                decode_png(corrupt_png)


@pytest.mark.parametrize(
    ("header", "scanlines"),
    [
        pytest.param((1, 1, 16, 0, 0, 0, 0), b"\0\0\0", id="16 bits"),
        pytest.param((1, 1, 8, 0, 0, 0, 1), b"\0\0", id="interlaced"),
        pytest.param((0, 1, 8, 0, 0, 0, 0), b"\0", id="no width"),
        pytest.param((10**6, 10**6, 8, 0, 0, 0, 0), b"\0\0", id="huge"),
        pytest.param((1, 1, 8, 3, 0, 0, 0), b"\0\0", id="no palette"),
        pytest.param((1, 1, 8, 0, 0, 0, 0), b"\5\0", id="unknown filter"),
        pytest.param((1, 1, 8, 0, 0, 0, 0), b"\0\0\0", id="too much data"),
        pytest.param((1, 2, 8, 0, 0, 0, 0), b"\0\0", id="too little data"),
    ],
)
def test_decode_png_rejects_invalid_or_unsupported_data_in_well_formed_chunks(
    header, scanlines
):
    with pytest.raises(ValueError):
        decode_png(build_png(header, scanlines))


@pytest.mark.parametrize("shape", [(1, 1), (5, 3), (16, 16), (50, 7), (41, 90)])
def test_to_tensor_matches_reference_resize(shape):
    image = np.random.default_rng(4).integers(0, 256, (*shape, 3), np.uint8)
    tensor = to_tensor(image, TensorSpec(16, (0.1, 0.2, 0.3), (1.0, 0.5, 0.25)))
    expected = brute_force.image_to_tensor(image, 16, (0.1, 0.2, 0.3), (1.0, 0.5, 0.25))
    assert tensor.shape == (3, 16, 16)
    assert np.mean(np.isclose(tensor, expected, atol=1e-5)) > 0.99
    assert np.abs(tensor - expected).max() < 1.01 / 255 / 0.25


def test_preprocess_images_returns_flattened_tensor_column(spark):
    spec = TensorSpec(2, (0, 0, 0), (1, 1, 1))
    tensors_df = images.preprocess_images(
        create_df(spark, "id int, content binary", [(1, solid(255)), (2, b"?")]), spec
    )
    assert collect_sorted_rows(tensors_df, "id", "error_kind", "pixel_values") == [
        (1, None, [1.0] * 4 + [0.0] * 8),
        (2, "undecodable", None),
    ]


def test_image_files_are_decoded_by_content_not_extension(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a.jpg").write_bytes(solid(9))
    (tmp_path / "b 5%+.png").write_bytes(b"<html>")
    (tmp_path / "no bytes.png").write_bytes(b"")
    decoded_df = images.decode_images(read_image_files(spark, str(tmp_path)))
    assert_rows(
        decoded_df.select("error_kind", "width", "height", "rgb"),
        [
            (None, 3, 2, b"\x09\0\0" * 6),
            ("undecodable", None, None, None),
            ("empty_data", None, None, None),
        ],
    )


def test_decode_images_accepts_custom_decoder(spark):
    def decode_raw_rgb_row(data: bytes) -> np.ndarray:
        return np.frombuffer(data, np.uint8).reshape(1, -1, 3)

    decoded_df = images.decode_images(
        create_df(spark, "content binary", [(b"abcdef",)]), decode_raw_rgb_row
    )
    assert collect_sorted_rows(decoded_df, "width", "height", "rgb") == [
        (2, 1, b"abcdef")
    ]


def test_model_errors_are_isolated_per_image(spark):
    rows = [(1, solid(1)), (2, solid(13)), (3, solid(3)), (4, None), (5, b"?")]
    images_df = create_df(spark, "id int, content binary", rows * 100)
    captions_df = images.generate_captions(
        images_df, Captioner(FakeCaptionModel()), empty_kind="empty_data"
    )
    assert collect_sorted_rows(
        captions_df.distinct(), "id", "caption", "error_kind", "error_detail"
    ) == [
        (1, "shade 1", None, None),
        (2, None, "caption", "ArithmeticError"),
        (3, "shade 3", None, None),
        (4, None, "empty_data", "ValueError"),
        (5, None, "caption", "ValueError"),
    ]


def test_each_worker_loads_the_model_once(spark, tmp_path):
    model = FakeCaptionModel(str(tmp_path / "calls"))
    images_df = create_df(spark, "content binary", [(solid(1),)] * 400).repartition(40)
    assert (
        images.generate_captions(images_df, Captioner(model, batch_size=3)).count()
        == 400
    )
    load_counts = [
        n
        for line, n in read_call_counts(model.log).items()
        if line.startswith("loaded")
    ]
    assert set(load_counts) == {1} and len(load_counts) < 40


def test_generate_captions_sizes_partitions_by_image_count(spark):
    images_df = create_df(spark, "content binary", [(solid(1),)] * 600).coalesce(1)
    captions_df = images.generate_captions(
        images_df, Captioner(FakeCaptionModel(), pictures_per_task=20)
    )
    sizes = [
        size for _, size in captions_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sizes == pytest.approx([20] * 30, abs=2)


def test_missing_dependency_fails_job_instead_of_individual_rows(spark):
    def raise_import_error(_data: bytes) -> np.ndarray:
        raise ImportError("no such codec")

    with pytest.raises(PythonException, match="no such codec"):
        images.decode_images(
            create_df(spark, "content binary", [(b"x",)]), raise_import_error
        ).collect()


def test_pretrained_model_raises_when_torch_is_missing():
    with mock.patch.dict(sys.modules, {"torch": None}), pytest.raises(
        ImportError, match="on every executor"
    ):
        PretrainedModel().load()


def test_pretrained_model_uses_four_beam_search_without_prompt():
    transformers = mock.Mock()
    processor = transformers.AutoProcessor.from_pretrained.return_value
    processor.return_value.to.return_value = {"pixel_values": "pixels"}
    processor.batch_decode.return_value = ["a cat"]
    generate = (
        transformers.AutoModelForImageTextToText.from_pretrained().to().eval().generate
    )
    torch = SimpleNamespace(
        set_num_threads=lambda _: None, inference_mode=contextlib.nullcontext
    )

    with mock.patch.dict(sys.modules, {"torch": torch, "transformers": transformers}):
        assert PretrainedModel().load()([decode_png(solid(1))]) == [
            CaptionPrediction("a cat")
        ]
    generate.assert_called_once_with(pixel_values="pixels", num_beams=4, max_length=50)
    processor.batch_decode.assert_called_once_with(
        generate.return_value, skip_special_tokens=True
    )
