import random
import sys
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from captionmill.functions import clock, filenames, labels, text, urls
from tests import brute_force
from tests.tables import at, create_df


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to values and maps each input to its result."""

    def evaluate(column_fn, values, data_type="string"):
        df = create_df(spark, f"x {data_type}", [(value,) for value in values]).select(
            "x", column_fn(col("x")).alias("y")
        )
        return dict(zip(*df.toArrow().to_pydict().values()))

    return evaluate


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


def test_strip_text_and_is_blank(apply):
    pad = text.WHITESPACE
    zero_width_space = "\N{ZERO WIDTH SPACE}"
    expected = {
        f"{pad}a b{pad}": "a b",
        pad: "",
        "": "",
        zero_width_space: zero_width_space,
        None: None,
    }
    assert apply(text.strip_text, expected) == expected
    assert apply(text.is_blank, expected) == {
        value: not stripped for value, stripped in expected.items()
    }


def test_clean_caption(apply):
    expected = {
        " a dog,\non grass ": "a dog; on grass",
        "a\rb": "a\rb",
        "\n": "",
        None: None,
    }
    assert apply(text.clean_caption, expected) == expected


@pytest.mark.parametrize("decimals", [0, 2])
def test_format_fixed_point_rounds_exact_binary_value(apply, decimals):
    rng = random.Random(3)
    values = (
        [n / 1000 for n in range(-3000, 9000)]
        + [n + 0.5 for n in range(2000)]
        + [1e-9, 1234567890.125]
    )
    values += [rng.random() * 10 ** rng.randint(-4, 9) for _ in range(2000)]
    formatted = apply(lambda x: text.format_fixed_point(x, decimals), values, "double")
    assert formatted == {value: f"{value:.{decimals}f}" for value in values}


def test_extract_image_id(apply):
    expected = {
        "https://h/a/123_o.jpg": "123_o",
        "https://h/a/x.v2.PNG": "x.v2",
        "https://h/a/x.v2.jpg?s=1": "x",
        "https://h/a/x.tar.webp": "x",
        "https://h/a/x?s=1": "x?s=1",
        "https://h/get?f=a.b.gif": "get?f=a.b",
        "https://h/a%20b.jpeg": "a%20b",
        "https://h.example.com": "h",
        "a.b.jpg": "a",
        "https://h/a/": "",
        "https://h/.jpg": "",
        None: None,
    }
    assert apply(urls.extract_image_id, expected) == expected


def test_extract_image_id_matches_reference_on_random_strings(apply):
    rng = random.Random(5)
    tokens = [
        "/",
        ".",
        ".",
        "a",
        "\xe9",
        "\n",
        "?",
        "jpg",
        ".JPEG",
        ".gif",
        "\N{LINE SEPARATOR}",
    ]
    values = {"".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(5000)}
    assert apply(urls.extract_image_id, values) == {
        value: brute_force.get_url_stem(value) for value in values
    }


def test_url_host(apply):
    expected = {
        "HTTP://A.b:80/x": "a.b",
        "x://\xc9?q": "\xc9",
        "a://b://c": "b",
        "no-scheme/x": "",
        "s://": "",
    }
    assert apply(urls.url_host, expected) == expected


def test_cache_key_rejects_unknown_key_by(spark):
    with pytest.raises(ValueError, match="key_by"):
        urls.cache_key(lit("u"), lit("i"), "stem")


def test_allowed_extensions(apply):
    expected = {
        "a.JPG": True,
        "a.tar.png": True,
        ".png": True,
        "png": False,
        "a.gif": False,
        "a.jpg ": False,
    }
    assert apply(filenames.has_allowed_extension, expected) == expected
    only_gif = apply(
        lambda name: filenames.has_allowed_extension(name, ["GIF"]), expected
    )
    assert [name for name, allowed in only_gif.items() if allowed] == ["a.gif"]


def test_safe_filename_handles_unicode_and_is_idempotent(apply):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    names = [
        "a".join(characters[start : start + 40])
        for start in range(0, len(characters), 40)
    ]
    names += ["../my cat.JPG", ".png", "a \N{SUNRISE} b", "a ? b", "", None]
    expected = {name: brute_force.safe_name(name) for name in names}
    assert expected["../my cat.JPG"] == "my_cat.JPG"
    assert apply(filenames.safe_filename, names) == expected
    assert (
        apply(
            lambda name: filenames.safe_filename(filenames.safe_filename(name)), names
        )
        == expected
    )


def test_outcomes_and_display_states(apply):
    outcomes = {
        "URL Unavailable": "url_unavailable",
        "url unavailable": "success",
        "a sign that says ERROR": "other_error",
        "an error page": "success",
        "": "success",
        None: "other_error",
    }
    assert apply(labels.result_outcome, outcomes) == outcomes
    states = {
        "ERROR: x": "error",
        "ERROR_X": "caption",
        "": "processing",
        None: "processing",
    }
    assert apply(labels.display_state, states) == states


def test_bulk_labels_round_trip(apply):
    def format_and_parse(error_kind):
        return labels.parse_failure(
            labels.failure_label(error_kind, lit("X"), labels.BULK_LABELS)
        )

    assert apply(format_and_parse, labels.BULK_LABELS) == {
        kind: {"error_kind": kind, "detail": "X" if "%s" in label else ""}
        for kind, label in labels.BULK_LABELS.items()
    }


def test_threshold_band_ignores_floating_point_noise(apply):
    expected = {
        79.9999999: "red",
        79.99999: "green",
        80.0: "red",
        -5.0: "green",
        None: None,
    }
    assert apply(labels.threshold_band, expected, "double") == expected


def test_integer_division_is_exact_across_bigint_range(apply):
    values = [-(2**63), -16, -15, -1, 0, 1, 15, 16, 2**53 + 1, 2**63 - 1]
    assert apply(lambda n: clock.floor_div(n, 15), values, "bigint") == {
        n: n // 15 for n in values
    }
    assert apply(lambda n: clock.ceil_div(n, 15), values, "bigint") == {
        n: -(-n // 15) for n in values
    }


def test_periods_are_epoch_aligned_regardless_of_time_zone(apply):
    timestamps = [at(0), at(0.000001), at(3599)]
    hour = timedelta(hours=1)
    starts = apply(lambda ts: clock.period_start(ts, hour), timestamps, "timestamp")
    ends = apply(lambda ts: clock.period_end(ts, hour), timestamps, "timestamp")
    assert list(starts.values()) == [at(0)] * 3
    assert list(ends.values()) == [at(0), at(3600), at(3600)]
