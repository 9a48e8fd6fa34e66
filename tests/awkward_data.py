"""A small edge-case dataset with ties, nulls, duplicates, hot keys and boundary values.

All data is synthetic, including the deliberately corrupted images and malformed metric lines.
"""

from __future__ import annotations

import math
import random
from pathlib import Path

import numpy as np

from tests.fakes import encode_png
from tests.tables import BASE_TIME, at, write_parquet

MIB = 1024 * 1024
MACHINES = ["m1", "m2", "M3"]
SHARDS = [
    "B.parquet",
    "a [1] 50%+.parquet",
    "patch-10.parquet",
    "patch-9.parquet",
    "empty.parquet",
    "lost.parquet",
]
PADDING = ["", "", "", "", " ", "\t", "\x1f", "\x85", "\N{IDEOGRAPHIC SPACE}", "\r\n"]
EDGE_CASE_URLS = [
    "https://h.example/a/x.v2.PNG",
    "https://H.example/a/x.v2.jpg?s=1",
    "https://h.example:8/x.tar.webp",
    "https://h.example/get?f=a.b.gif",
    'https://h.example/a,"b"\\.jpeg',
    "https://h.example/two\nlines.jpg",
    "https://h.example/two\rlines.a.jpg",
    "https://h.example/album/",
    "https://h.example/.jpg",
    "https://h.example/..jpg",
    "https://h.example/x.y.g\N{LATIN SMALL LETTER DOTLESS I}f",
    "https://\N{LATIN CAPITAL LETTER E WITH ACUTE}.example#/\N{SUNRISE}.jpg",
    "https://h.example",
    "a.b.jpg",
    "#hash",
    "\N{ZERO WIDTH SPACE}",
]
URLS = (
    EDGE_CASE_URLS
    + [f"https://host{n % 4}.example/{2000 + n % 3}/{n}.jpg" for n in range(60)]
    + [f"https://host{n % 3}.example/{n}/original.jpg" for n in range(8)]
    + [f"https://host{n % 2}.example/{n}/cover.png" for n in range(8)]
)
RESULTS = [
    *["URL Unavailable"] * 8,
    *["a cat"] * 8,
    *[
        None,
        "",
        " padded ",
        "url unavailable",
        "a sign that says ERROR",
        'say "hi", \\ok',
        "a\r\nb",
        "c\rd\n",
    ],
    *[
        "ERROR_EMPTY_URL",
        "ERROR_ID_EXTRACTION_FAILED",
        "ERROR_DOWNLOAD_HTTP_404",
        "ERROR_DOWNLOAD_HTTP_",
    ],
    *["ERROR_CAPTION_FAILED_OSError", "ERROR_PROCESS_WRAPPER_KeyError"],
]
FILENAMES = [
    *[
        "a.jpg",
        "a.jpg",
        "b.JPEG",
        "a.tar.png",
        ".png",
        "../my cat.JPG",
        "c:\\x\x1cy.png",
        "png",
        "a.gif",
        "a.jpg ",
    ],
    *[
        None,
        "",
        "\N{LATIN SMALL LIGATURE FI}n\N{NO-BREAK SPACE}\N{FULLWIDTH SOLIDUS}caf\xe9.png",
        "\N{SUNRISE}.jpg",
    ],
]
PHRASES = [
    " a dog,\non grass ",
    "a sign that says ERROR",
    "URL Unavailable",
    " ",
    'a "cat"',
    "a boat",
    "a boat too",
]
EDGE_CASE_METRIC_LINES = [
    *[
        "",
        " \t",
        "# HELP up",
        "  # note",
        "up 1",
        "a:b{} -.5e1 12",
        "x\t+Inf\r",
        "x 1. 1747051200000",
        "x NaN",
    ],
    r'x{b="1,}",a="q\"\\n\n" , a1="",} -Inf',
    r'x{a1="1",a="\\"} 2',
    'x{a="c=\\"d\\"",c="\N{SUNRISE}"} 3',
    *[
        "x",
        "1x 1",
        "x 1d",
        "x inf",
        "x 1 12345678901234",
        "x{a=1} 1",
        'x{a="1",a=""} 1',
        'x {a="1"} 1',
        "x{,} 1",
    ],
    *[r'x{a="\t"} 1', 'x{a="1"}1', 'x{a:b="1"} 1', 'x{a="1" b="2"} 1', 'x{a="cut'],
]


def _generate_content(rng: random.Random) -> bytes | None:
    colour_type, channels = rng.choice([(0, 1), (2, 3), (3, 1), (4, 2), (6, 4)])
    shape = (rng.randint(1, 9), rng.randint(1, 9), channels)
    pixels = np.frombuffer(rng.randbytes(math.prod(shape)), np.uint8).reshape(shape)
    png_bytes = encode_png(
        pixels,
        colour_type,
        rng.sample(range(5), 3),
        rng.randbytes(768) if colour_type == 3 else b"",
    )
    return rng.choice(
        [png_bytes] * 12 + [None, b"", b"<html>", png_bytes[:-1], png_bytes[:40]]
    )


def _generate_responses_and_cache(rng: random.Random) -> tuple[list, list]:
    responses, cache = [], {}
    for n, url in enumerate(URLS):
        redirect_url = rng.choice(
            [
                None,
                None,
                None,
                url,
                "placeholder",
                "ring-0",
                rng.choice(URLS),
                f"hop-{27 + n % 6}",
            ]
        )
        for attempt in (1, 2, 3, 21, 22):
            if rng.random() < 0.8:
                status = rng.choice([200] * 6 + [399, 400, 503, None])
                elapsed_ms = rng.choice([5] * 8 + [60000, 60001])
                responses.append(
                    (
                        url,
                        attempt,
                        status,
                        elapsed_ms,
                        redirect_url,
                        _generate_content(rng),
                    )
                )
    responses += [(f"hop-{n}", 1, 302, 1, f"hop-{n - 1}", None) for n in range(1, 40)]
    responses += [
        (f"ring-{n}", 1, None, 1, f"ring-{(n + 1) % 3}", None) for n in range(3)
    ]
    responses += [
        (f"shard-{n}", attempt, 200, 1, None, None)
        for n, attempt in ((1, 1), (2, 21), (4, 2), (5, 22))
    ]

    for url, attempt, *_, body in responses:
        cache_key = url.rpartition("/")[2]
        if attempt == 1 and cache_key.endswith(".jpg") and rng.random() < 0.4:
            for machine in rng.sample(MACHINES, rng.randint(1, 3)):
                stored_at = at(rng.randint(0, 1))
                cache[cache_key, machine] = stored_at, rng.choice(
                    [body, body, body and body[:30], _generate_content(rng)]
                )
    cache["orphan.jpg", "m1"] = at(0), _generate_content(rng)
    return responses, [(*key, *value) for key, value in cache.items()]


def _metadata(rng: random.Random) -> list:
    rows = []
    for shard in [*SHARDS[:4], SHARDS[5], "unlisted.parquet"]:
        for row_no in [-(2**40), *rng.sample(range(200), 60), 2**50]:
            url = rng.choice(
                [URLS[20], rng.choice(URLS), rng.choice([*URLS, "", "", ""])]
            )
            padded_url = rng.choice(PADDING) + url + rng.choice(PADDING)
            rows.append((shard, row_no, rng.choice([None] + [padded_url] * 20), None))
    return rows


def _generate_task_log(rng: random.Random) -> list:
    rows = []
    for task_id in rng.sample(range(-50, 2000), 700):
        submitted = 5 * rng.randint(-4, 130)
        finished = rng.choice(
            [None]
            + [submitted + duration for duration in (-5, 0, 0.000001, 5, 5, 10, 30, 95)]
        )
        url = rng.choice(
            [
                URLS[20],
                rng.choice(URLS[:70]),
                rng.choice([*URLS[:70], "", " \t", f" {URLS[21]}"]),
            ]
        )
        run_id = rng.choice([1, 1, 1, 2, 3, 4, 9])
        machine = rng.choice([*MACHINES, None, "unwatched"])
        rows.append(
            (
                task_id,
                run_id,
                url,
                machine,
                at(submitted),
                at(finished),
                rng.choice(RESULTS),
            )
        )
    rows += [
        (3000, 7, URLS[30], "m1", at(5), at(5), "a cat"),
        (3001, 2, URLS[31], "m1", at(4000), None, None),
    ]
    return rows + rng.sample(rows, 80) + [rows[0]] * 50


def _generate_uploads(rng: random.Random) -> tuple[list, list]:
    content_lengths = [None, None, 10, 10, 10, 100 * MIB, 100 * MIB + 1]
    requests = [
        (n, at(900 * n), rng.choice(content_lengths)) for n in range(-2, 40)
    ] + [(50, at(0), 1)]
    files = [
        (
            request_id,
            part_no,
            rng.choice(FILENAMES),
            rng.choice([0, -1, 5, 5, 5, 5, 5, 60 * MIB]),
            _generate_content(rng),
        )
        for request_id in range(-2, 43)
        for part_no in rng.sample(range(-3, 9), rng.randint(0, 5))
    ]
    files += [
        (50, part_no, "many.png", 1, _generate_content(rng))
        for part_no in range(-9000, 9000, 450)
    ]
    return requests, files


def _generate_job_events(rng: random.Random) -> list:
    rows = []
    for event_id in rng.sample(range(5000), 900):
        job_no = rng.choice([0, rng.randint(0, 45), rng.randint(0, 45)])
        kind = rng.choice(
            [
                "created",
                "finished",
                "finished",
                "finished",
                "failed",
                "cancelled",
                "polled",
                "polled",
            ]
        )
        filenames = rng.choice(
            [
                None,
                [],
                ["a.png"],
                ["a.png", "a.png"],
                ["a.png", None, "c.png"],
                ["x.png"] * 6,
            ]
        )
        detail = rng.choice([None, "", "a cat", "100%", "ERROR: lost", "ERROR_X"])
        ts = at(30 * (job_no + rng.randint(0, 6)))
        rows.append(
            (
                event_id,
                f"job-{job_no}",
                ts,
                kind,
                filenames,
                rng.choice([None, -1, 0, 0, 1, 1, 2, 3]),
                detail,
            )
        )
    return rows + rng.sample(rows, 90)


def _generate_metrics(rng: random.Random) -> tuple[list, list]:
    samples, scrapes = [], []
    for machine in MACHINES:
        now = -65.0
        counters = dict.fromkeys([("0", "idle"), ("1", "idle"), ("0", "user")], 1.0)
        for _ in range(110):
            now += rng.choice(
                [5] * 30 + [5.5, 4.5, 10, 15, 14.5, 60, 300 if machine == "m2" else 20]
            )
            is_counter_reset, series = rng.random() < 0.1, []
            for (cpu, mode), value in counters.items():
                counters[cpu, mode] = (0 if is_counter_reset else value) + rng.choice(
                    [0, 1, 1, 1, 2.25]
                )
                series.append(
                    ("node_cpu_seconds_total", "node", cpu, mode, counters[cpu, mode])
                )
            for job in ["node", "sandbox"][: rng.randint(1, 2)]:
                series.append(
                    (
                        "node_memory_MemAvailable_bytes",
                        job,
                        "",
                        "",
                        rng.choice([1, 2, 2, 7]),
                    )
                )
                if machine != "M3" or now > 200:
                    series.append(
                        (
                            "node_memory_MemTotal_bytes",
                            job,
                            "",
                            "",
                            rng.choice([10, 10, 10, 0]),
                        )
                    )
            lines = rng.sample(EDGE_CASE_METRIC_LINES, 3)
            for metric, job, cpu, mode, value in series:
                value = rng.choice([float(value)] * 25 + [None, math.nan, math.inf])
                received_at = at(now + rng.choice([1, 1, 300, 301]))
                samples.append(
                    (metric, machine, job, cpu, mode, at(now), value, received_at)
                )
                labels = ", ".join(rng.sample([f'cpu="{cpu}"', f'mode="{mode}"'], 2))
                timestamp_suffix = rng.choice(
                    ["", "", f" {int(1000 * (BASE_TIME.timestamp() + now - 1))}"]
                )
                lines.append(f"{metric}{{{labels}}} {value}{timestamp_suffix}")
            scrapes.append(
                (
                    len(scrapes),
                    machine,
                    at(now),
                    rng.choice([None, ""] + ["\n".join(lines)] * 20),
                )
            )
    return samples + rng.sample(samples, 200), scrapes + rng.sample(scrapes, 20)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    model = [
        (9 - n, text, 0, [rng.randint(-9, 9) for _ in range(48)])
        for n, text in enumerate(PHRASES)
    ]
    model = [(n, text, -128 * sum(weights), weights) for n, text, _, weights in model]
    tables = {
        "shard_manifest": [
            (name, f"shard-{n}", at(0) if n in (0, 3) else None)
            for n, name in enumerate(SHARDS)
        ],
        "url_metadata": _metadata(rng),
        "caption_model": [*model, (10, "always second to its twin", *model[0][2:])],
        "caption_runs": [
            (1, at(0), at(1350), 0.125),
            (2, at(7.25), None, 24.0),
            (3, at(30), at(30), 0.0),
            (4, at(300), at(270), 0.075),
            (5, at(0), at(0.5), 0.005),
        ],
        "task_log": _generate_task_log(rng),
        "job_events": _generate_job_events(rng),
    }
    tables["web_responses"], tables["image_cache"] = _generate_responses_and_cache(rng)
    tables["upload_requests"], tables["upload_files"] = _generate_uploads(rng)
    tables["metric_samples"], tables["metric_scrapes"] = _generate_metrics(rng)
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", name, rng.sample(rows, len(rows)))
