"""Stand-ins for pictures, the network and the model. Those that run in tasks report their calls through a file."""

from __future__ import annotations

import os
import struct
import time
import zlib
from collections import Counter
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import numpy as np
from pyspark import TaskContext

from captionmill.imaging.decoders import decode_png
from captionmill.imaging.models import CaptionPrediction
from captionmill.sources.web import LiveWeb

STUCK_SECONDS = 600


def png_chunk(kind: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I", len(body))
        + kind
        + body
        + struct.pack(">I", zlib.crc32(kind + body))
    )


def png_filter_predictor(kind: int, left: int, up: int, corner: int) -> int:
    nearest = min((left, up, corner), key=lambda value: abs(left + up - corner - value))
    return (0, left, up, (left + up) // 2, nearest)[kind]


def encode_png(
    samples, colour_type: int = 2, filters: Sequence[int] = (0,), palette: bytes = b""
) -> bytes:
    """Encode a ``height x width x samples`` array, taking the row filters in turn."""
    samples = np.asarray(samples)
    height, width, step = samples.shape
    padded = np.pad(samples.reshape(height, -1), ((1, 0), (step, 0))).tolist()
    raw = bytearray()
    for y in range(height):
        above = padded[y]
        row = padded[y + 1]
        kind = filters[y % len(filters)]
        raw.append(kind)
        for x in range(step, len(row)):
            raw.append(
                (
                    row[x]
                    - png_filter_predictor(
                        kind, row[x - step], above[x], above[x - step]
                    )
                )
                % 256
            )
    packed = zlib.compress(raw)
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            png_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            png_chunk(b"PLTE", palette) if palette else b"",
            png_chunk(b"IDAT", packed[:7]),
            png_chunk(b"IDAT", packed[7:]),
            png_chunk(b"IEND", b""),
        ]
    )


def solid(red: int) -> bytes:
    """A small picture that ``ShadeModel`` captions as ``shade <red>``."""
    return encode_png(np.full((2, 3, 3), (red, 0, 0)))


def _log_call(log: str | None, line: str) -> None:
    if log:
        with open(log, "a", encoding="utf-8") as calls:
            calls.write(line + "\n")


def read_call_counts(log: str | Path) -> Counter:
    return Counter(
        Path(log).read_text(encoding="utf-8").splitlines() if Path(log).exists() else []
    )


@dataclass(frozen=True)
class FakeCaptionModel:
    """Says how red a picture's first pixel is, chokes on the shade 13, and gets stuck on ``slow_shade``.

    With ``recovers`` it gets stuck only the first time.
    """

    log: str | None = None
    slow_shade: int | None = None
    recovers: bool = False

    def load(self):
        _log_call(self.log, f"loaded in {os.getpid()}")

        def describe(pictures):
            shades = [int(picture[0, 0, 0]) for picture in pictures]
            if 13 in shades:
                raise ArithmeticError
            if self.slow_shade in shades and not (
                self.recovers and read_call_counts(self.log)["stuck"]
            ):
                _log_call(self.log, "stuck")
                time.sleep(STUCK_SECONDS)
            for shade in shades:
                _log_call(self.log, f"shade {shade}")
            return [CaptionPrediction(f" shade\n{shade} ") for shade in shades]

        return describe

    def captioned(self) -> Counter:
        return Counter(
            {
                line: n
                for line, n in read_call_counts(self.log).items()
                if line.startswith("shade")
            }
        )


def decode_after_a_crash(data: bytes) -> np.ndarray:
    """A decoder that kills its worker on each task's first attempt."""
    if TaskContext.get().attemptNumber() == 0:
        os._exit(1)
    return decode_png(data)


@dataclass(frozen=True)
class FakeSession:
    """Plays the part of ``requests.Session``.

    ``pages`` gives each URL's answers in turn, the last one for ever: a body, a status, an exception to raise, or a
    list of chunks among which an exception breaks the transfer off and a number is a pause in seconds.
    Other URLs cannot be reached.
    """

    pages: dict[str, list]
    log: str

    def web(self, **settings) -> LiveWeb:
        return LiveWeb(
            **{"pause_seconds": 0.0, "open_session": self.session, **settings}
        )

    def requests(self) -> Counter:
        return read_call_counts(self.log)

    @contextmanager
    def session(self):
        yield self

    @contextmanager
    def get(self, url: str, timeout: float, stream: bool):
        answers = self.pages.get(url, [ConnectionError()])
        answer = answers[min(self.requests()[url], len(answers) - 1)]
        _log_call(self.log, url)
        if isinstance(answer, Exception):
            raise answer

        def iter_content(_size: int):
            for chunk in answer if isinstance(answer, list) else [answer]:
                if isinstance(chunk, Exception):
                    raise chunk
                if isinstance(chunk, float):
                    time.sleep(chunk)
                    continue
                yield chunk.replace(b"{timeout}", str(timeout).encode())

        yield SimpleNamespace(
            status_code=answer if isinstance(answer, int) else 200,
            iter_content=iter_content,
        )
