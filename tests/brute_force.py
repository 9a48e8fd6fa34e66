"""Row-by-row reference implementations of queries that SQL cannot express: they decode images or normalise Unicode."""

from __future__ import annotations

import hashlib
import re
import string
import unicodedata
import zlib
from collections import Counter, defaultdict
from functools import cached_property, lru_cache

import numpy as np
import pyarrow.parquet as pq

from captionmill.sources.catalog import table_path
from tests.fakes import png_chunk, png_filter_predictor


def sha256(content: bytes | None) -> str:
    return hashlib.sha256(content or b"").hexdigest()


def decode(content: bytes | None) -> list[list[tuple]] | None:
    """Decode a PNG into rows of RGB tuples, or return None. Only the signature and the IEND chunk are validated."""
    if (
        not content
        or content[1:4] != b"PNG"
        or not content.endswith(png_chunk(b"IEND", b""))
    ):
        return None
    chunks = defaultdict(bytes)
    remaining = content[8:]
    while remaining:
        length = int.from_bytes(remaining[:4], "big")
        chunks[remaining[4:8]] += remaining[8 : 8 + length]
        remaining = remaining[12 + length :]
    width = int.from_bytes(chunks[b"IHDR"][:4], "big")
    colour_type = chunks[b"IHDR"][9]
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type]

    def to_rgb(samples: list[int]) -> tuple:
        if colour_type == 3:
            return tuple(chunks[b"PLTE"][3 * samples[0] :][:3])
        return tuple(samples[:3] if channels > 2 else samples[:1] * 3)

    raw = zlib.decompress(chunks[b"IDAT"])
    image = []
    previous_row = [0] * (width + 1) * channels
    for start in range(0, len(raw), 1 + width * channels):
        row = [0] * channels
        for x, byte in enumerate(raw[start + 1 : start + 1 + width * channels]):
            row.append(
                (
                    byte
                    + png_filter_predictor(
                        raw[start], row[x], previous_row[x + channels], previous_row[x]
                    )
                )
                % 256
            )
        image.append(
            [to_rgb(row[x : x + channels]) for x in range(channels, len(row), channels)]
        )
        previous_row = row
    return image


@lru_cache
def _compute_resize_weights(input_size: int, output_size: int) -> list[list[float]]:
    scale, rows = input_size / output_size, []
    for target in range(output_size):
        distances = [
            abs(source + 0.5 - (target + 0.5) * scale) / max(scale, 1)
            for source in range(input_size)
        ]
        weights = [
            (
                (1.5 * x - 2.5) * x * x + 1
                if x < 1
                else -0.5 * (x - 1) * min(x - 2, 0) ** 2
            )
            for x in distances
        ]
        rows.append(np.divide(weights, sum(weights)).tolist())
    return rows


def resize_axis(pixels: np.ndarray, axis: int, size: int) -> np.ndarray:
    resized = np.tensordot(
        _compute_resize_weights(pixels.shape[axis], size), pixels, (1, axis)
    )
    return np.moveaxis(np.floor(resized + 0.5).clip(0, 255), 0, axis)


def image_to_tensor(
    image,
    size=384,
    means=(0.48145466, 0.4578275, 0.40821073),
    stds=(0.26862954, 0.26130258, 0.27577711),
):
    resized = resize_axis(resize_axis(np.array(image, float), 1, size), 0, size)
    return ((resized / 255 - means) / stds).transpose(2, 0, 1)


def safe_name(name: str | None) -> str | None:
    if name is None:
        return None
    words = (
        "".join(filter(str.isascii, unicodedata.normalize("NFKD", name)))
        .replace("/", " ")
        .split()
    )
    return "".join(
        c for c in "_".join(words) if c in string.ascii_letters + string.digits + "_.-"
    ).strip("._")


def get_url_stem(url: str) -> str:
    _, slash, name = url.rpartition("/")
    stem, _, extension = name.rpartition(".")
    is_image = (
        slash
        and stem
        and extension.isascii()
        and extension.lower() in ("jpg", "jpeg", "png", "gif")
    )
    return stem if is_image else name.partition(".")[0]


def classify_outcome(result: str) -> str:
    if result == "URL Unavailable":
        return "url_unavailable"
    return "other_error" if "ERROR" in result else "success"


def without_exception_name(text):
    """Strip the trailing exception name from a failure label, since it depends on the decoder."""
    return (
        re.sub(r"(CAPTION_FAILED_|generation failed ).*", r"\1", text)
        if isinstance(text, str)
        else text
    )


class Service:
    """Loads a data directory's tables into memory. Each method named after a query returns its expected rows."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self._phrases: dict = {}

    def table(self, name: str, *sort_columns: str) -> list[dict]:
        rows = pq.read_table(table_path(self.data_dir, name)).to_pylist()
        return sorted(rows, key=lambda row: [row[column] for column in sort_columns])

    @cached_property
    def model(self) -> list[dict]:
        return self.table("caption_model", "phrase_id")

    @cached_property
    def metadata(self) -> list[dict]:
        return [
            row
            for row in self.table("url_metadata", "shard", "row_no")
            if (row["url"] or "").strip()
        ]

    @cached_property
    def bodies(self) -> dict[tuple[str, int], bytes]:
        responses = self.table("web_responses")
        successful = [
            row
            for row in responses
            if (row["http_status"] or 999) < 400 and row["elapsed_ms"] <= 60000
        ]
        return {
            (row["url"], row["attempt"]): row["content"] or b"" for row in successful
        }

    @cached_property
    def copies(self) -> dict[str, list[dict]]:
        by_key = defaultdict(list)
        for row in sorted(
            self.table("image_cache", "instance"),
            key=lambda row: row["stored_at"],
            reverse=True,
        ):
            by_key[row["cache_key"]].append(row)
        return by_key

    @cached_property
    def cache(self) -> dict[str, bytes]:
        return {key: rows[0]["content"] or b"" for key, rows in self.copies.items()}

    @cached_property
    def lines(self) -> list[str]:
        text = "\n".join(dict.fromkeys(row["url"] for row in self.metadata))
        return [line.strip() for line in re.split("[\r\n]", text) if line.strip()]

    @cached_property
    def finished_tasks(self) -> list[dict]:
        finished = [task for task in self.table("task_log") if task["finished_at"]]
        return sorted(finished, key=lambda task: (task["finished_at"], task["task_id"]))

    def phrase(self, content: bytes | None) -> tuple[int | None, str | None]:
        if content not in self._phrases:
            self._phrases[content] = None, None
            if image := decode(content):
                sample_points = [
                    (i * len(image) // 8, j * len(image[0]) // 8)
                    for i in (1, 3, 5, 7)
                    for j in (1, 3, 5, 7)
                ]
                features = [value for y, x in sample_points for value in image[y][x]]
                best = max(
                    self.model,
                    key=lambda row: row["bias"]
                    + sum(map(int.__mul__, row["weights"], features)),
                )
                self._phrases[content] = (
                    best["phrase_id"],
                    best["phrase"].translate({10: " ", 44: ";"}).strip(),
                )
        return self._phrases[content]

    def process(self, url: str, cache: dict[str, bytes]) -> dict:
        stem = get_url_stem(url)
        cache_hit = bool(stem) and f"{stem}.jpg" in cache
        content = cache[f"{stem}.jpg"] if cache_hit else self.bodies.get((url, 1))
        caption = self.phrase(content)[1] if stem else None
        if not stem:
            error_kind = "no_id"
            result = "ERROR_ID_EXTRACTION_FAILED"
        elif content is None:
            error_kind = "unavailable"
            result = "URL Unavailable"
        else:
            error_kind, result = (
                ("caption", "ERROR_CAPTION_FAILED_")
                if caption is None
                else (None, caption)
            )
        outcome = classify_outcome(result)
        return dict(
            url=url,
            id=stem or url,
            hit=cache_hit,
            kind=error_kind,
            caption=caption,
            result=result,
            outcome=outcome,
        )

    def decode_images(self):
        for row in self.table("upload_files"):
            if image := decode(row["content"]):
                image_info = (
                    None,
                    len(image[0]),
                    len(image),
                    sha256(np.array(image, np.uint8).tobytes()),
                )
            else:
                image_info = (
                    "undecodable" if row["content"] else "empty_data",
                    None,
                    None,
                    None,
                )
            yield row["request_id"], row["part_no"], *image_info

    def generate_captions(self):
        for row in self.table("image_cache"):
            phrase_id, caption = self.phrase(row["content"])
            yield row["cache_key"], row["instance"], phrase_id, caption, (
                "caption" if caption is None else None
            )

    def consolidate_worker_caches(self):
        for key, rows in self.copies.items():
            valid_copies = [
                (row["instance"], sha256(row["content"]))
                for row in rows
                if decode(row["content"])
            ]
            n_versions = len({row["content"] or b"" for row in rows})
            yield key, len(rows), n_versions, len(rows) - len(valid_copies), *(
                valid_copies or [(None, None)]
            )[0]

    def caption_url_list(self):
        return [tuple(self.process(url, self.cache).values()) for url in self.lines]

    def rerun_with_warm_cache(self):
        cache = dict(self.cache)
        for pass_no in (1, 2):
            tasks = [self.process(url, cache) for url in self.lines]
            for task in tasks:
                if task["kind"] in (None, "caption") and not task["hit"]:
                    cache.setdefault(f"{task['id']}.jpg", self.bodies[task["url"], 1])
            n_hits = sum(task["hit"] for task in tasks)
            n_lookups = sum(task["kind"] != "no_id" for task in tasks)
            outcomes = Counter(task["outcome"] for task in tasks)
            outcome_counts = [
                outcomes[name] for name in ("success", "url_unavailable", "other_error")
            ]
            yield pass_no, len(tasks), n_hits, n_lookups - n_hits, *outcome_counts, len(
                cache
            )

    def caption_after_rekeying(self):
        urls = {row["url"].strip() for row in self.metadata}
        urls_per_key = Counter(f"{get_url_stem(url)}.jpg" for url in urls)
        collision_free_cache = {
            key: content
            for key, content in self.cache.items()
            if urls_per_key[key] == 1
        }
        for url in urls:
            yield tuple(
                value
                for name, value in self.process(url, collision_free_cache).items()
                if name != "result"
            )

    def summarise_logged_run(self):
        outcomes = Counter(
            self.process(url, self.cache)["outcome"] for url in self.lines
        )
        yield 1, len(self.lines), *[
            outcomes[name]
            for name in ("success", "url_unavailable", "other_error", "pending")
        ]

    def resume_caption_run(self):
        logged_results = {
            task["url"]: task["result"]
            for task in self.finished_tasks
            if task["result"] is not None
        }
        for url in {row["url"].strip() for row in self.metadata}:
            result = (
                logged_results[url]
                if url in logged_results
                else self.process(url, self.cache)["result"]
            )
            outcome = classify_outcome(result)
            yield url, "log" if url in logged_results else "new", outcome, (
                result if outcome == "success" else None
            )

    def retry_unavailable_urls(self):
        for url, result in {
            task["url"]: task["result"] for task in self.finished_tasks
        }.items():
            if result == "URL Unavailable" and url.strip():
                attempt = next(
                    (n for n in range(1, 22) if (url, n) in self.bodies), None
                )
                caption = self.phrase(self.bodies.get((url, attempt)))[1]
                status = (
                    "unavailable"
                    if not attempt
                    else "undecodable" if caption is None else "recovered"
                )
                yield url, attempt or 21, status, caption

    def finish_collection(self):
        results = {url: rest for url, *rest in self.resume_caption_run()}
        cache = dict(self.cache)
        ordered_urls = dict.fromkeys(row["url"].strip() for row in self.metadata)
        for url in ordered_urls:
            if (
                results[url][0] == "new"
                and get_url_stem(url)
                and (url, 1) in self.bodies
            ):
                cache.setdefault(f"{get_url_stem(url)}.jpg", self.bodies[url, 1])
        for url in ordered_urls:
            response_bodies = [
                self.bodies[url, n] for n in range(1, 22) if (url, n) in self.bodies
            ]
            if results[url][1] == "url_unavailable" and response_bodies:
                caption = self.phrase(response_bodies[0])[1]
                outcome = (
                    "other_error" if caption is None else classify_outcome(caption)
                )
                results[url] = (
                    "retry",
                    outcome,
                    caption if outcome == "success" else None,
                )
                cache.setdefault(f"{get_url_stem(url)}.jpg", response_bodies[0])
        for url, result in results.items():
            content = (
                cache.get(f"{get_url_stem(url)}.jpg") if get_url_stem(url) else None
            )
            yield url, *result, None if content is None else sha256(content)

    def stream_caption_urls(self):
        for row in self.metadata:
            task = self.process(row["url"].strip(), self.cache)
            yield row["shard"], row["row_no"], task["id"], task["kind"], task[
                "caption"
            ], task["outcome"]

    def safe_filenames(self):
        return [
            (row["request_id"], row["part_no"], safe_name(row["filename"]))
            for row in self.table("upload_files")
        ]

    @cached_property
    def requests(self) -> list[dict]:
        requests = {
            row["request_id"]: {**row, "files": []}
            for row in self.table("upload_requests")
        }
        for file in self.table("upload_files", "part_no"):
            file["allowed"] = (
                (file["filename"] or "").lower().endswith((".png", ".jpg", ".jpeg"))
            )
            requests.get(file["request_id"], {"files": []})["files"].append(file)
        for request in requests.values():
            files, content_length = request["files"], request["content_length"]
            valid_files = [
                file for file in files if file["allowed"] and file["size"] > 0
            ]
            rejection_checks = {
                "too_large": (
                    sum(file["size"] for file in files)
                    if content_length is None
                    else content_length
                )
                > 104857600,
                "no_file_part": not files,
                "no_selection": files and not files[0]["filename"],
                "no_valid_files": not valid_files,
            }
            request["refusal"] = next(
                (reason for reason, applies in rejection_checks.items() if applies),
                None,
            )
            request["tasks"] = [] if request["refusal"] else valid_files
        return list(requests.values())

    def caption_uploads(self):
        """Yield the expected rows without ``job_id``, whose value is unspecified."""
        for request in self.requests:
            for task_idx, file in enumerate(request["tasks"]):
                caption = self.phrase(file["content"])[1]
                error_kind, result = None, caption
                if not file["content"]:
                    error_kind = "empty_data"
                    result = "ERROR: Empty image data received"
                elif caption is None:
                    error_kind = "caption"
                    result = "ERROR: Caption generation failed "
                yield request["request_id"], task_idx, safe_name(
                    file["filename"]
                ), error_kind, caption, result

    def stream_caption_uploads(self):
        for request in self.requests:
            captions = [self.phrase(file["content"])[1] for file in request["tasks"]]
            yield request["request_id"], request["refusal"] or "complete", len(
                captions
            ), captions.count(None), captions

    def upload_audit_log(self):
        for request in self.requests:
            for entry in self._audit_entries(request):
                yield request["request_id"], request["received_at"], *entry, *[None] * (
                    5 - len(entry)
                )

    @staticmethod
    def _audit_entries(request: dict):
        rejection_reason = request["refusal"]
        yield "INFO", "received"
        if rejection_reason not in ("too_large", "no_file_part"):
            yield "INFO", "job_id_assigned"
        if rejection_reason:
            yield (
                "ERROR"
                if rejection_reason in ("too_large", "no_valid_files")
                else "WARNING"
            ), rejection_reason
        else:
            yield "INFO", "tasks_submitted", None, None, len(request["tasks"])
        for file in (
            request["files"] if rejection_reason in (None, "no_valid_files") else []
        ):
            if file["filename"] and not file["allowed"]:
                yield "WARNING", "type_not_allowed", file["part_no"], file["filename"]
            elif file["allowed"] and file["size"] <= 0:
                yield "WARNING", "empty_file", file["part_no"], safe_name(
                    file["filename"]
                )
