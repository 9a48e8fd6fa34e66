"""HTTP downloads as a DataFrame operation, using live requests or a table of recorded responses.

Request failures are returned, not raised: ``error_kind`` is ``http`` for a status of 400 or above, ``unavailable`` if
no complete response arrived in time, and ``wrapper`` for unexpected errors. Only an unwritable destination fails the
job. Downloads without retries are lazy like any other transformation and are recomputed by every action, so jobs
materialize them before reuse.
"""

from __future__ import annotations

import math
import queue
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial, reduce
from http.cookiejar import DefaultCookiePolicy
from typing import Any, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from captionmill.functions.blobs import or_empty
from captionmill.operators.grouping import first_per_key
from captionmill.operators.joins import fits_broadcast
from captionmill.operators.python_stage import (
    EXECUTION_INFO_TYPE,
    call_with_deadline,
    compute_columns,
    compute_in_threads,
    call_with_execution_info,
)
from captionmill.operators.sizing import is_broadcastable
from captionmill.sources import files
from captionmill.sources.scratch import store

TIMEOUT_SECONDS = 60.0
RETRIES = 20
FIRST_ERROR_STATUS = 400

_CHUNK_BYTES = 64 * 1024
_BODIES_AT_ONCE = 16
_ANSWER_COLUMNS = f"http_status int, error_kind string, error_detail string, content binary, stamp {EXECUTION_INFO_TYPE}"


class _Answer(NamedTuple):
    http_status: int | None = None
    error_kind: str | None = None
    error_detail: str | None = None
    content: bytes | None = None


class _RequestFailed(Exception):
    """Wraps a request error as its ``__cause__`` to distinguish it from other errors, such as write failures."""


@contextmanager
def _wrap_request_errors() -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise _RequestFailed from error


def no_body(_body: Column) -> Column:
    """Discard the response body. Pass as ``keep`` to check only whether a URL responds."""
    return lit(b"")


class Web(Protocol):
    """Download interface. All methods keep the input rows and add ``attempts, http_status, error_kind, error_detail``."""

    def fetch(
        self,
        df: DataFrame,
        retries: int = 0,
        keep: Callable[[Column], Column] = or_empty,
    ) -> DataFrame:
        """Request each row's ``url`` and add the response body as ``content``, null on failure.

        ``keep`` transforms the body in the stage that fetches it, for callers that need only its length or digest.
        """

    def fetch_until(self, df: DataFrame, deadline: float) -> DataFrame:
        """Like ``fetch``, but stop when ``time.time()`` reaches ``deadline`` and add execution info as ``stamp``."""

    def save(self, df: DataFrame, retries: int = 0) -> DataFrame:
        """Stream each row's ``url`` to its fully qualified ``path``, writing each file atomically."""


def _requests_session() -> Any:
    import requests

    session = requests.Session()
    # Reject cookies: a task contacts thousands of hosts, and responses should not depend on earlier requests.
    session.cookies.set_policy(DefaultCookiePolicy(allowed_domains=[]))
    return session


@dataclass(frozen=True)
class LiveWeb:
    """Sends HTTP GET requests from the executors, with up to ``connections`` concurrent requests per task.

    ``open_session`` returns a ``requests.Session`` or a compatible object; use it to configure proxies and headers.
    Rows are hash-partitioned by URL, so a host that serves most of the images does not cause skew. A retried task
    repeats its downloads; increase ``tasks`` (default: the number of shuffle partitions) to limit the repeated work.

    ``timeout_seconds`` covers the entire response regardless of size, so it also aborts slow or endless responses.
    Retries run in rounds with one pause per round, so the total pause does not grow with the number of failing URLs.
    """

    timeout_seconds: float = TIMEOUT_SECONDS
    pause_seconds: float = 5.0
    connections: int = 8
    tasks: int | None = None
    open_session: Callable[[], Any] = _requests_session

    def fetch(
        self,
        df: DataFrame,
        retries: int = 0,
        keep: Callable[[Column], Column] = or_empty,
    ) -> DataFrame:
        def send_requests(pending: DataFrame) -> DataFrame:
            responses = self._request(pending, ["url"]).drop("stamp")
            return responses.withColumn(
                "content", when(col("error_kind").isNull(), keep(col("content")))
            )

        return self._in_rounds(df, send_requests, retries)

    def fetch_until(self, df: DataFrame, deadline: float) -> DataFrame:
        return self._request(df.withColumn("attempts", lit(1)), ["url"], deadline)

    def save(self, df: DataFrame, retries: int = 0) -> DataFrame:
        def send_requests(pending: DataFrame) -> DataFrame:
            return self._request(pending, ["url", "path"]).drop("content", "stamp")

        return self._in_rounds(df, send_requests, retries)

    def _in_rounds(
        self,
        df: DataFrame,
        send_requests: Callable[[DataFrame], DataFrame],
        retries: int,
    ) -> DataFrame:
        responses = send_requests(df.withColumn("attempts", lit(1)))
        success_dfs = []
        failed = isnotnull("error_kind")
        for attempt in range(2, retries + 2):
            responses = store(responses, "answers")
            if responses.filter(failed).isEmpty():
                break
            success_dfs.append(responses.filter(~failed))
            time.sleep(self.pause_seconds)
            responses = send_requests(
                responses.filter(failed)
                .select(df.columns)
                .withColumn("attempts", lit(attempt))
            )
        return reduce(DataFrame.unionByName, success_dfs, responses)

    def _request(
        self, df: DataFrame, inputs: list[str], deadline: float = math.inf
    ) -> DataFrame:
        # An explicit partition count stops AQE from coalescing partitions, whose rows are tiny but slow to process.
        num_partitions = self.tasks or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = df.repartition(num_partitions, "url")
        connect = partial(self._connect, deadline)
        return compute_in_threads(
            repartitioned,
            inputs,
            _ANSWER_COLUMNS,
            connect,
            _BODIES_AT_ONCE,
            self.connections,
        )

    @contextmanager
    def _connect(self, deadline: float) -> Iterator[Callable[..., tuple]]:
        session_pool: queue.SimpleQueue = queue.SimpleQueue()

        def download(url: str, path: str | None = None) -> tuple:
            session = session_pool.get()
            try:
                result, execution_info = call_with_execution_info(
                    deadline, partial(self._try, session, url, path)
                )
                return *(result or _Answer()), execution_info
            finally:
                session_pool.put(session)

        with ExitStack() as stack:
            for _ in range(self.connections):
                session_pool.put(stack.enter_context(self.open_session()))
            yield download

    def _try(self, session: Any, url: str, path: str | None) -> _Answer:
        request_deadline = time.time() + self.timeout_seconds
        try:
            result = call_with_deadline(
                request_deadline,
                partial(self._transfer, session, url, path, request_deadline),
            )
            return result or _Answer(
                error_kind="unavailable", error_detail=TimeoutError.__name__
            )
        except _RequestFailed as error:
            error_kind = (
                "unavailable" if isinstance(error.__cause__, OSError) else "wrapper"
            )
            return _Answer(
                error_kind=error_kind, error_detail=type(error.__cause__).__name__
            )

    def _transfer(
        self, session: Any, url: str, path: str | None, request_deadline: float
    ) -> _Answer:
        def iter_body() -> Iterator[bytes]:
            with _wrap_request_errors():
                for chunk in response.iter_content(_CHUNK_BYTES):
                    if time.time() >= request_deadline:
                        raise TimeoutError
                    yield chunk

        with ExitStack() as stack:
            with _wrap_request_errors():
                response = stack.enter_context(
                    session.get(url, timeout=self.timeout_seconds, stream=True)
                )
            status = response.status_code
            if status >= FIRST_ERROR_STATUS:
                return _Answer(status, "http", str(status))
            if path is None:
                return _Answer(status, content=b"".join(iter_body()))
            files.publish_in_task(path, iter_body())
            return _Answer(status)


@dataclass(frozen=True)
class RecordedWeb:
    """Replays recorded responses with a join, for reproducible offline runs. It never pauses between retries.

    ``responses`` has one row per ``url`` and ``attempt``; a missing row means a connection failure. Bodies too large
    for a table are stored in the ``mirror`` folder, under the file name of the destination path passed to ``save``.
    """

    responses: DataFrame
    timeout_seconds: float = TIMEOUT_SECONDS
    mirror: str | None = None

    def fetch(
        self,
        df: DataFrame,
        retries: int = 0,
        keep: Callable[[Column], Column] = or_empty,
    ) -> DataFrame:
        attempt = col("attempt")
        max_attempts = retries + 1
        status = when(
            col("elapsed_ms") <= self.timeout_seconds * 1000, col("http_status")
        )
        succeeded = status < FIRST_ERROR_STATUS
        candidates = self.responses.filter(
            attempt.between(1, max_attempts) & (succeeded | (attempt == max_attempts))
        )
        if not is_broadcastable(candidates) and (
            fits_broadcast(df.select("url"))
            if keep is or_empty
            else is_broadcastable(df)
        ):
            # A left join cannot broadcast its left side, so prefilter to avoid shuffling all responses for a few URLs.
            candidates = candidates.join(broadcast(df.select("url")), "url", "semi")
        body = when(succeeded, keep(col("content")))
        responses = df.join(
            candidates.select(
                "url", "attempt", status.alias("http_status"), body.alias("content")
            ),
            "url",
            "left",
        )
        if retries:
            responses = first_per_key(responses, df.columns, ["attempt"])
        is_http_error = col("http_status") >= FIRST_ERROR_STATUS
        return responses.select(
            *df.columns,
            coalesce(attempt, lit(max_attempts)).alias("attempts"),
            "http_status",
            when(is_http_error, "http")
            .when(isnull("http_status"), "unavailable")
            .alias("error_kind"),
            when(is_http_error, col("http_status").cast("string")).alias(
                "error_detail"
            ),
            "content",
        )

    def fetch_until(self, df: DataFrame, deadline: float) -> DataFrame:
        now = current_timestamp()
        return self.fetch(df).withColumn(
            "stamp", struct(lit(None), now, now).cast(EXECUTION_INFO_TYPE)
        )

    def save(self, df: DataFrame, retries: int = 0) -> DataFrame:
        if self.mirror is None:
            raise ValueError("saving recorded files needs a mirror folder")
        mirror = files.qualify_path(df.sparkSession, self.mirror)

        def copy(paths: list[str], error_kinds: list[str | None]) -> list[tuple]:
            for path, error_kind in zip(paths, error_kinds):
                if error_kind is None:
                    with files.open_in_task(
                        f"{mirror}/{path.rpartition('/')[2]}"
                    ) as source:
                        files.publish_in_task(
                            path, iter(lambda: source.read(_CHUNK_BYTES), b"")
                        )
            return [(error_kind,) for error_kind in error_kinds]

        responses = self.fetch(df, retries, keep=no_body).drop("content")
        repartitioned = responses.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "path"
        )
        inputs = ["path", "error_kind"]
        return compute_columns(
            repartitioned,
            inputs,
            "error_kind string",
            lambda: nullcontext(copy),
            1,
            drop=["error_kind"],
        )
