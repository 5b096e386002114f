"""Download a column of URLs on the executors."""

import urllib.error
import urllib.request
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http.client import HTTPException
from typing import NamedTuple
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cityloom.functions.urls import is_http_url
from cityloom.runtime import materialize, get_compute_partition_count

PAGE_TIMEOUT_SECONDS = 15
FILE_TIMEOUT_SECONDS = 30
USER_AGENT = "cityloom/0.1"

_FLUSHED_BYTES, _BYTES_PER_ANSWER = 2**24, 1024
_RESULT_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "status_code": pa.int32(),
        "content_type": pa.string(),
        "body": pa.binary(),
        "error": pa.string(),
    }
)


class HttpResponse(NamedTuple):
    """The status code, content type and body of an HTTP response."""

    status_code: int
    content_type: str | None
    body: bytes | None


Transport = Callable[[dict], HttpResponse]


def http_get(request: dict) -> HttpResponse:
    """Send a GET for the request's ``url``, waiting at most its ``timeout`` seconds for each response."""
    http_request = urllib.request.Request(
        request["url"], headers={"User-Agent": USER_AGENT}
    )
    try:
        response = urllib.request.urlopen(
            http_request, timeout=request.get("timeout") or PAGE_TIMEOUT_SECONDS
        )
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return HttpResponse(
            response.status, response.headers.get("Content-Type"), response.read()
        )


def fetch(
    requests_df: DataFrame,
    transport: Transport = http_get,
    query_params: Mapping[str, str] | None = None,
    max_connections: int = 4,
) -> DataFrame:
    """Download each row's ``url`` and return its status code, content type and body, or the error.

    ``transport`` receives the whole row, which may include a ``timeout``. ``query_params`` are appended to every
    URL. Rows are hash-partitioned by URL rather than host to avoid skew from a dominant host, and each task
    opens at most ``max_connections`` concurrent connections. Responses are materialized, so reusing the result
    does not repeat any downloads.
    """
    num_partitions = get_compute_partition_count(requests_df.sparkSession)
    download = partial(_download, transport, urlencode(query_params or {}))

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer, buffered_bytes = [], 0
        with ThreadPoolExecutor(max_connections) as pool:
            for result in _bounded_map(pool, download, rows, max_connections):
                buffer.append(dict(zip(_RESULT_SCHEMA.names, result)))
                buffered_bytes += len(buffer[-1]["body"] or b"") + _BYTES_PER_ANSWER
                if buffered_bytes >= _FLUSHED_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RESULT_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RESULT_SCHEMA)

    flagged_df = requests_df.withColumn("_allowed", is_http_url("url")).repartition(
        num_partitions, "url"
    )
    return materialize(
        flagged_df.mapInArrow(download_partition, from_arrow_schema(_RESULT_SCHEMA))
    )


def _bounded_map(
    pool: ThreadPoolExecutor,
    download: Callable,
    requests: Iterator[dict],
    max_prefetch: int,
) -> Iterator[tuple]:
    """Like ``pool.map``, but prefetch at most ``max_prefetch`` results ahead of the consumer."""
    pending = deque()
    for request in requests:
        pending.append(pool.submit(download, request))
        if len(pending) > max_prefetch:
            yield pending.popleft().result()
    while pending:
        yield pending.popleft().result()


def _download(transport: Transport, query: str, request: dict) -> tuple:
    url = request["url"]
    if not request.pop("_allowed"):
        return url, None, None, None, "Only http and https addresses are fetched"
    try:
        response = transport(request | {"url": _append_query(url, query)})
    except (OSError, ValueError, HTTPException) as error:
        return url, None, None, None, f"{type(error).__name__}: {error}"
    return (
        url,
        *response,
        f"HTTP {response.status_code}" if response.status_code >= 400 else None,
    )


def _append_query(url: str, query: str) -> str:
    if not query:
        return url
    parts = urlsplit(url)
    return parts._replace(query="&".join(filter(None, (parts.query, query)))).geturl()
