"""REST sources backed by live HTTP requests or recorded responses.

A service is any function that maps a DataFrame of ``url`` to ``(url, status_code, body)``. If a URL
gets no response, the service may omit it or return a null status.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame

from tracelake import schemas
from tracelake.functions.json_text import parse_object

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Service = Callable[[DataFrame], DataFrame]
HttpResponse = tuple[int | None, str | None]

_RETRYABLE_STATUS_CODES = (None, 429, 500, 502, 503, 504)
_URLS_PER_BATCH = 256


def recorded_service(responses: DataFrame) -> Service:
    """Return a service that replays a table of recorded responses."""
    return lambda urls: responses.join(urls, "url", "left_semi")


def http_get(url: str, timeout: float = 30.0) -> HttpResponse:
    """Send a GET request. Only HTTP(S) is allowed, so an index cannot point at local files."""
    if not url.lower().startswith(("http://", "https://")):
        return 400, None
    headers = {"Accept": "application/json", "User-Agent": "tracelake"}
    try:
        with urlopen(Request(url, headers=headers), timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


def http_service(
    tasks: int = 4,
    requests_per_task: int = 4,
    max_attempts: int = 3,
    first_pause: float = 1.0,
    get: Callable[[str], HttpResponse] = http_get,
) -> Service:
    """Return a service that fetches on executors, with exponential backoff on transient failures.

    At most ``tasks * requests_per_task`` requests run concurrently, regardless of cluster size.
    """

    def get_with_retries(url: str) -> HttpResponse:
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(first_pause * 2 ** (attempt - 1))
            status, body = get(url)
            if status not in _RETRYABLE_STATUS_CODES:
                break
        return status, body

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(requests_per_task) as pool:
            for batch in batches:
                for start in range(0, len(batch), _URLS_PER_BATCH):
                    urls = batch["url"].slice(start, _URLS_PER_BATCH)
                    statuses, bodies = zip(
                        *pool.map(get_with_retries, urls.to_pylist())
                    )
                    yield pa.record_batch(
                        [
                            urls,
                            pa.array(statuses, pa.int32()),
                            pa.array(bodies, pa.string()),
                        ],
                        column_names,
                    )

    column_names = schemas.RESPONSE_SCHEMA.names
    return lambda urls: urls.repartition(tasks, "url").mapInArrow(
        fetch_partition, schemas.RESPONSE_SCHEMA
    )


def parse_index_entries(body: Column) -> Column:
    """Parse an index page's ``(name, url)`` entries; null unless it has a ``results`` array."""
    results = parse_object(body, "results variant")["results"]
    return results.try_cast("array<struct<name:string,url:string>>")
