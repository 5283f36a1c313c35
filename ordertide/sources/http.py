"""Order documents fetched over HTTP, for a table of endpoints.

Each task fetches its share of the endpoints.  A request is tried up to
``max_retries`` times; after the n-th failure the task waits
``retry_delay x n`` seconds (linear backoff: 1 s, then 2 s by default), and
the last error is raised, failing the job, when every attempt failed.  Every
request error counts as a failure, client errors included.

A response body must be a JSON array of orders; it is split into one landed
record per element (see :func:`ordertide.sources.files.explode_json_arrays`).
Archive the result right away (the batch job does), so that recomputing a
later step never fetches again.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ordertide.sources.files import explode_json_arrays

# Ship this module's task functions by value, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, float], str]


def urllib_transport(url: str, timeout: float) -> str:
    """GET ``url`` and return the body as text; raises on any HTTP error."""
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read().decode("utf-8")


def join_url(base_url: str | None, endpoint: str) -> str:
    """Join a base URL and an endpoint with exactly one ``/``."""
    if not base_url:
        return endpoint
    return base_url.rstrip("/") + "/" + endpoint.lstrip("/")


def fetch_with_retries(
    url: str,
    transport: Transport,
    max_retries: int = 3,
    retry_delay: float = 1.0,
    timeout: float = 30.0,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[str, int]:
    """The body of ``url`` and the number of attempts it took."""
    last: Exception | None = None
    for attempt in range(1, max_retries + 1):
        try:
            return transport(url, timeout), attempt
        except Exception as exc:
            last = exc
            if attempt < max_retries:
                sleep(retry_delay * attempt)
    assert last is not None
    raise last


def _fetcher(base_url, transport, max_retries, retry_delay, timeout):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            urls, bodies, attempts, fetched = [], [], [], []
            for endpoint in batch["endpoint"]:
                url = join_url(base_url, endpoint)
                body, n = fetch_with_retries(url, transport, max_retries, retry_delay, timeout)
                urls.append(url)
                bodies.append(body)
                attempts.append(n)
                fetched.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame({"url": urls, "body": bodies, "attempts": attempts, "fetched_at": fetched})

    return fetch


def fetch_responses(
    endpoints: DataFrame,
    *,
    base_url: str | None = None,
    transport: Transport | None = None,
    max_retries: int = 3,
    retry_delay: float = 1.0,
    timeout: float = 30.0,
    parallelism: int | None = None,
) -> DataFrame:
    """One row per endpoint: ``url, body, attempts, fetched_at``."""
    spread = endpoints.select("endpoint")
    if parallelism:
        spread = spread.repartition(parallelism)
    return spread.mapInPandas(
        _fetcher(base_url, transport or urllib_transport, max_retries, retry_delay, timeout),
        "url string, body string, attempts int, fetched_at timestamp",
    )


def read_orders_http(endpoints: DataFrame, **options) -> DataFrame:
    """Landed records from the JSON arrays served at each endpoint."""
    responses = fetch_responses(endpoints, **options)
    return explode_json_arrays(
        responses.withColumnRenamed("url", "source_file").withColumnRenamed("fetched_at", "received_at")
        .withColumnRenamed("body", "value")
    )
