"""Distributed HTTP fetching of one request per id.

The request table is spread over ``partitions`` tasks and each task issues
its requests with ``mapInPandas``: one outcome row per request with the
final status, body and number of attempts. A 429 answer is retried with
exponential back-off up to ``max_attempts``; other failures are final. The
request quota is divided among the tasks, so adding executors never
exceeds it.

Fetching is a side effect and Spark may run a task again, so callers write
the returned rows once (see :mod:`playlake.sinks.landing`) and read them
back instead of recomputing them.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# A transport answers one attempt of one request: (status, body); status is
# None when no answer came (timeout, connection error).
Transport = Callable[[dict, int], tuple[int | None, str | None]]

RESULT_SCHEMA = "appid bigint, url string, status int, body string, attempts int"

# These functions run in Python workers: ship them by value, so workers need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HttpTransport:
    """GET the request's ``url`` with a timeout; HTTP errors keep their status and body."""

    def __init__(self, timeout: float = 10.0, proxy: str | None = None):
        self.timeout = timeout
        self.proxy = proxy

    def __call__(self, request: dict, attempt: int) -> tuple[int | None, str | None]:
        handlers = [urllib.request.ProxyHandler({"http": self.proxy, "https": self.proxy})] if self.proxy else []
        opener = urllib.request.build_opener(*handlers)
        try:
            with opener.open(request["url"], timeout=self.timeout) as answer:
                return answer.status, answer.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


def _fetch_partition(
    transport: Transport, max_attempts: int, backoff: float, min_interval: float
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                attempt = 0
                while True:
                    attempt += 1
                    wait = min_interval - (time.monotonic() - last)
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    status, body = transport(request, attempt)
                    if status != 429 or attempt >= max_attempts:
                        break
                    time.sleep(backoff * 2 ** (attempt - 1))
                out.append((request["appid"], request["url"], status, body, attempt))
            yield pd.DataFrame.from_records(out, columns=["appid", "url", "status", "body", "attempts"])

    return run


def fetch_by_key(
    requests: DataFrame,
    transport: Transport | None = None,
    partitions: int = 8,
    max_attempts: int = 5,
    backoff_seconds: float = 1.0,
    requests_per_second: float | None = None,
) -> DataFrame:
    """Issue one request per row of ``requests`` (appid, url, ...): (appid, url, status, body, attempts).

    Extra request columns are handed to the transport with each request.
    ``requests_per_second`` is the quota for the whole job.
    """
    transport = transport or HttpTransport()
    min_interval = partitions / requests_per_second if requests_per_second else 0.0
    spread = requests.repartition(partitions)
    return spread.mapInPandas(_fetch_partition(transport, max_attempts, backoff_seconds, min_interval), RESULT_SCHEMA)
