"""Fetching API pages on the executors, and replaying recorded fetches.

``fetch_pages`` spreads page requests over tasks; the number of partitions
bounds how many requests are in flight.  Each task paces its own requests
and retries a page with the backoff policy of ``larder.functions.backoff``.
The HTTP call itself is a parameter (``transport``), so the policy can be
exercised without a network.

``recorded_fetch`` serves pages from a table of earlier fetches instead: the
body of the latest fetch of each requested page.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.backoff import MAX_ATTEMPTS, wait_after

# transport(crawl_id, page) -> (http_status or None, body or None, error name or None)
Transport = Callable[[str, int], tuple]

FETCH_SCHEMA = "crawl_id string, page long, body string, http_status int, attempts int, error string"

# Seconds between requests of one task.
REQUEST_SPACING_S = 0.5


def fetch_pages(pages: DataFrame, transport: Transport, concurrency: int = 10,
                sleep: Callable[[float], None] = time.sleep,
                spacing_s: float = REQUEST_SPACING_S, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Fetch each ``(crawl_id, page)`` with retries; one output row per page.

    A page that fails every attempt gives a row with a NULL body and its last
    status and error, so it stays pending.  The result is not cached: write
    it out once (the crawl job does) rather than re-running the requests.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pacer = Pacer(sleep, spacing_s)
        for pdf in batches:
            out = [fetch_one(transport, crawl_id, int(page), pacer, max_attempts)
                   for crawl_id, page in zip(pdf["crawl_id"], pdf["page"])]
            yield pd.DataFrame(out, columns=["crawl_id", "page", "body", "http_status", "attempts", "error"]
                               ).astype({"http_status": "Int32", "attempts": "Int32"})
    return pages.select("crawl_id", "page").repartition(concurrency).mapInPandas(run, FETCH_SCHEMA)


class Pacer:
    """Spaces the requests of one task; the first request does not wait."""

    def __init__(self, sleep: Callable[[float], None], spacing_s: float):
        self.sleep, self.spacing_s, self.started = sleep, spacing_s, False

    def wait(self) -> None:
        if self.started:
            self.sleep(self.spacing_s)
        self.started = True


def fetch_one(transport: Transport, crawl_id: str, page: int, pacer: Pacer,
              max_attempts: int = MAX_ATTEMPTS) -> tuple:
    """``(crawl_id, page, body, http_status, attempts, error)`` after at most ``max_attempts`` tries.

    A try succeeds on HTTP 200 with a body; after a failed try but the last,
    the task waits as the backoff policy prescribes.
    """
    status = body = error = None
    attempts = 0
    for attempt in range(max_attempts):
        pacer.wait()
        attempts = attempt + 1
        try:
            status, body, error = transport(crawl_id, page)
        except Exception as exc:  # a transport failure is a failed attempt
            status, body, error = None, None, type(exc).__name__
        if status == 200 and body is not None:
            return crawl_id, page, body, status, attempts, error
        body = None
        if attempt < max_attempts - 1:
            pacer.sleep(wait_after(status, error, attempt))
    return crawl_id, page, body, status, attempts, error


def recorded_fetch(recorded: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A fetch that answers each requested page with its latest recorded fetch.

    ``recorded`` has ``crawl_id, page, fetched_at, http_status, attempts, body``.
    """
    w = Window.partitionBy("crawl_id", "page").orderBy(F.col("fetched_at").desc())
    latest = (recorded.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
              .select("crawl_id", "page", "body", "http_status", "attempts",
                      F.lit(None).cast("string").alias("error")))

    def fetch(pages: DataFrame) -> DataFrame:
        return pages.select("crawl_id", "page").join(latest, ["crawl_id", "page"], "left")
    return fetch


def http_transport(url_template: str, timeout_s: float = 180.0) -> Transport:
    """A transport that GETs ``url_template.format(page=..., crawl_id=...)`` with the standard library."""
    def get(crawl_id: str, page: int) -> tuple:
        import urllib.error
        import urllib.request
        url = url_template.format(page=page, crawl_id=crawl_id)
        request = urllib.request.Request(url, headers={"User-Agent": "larder-crawler"})
        try:
            with urllib.request.urlopen(request, timeout=timeout_s) as response:
                status = getattr(response, "status", None) or 200
                return status, response.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, None
        except TimeoutError:
            return None, None, "TimeoutError"
        except (urllib.error.URLError, ConnectionError, FileNotFoundError):
            return None, None, "ClientConnectorError"
    return get
