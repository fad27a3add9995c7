"""Turning a table of requests into a table of stored responses.

Requests are ``(endpoint, title, url)`` rows. A *transport* answers a batch
of URLs with ``(status, body, error)`` triples: :class:`HttpTransport` calls
the services. :func:`fetch_replayed` looks requests up in stored responses
instead. Transports are built once per task by a factory, work on Arrow
batches, and never see more than their task's rows.

Calls are side effects that Spark may repeat on a retry, so the result is
written to Parquet once and every metric is computed from the stored table.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefold.session import ship_package

RESPONSE_SCHEMA = "endpoint string, title string, url string, status int, body string, error string"


class HttpTransport:
    """Blocking HTTP GETs with a timeout, a user agent and retries on 429/5xx.

    ``min_interval`` spaces consecutive calls of one task; the number of
    tasks bounds how many run at once.
    """

    def __init__(self, user_agent: str, timeout: float = 30.0, retries: int = 2, min_interval: float = 0.0):
        self.user_agent = user_agent
        self.timeout = timeout
        self.retries = retries
        self.min_interval = min_interval
        self._last = 0.0

    def _get(self, url: str) -> tuple[int | None, str | None, str | None]:
        wait = self.min_interval - (time.monotonic() - self._last)
        if wait > 0:
            time.sleep(wait)
        self._last = time.monotonic()
        try:
            req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
            try:
                resp = urllib.request.urlopen(req, timeout=self.timeout)
            except urllib.error.HTTPError as exc:
                resp = exc  # an error reply has a body too, which can break off like any other
            with resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except (http.client.HTTPException, OSError, ValueError) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    def fetch(self, urls: list[str]) -> list[tuple[int | None, str | None, str | None]]:
        out = []
        for url in urls:
            answer = self._get(url)
            for attempt in range(self.retries):
                if answer[0] is not None and answer[0] != 429 and answer[0] < 500:
                    break
                time.sleep(2**attempt)
                answer = self._get(url)
            out.append(answer)
        return out


def _answer(transport, pdf: pd.DataFrame) -> pd.DataFrame:
    answers = transport.fetch(pdf["url"].tolist()) if len(pdf) else []
    return pd.DataFrame(
        {
            "endpoint": pdf["endpoint"].tolist(),
            "title": pdf["title"].tolist(),
            "url": pdf["url"].tolist(),
            "status": pd.array([a[0] for a in answers], dtype="Int32"),
            "body": [a[1] for a in answers],
            "error": [a[2] for a in answers],
        }
    )


def fetch(requests: DataFrame, transport_factory: Callable[[], object], partitions: int | None = None) -> DataFrame:
    """Responses for every distinct request, from one transport per task.

    ``partitions`` bounds the number of concurrent callers; by default there are
    as many as shuffle partitions.
    """
    ship_package(requests.sparkSession)
    distinct = requests.select("endpoint", "title", "url").dropDuplicates(["url", "endpoint", "title"])
    partitions = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = distinct.repartition(partitions, "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = None
        for pdf in batches:
            if transport is None:
                transport = transport_factory()
            yield _answer(transport, pdf)

    return distinct.mapInPandas(run, RESPONSE_SCHEMA)


def fetch_replayed(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """For every distinct request, the newest stored response to its URL; 404 if there is none."""
    newest = archive.groupBy("url").agg(
        F.max_by(F.struct("status", "body", "error"), F.struct("fetched_at", "request_id")).alias("answer")
    )
    known = F.col("answer").isNotNull()
    return (
        requests.select("endpoint", "title", "url")
        .dropDuplicates(["url", "endpoint", "title"])
        .join(newest, "url", "left")
        .select(
            "endpoint",
            "title",
            "url",
            F.when(known, F.col("answer.status")).otherwise(404).alias("status"),
            "answer.body",
            F.when(known, F.col("answer.error")).otherwise("not in archive").alias("error"),
        )
    )
