"""Distributed API fetching with per-request retries, and landing of the raw replies.

Requests are rows (any columns plus ``url``). They are spread over ``partitions`` tasks,
which caps the number of concurrent connections; each task fetches its rows through a
*transport* (``transport(request: dict, attempt: int) -> (status, body)``), retrying a
failed request up to ``max_attempts`` times with ``delay_seconds`` between tries. A task
retried by Spark refetches only its own partition.

Fetching is a side effect inside a lazy plan, so replies must be landed (written) once and
parsed from storage; :func:`land` does that. Requests that need waiting or resuming go
through :mod:`campo.sources.ledger`.
"""

from __future__ import annotations

import datetime
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

REPLY_FIELDS = [
    StructField("status", IntegerType(), True),
    StructField("body", StringType(), True),
    StructField("attempt", IntegerType(), True),
    StructField("error", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
]


class HttpTransport:
    """GET ``request['url']`` over HTTP(S); returns (status, body text)."""

    def __init__(self, timeout: float = 60.0, encoding: str = "utf-8"):
        self.timeout = timeout
        self.encoding = encoding

    def __call__(self, request: dict, attempt: int) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(request["url"], timeout=self.timeout) as resp:
                return resp.status, resp.read().decode(self.encoding, errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode(self.encoding, errors="replace")


def _fetch_one(request: dict, transport, max_attempts: int, delay_seconds: float) -> dict:
    prior = request.get("prior_attempts")
    start = 0 if prior is None or prior != prior else int(prior)  # pandas turns a missing count into NaN
    status = body = error = None
    attempt = start
    for attempt in range(start + 1, start + max_attempts + 1):
        try:
            status, body = transport(request, attempt)
            error = None if status == 200 else f"status {status}"
        except Exception as exc:  # a timeout or connection error is one failed attempt
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if status == 200:
            break
        if delay_seconds and attempt < start + max_attempts:
            time.sleep(delay_seconds)
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    return {**request, "status": status, "body": body, "attempt": attempt, "error": error, "fetched_at": now}


def fetch(
    requests: DataFrame,
    transport,
    max_attempts: int = 5,
    delay_seconds: float = 0.0,
    partitions: int | None = None,
    threads_per_task: int = 4,
) -> DataFrame:
    """Replies for every request row: the request's columns plus status, body, attempt
    (tries used so far, counting ``prior_attempts`` when the row has it), error and
    fetched_at. Lazy: call :func:`land` to fetch once and keep the replies."""
    schema = StructType(list(requests.schema.fields) + [f for f in REPLY_FIELDS if f.name not in requests.columns])
    names = schema.fieldNames()

    def run(batches):
        import pandas as pd

        with ThreadPoolExecutor(max_workers=max(1, threads_per_task)) as pool:
            for pdf in batches:
                records = pdf.to_dict("records")
                out = list(pool.map(lambda r: _fetch_one(r, transport, max_attempts, delay_seconds), records))
                yield pd.DataFrame(out, columns=names)

    spread = requests.repartition(partitions) if partitions else requests
    return spread.mapInPandas(run, schema)


def land(replies: DataFrame, path: str) -> DataFrame:
    """Append fetched replies to the landing table at ``path`` and return them as stored."""
    replies.write.mode("append").parquet(path)
    return replies.sparkSession.read.parquet(path)
