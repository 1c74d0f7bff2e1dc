"""Apply a user-supplied fetcher to every request, in parallel, isolating failures.

The fetcher is a plain Python function ``url -> str | bytes | None``.  Requests are
spread over tasks and each task runs the fetcher over its Arrow batches; an exception
becomes an ``error`` value on that row and never fails the other requests.  Tasks can
be re-run after an executor loss, so the result should be written once (landed) before
it is used more than once.
"""

from __future__ import annotations

import datetime as dt
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Requests of a task answered before their payloads are passed on.
REQUESTS_AT_ONCE = 16


def http_fetcher(timeout: float = 10.0, user_agent: str = "Mozilla/5.0") -> Callable[[str], str]:
    """A fetcher that downloads a URL over HTTP(S) and decodes it as UTF-8."""
    def fetch(url: str) -> str:
        req = urllib.request.Request(url, headers={"User-Agent": user_agent})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.read().decode("utf-8", errors="replace")

    return fetch


def fetch_payloads(requests: DataFrame, fetcher: Callable[[str], object], url_col: str = "url",
                   partitions: int | None = None) -> DataFrame:
    """Every request with ``payload``, ``error`` and ``fetched_at`` added.

    Requests are spread round-robin over ``partitions`` tasks, by default as many as a
    shuffle has.
    """
    out_schema = T.StructType(
        requests.schema.fields
        + [
            T.StructField("payload", T.StringType()),
            T.StructField("error", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, REQUESTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, REQUESTS_AT_ONCE)):
            payloads, errors, times = [], [], []
            for url in batch.column(url_col).to_pylist():
                try:
                    value = fetcher(url) if url is not None else None
                    if isinstance(value, bytes):
                        value = value.decode("utf-8", errors="replace")
                    payloads.append(value)
                    errors.append(None)
                except Exception as exc:
                    payloads.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                times.append(dt.datetime.now(dt.timezone.utc))
            cols = list(batch.columns) + [
                pa.array(payloads, pa.string()),
                pa.array(errors, pa.string()),
                pa.array(times, pa.timestamp("us", tz="UTC")),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=out_schema.fieldNames())

    partitions = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(partitions).mapInArrow(run, out_schema)
