"""Shared pieces of the job plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import DEFAULT_RUN_TS


def run_ts_value(run_ts: dt.datetime | None) -> dt.datetime:
    return run_ts or DEFAULT_RUN_TS


def run_ts_lit(run_ts: dt.datetime | None):
    return F.lit(run_ts_value(run_ts)).cast("timestamp")


def iso_text(ts: dt.datetime) -> str:
    """ISO form without offset; fractional seconds only when non-zero."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.replace(tzinfo=None).isoformat()


def default_cutoff(watchlist: DataFrame) -> dt.datetime:
    """Start of the middle run: earlier runs form the stored table, later ones the batch.

    Aggregates the distinct run starts down to one value on the executors.
    """
    starts = watchlist.select("run_started_at").distinct()
    mid = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(run_started_at))")
    row = starts.agg(mid.alias("mid")).first()
    if row is None or row["mid"] is None:
        return DEFAULT_RUN_TS
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(row["mid"]))


def symbols_of(watchlist: DataFrame) -> DataFrame:
    """Distinct upper-cased symbols of a ticker list."""
    return watchlist.select(F.upper("ticker_raw").alias("ticker")).distinct()
