"""The ticker list of each landing run, and the feed requests it implies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ticker_universe(watchlist: DataFrame) -> DataFrame:
    """One row per list entry with the upper-cased symbol used by every job.

    Only upper-casing is applied: surrounding spaces and a leading '$' stay, and a
    symbol listed twice in a run stays twice.  ``ticker_pos`` carries the order.
    """
    return watchlist.select(
        "ticker_pos",
        "run_id",
        "ticker_raw",
        F.upper("ticker_raw").alias("ticker"),
    )


def utc_date(ts) -> F.Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def run_entries(watchlist: DataFrame) -> DataFrame:
    """Entries with their run start, the ``as_of`` day and the symbol."""
    return watchlist.select(
        "ticker_pos",
        "run_id",
        "run_started_at",
        "ticker_raw",
        F.upper("ticker_raw").alias("ticker"),
        utc_date(F.col("run_started_at")).alias("as_of"),
    )


def feed_requests(watchlist: DataFrame, feeds: DataFrame) -> DataFrame:
    """Requests of a run: every entry with every templated feed, plus each generic feed once.

    The result is this product, so the tables are cross-joined.
    """
    symbol = F.upper("ticker_raw")
    per_symbol = watchlist.crossJoin(feeds.where(~F.col("generic")).select("feed_pos", "url_template")).select(
        "run_id", "ticker_pos", F.col("feed_pos").cast("int").alias("feed_pos"), symbol.alias("ticker"),
        F.replace(F.col("url_template"), F.lit("{ticker}"), symbol).alias("url"),
    )
    per_run = watchlist.select("run_id").distinct().crossJoin(feeds.where("generic").select("feed_pos", "url_template")).select(
        "run_id",
        F.lit(None).cast("bigint").alias("ticker_pos"),
        F.col("feed_pos").cast("int").alias("feed_pos"),
        F.lit(None).cast("string").alias("ticker"),
        F.col("url_template").alias("url"),
    )
    return per_symbol.unionByName(per_run)
