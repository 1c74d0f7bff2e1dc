"""Landed daily price bars.

``Date`` is exchange-local midnight with its offset (``2026-04-07 00:00:00+09:00``);
the local trading day is its first ten characters.  Converting the instant to UTC
would move eastern exchanges back a day, so it is never done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAR_VALUES = ("Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits")


def local_day(date_text):
    return F.to_date(F.substring(date_text, 1, 10))


def scan_price_bars(entries: DataFrame, bars: DataFrame, dedupe: bool = True) -> DataFrame:
    """Bars of each landing within the trailing year before its run date.

    ``entries`` carries ``ticker_pos`` and ``as_of`` (UTC date of the run start).  A
    bar is kept when ``as_of - 12 months < day <= as_of``.  Exact re-delivered rows
    count once (with ``dedupe=False`` they are kept for a later aggregate to absorb);
    bars of entries missing from the list are dropped by the inner join.
    """
    day = local_day(F.col("Date"))
    joined = bars.join(entries.select("ticker_pos", "as_of"), "ticker_pos")
    windowed = joined.where((day > F.add_months("as_of", -12)) & (day <= F.col("as_of")))
    out = windowed.select(
        "ticker_pos",
        "ticker",
        "landed_at",
        day.alias("day"),
        F.col("Date"),
        *[F.col(c).alias(c.lower()) for c in BAR_VALUES],
    )
    if dedupe:
        out = out.dropDuplicates(["ticker_pos", "landed_at", "Date"])
    return out.drop("Date")
