"""What was known of each symbol at every month's end, next to the return that followed.

Months are counted from year 0, so that the next month is one more.  Each symbol's quotes,
closes and reports are kept as short lists, one entry a month or day; as-of values are looked up
in these lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.bars import price_change
from marketlake.sources.watchlist import utc_date

# Days between the two closes that momentum compares, at least.
MOMENTUM_DAYS = 182


def month_of(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _last_until(entries: Column, month: Column) -> Column:
    """The last entry of a list sorted by month that is not after ``month``."""
    known = F.filter(entries, lambda e: e["month"] <= month)
    return F.get(known, F.size(known) - 1)


def _monthly_list(rows: DataFrame, key: str, order: list[str], values: list[str], name: str) -> DataFrame:
    """Per key, the newest row of each month by ``order``, as a list sorted by month."""
    newest = rows.groupBy(key, "month").agg(F.max_by(F.struct(*values), F.struct(*order)).alias("newest"))
    return newest.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("month", "newest"))).alias(name))


def point_in_time_panel(profiles: DataFrame, price_bars: DataFrame, filing_index: DataFrame) -> DataFrame:
    """One row per symbol and month by whose end a valid quote of it had landed.

    ``profiles`` are the valid quotes as stock profiles.  Only ``next_return`` uses what came later.
    """
    quotes = profiles.withColumn("month", month_of(utc_date(F.col("landed_at"))))
    values = ["landed_at", "current_price", "market_cap", "trailing_pe", "recommendation"]
    known = _monthly_list(quotes, "ticker", ["landed_at", "ticker_pos"], values, "quotes")
    last = quotes.agg(F.max("month").alias("last_month"))  # one row
    panel = known.crossJoin(F.broadcast(last)).select(
        "ticker", "quotes", F.explode(F.sequence(F.get("quotes", F.lit(0))["month"], F.col("last_month"))).alias("month"))
    panel = panel.select("ticker", "month", _last_until(F.col("quotes"), F.col("month"))["newest"].alias("quote"))

    # The close of each day, as each month's landings gave it.
    bars = price_bars.select(F.upper("ticker").alias("ticker"), F.substring("Date", 1, 10).alias("day"), F.col("Close").alias("close"),
                             "landed_at", "ticker_pos", month_of(utc_date(F.col("landed_at"))).alias("month"))
    closes = bars.groupBy("ticker", "day", "month").agg(F.max_by(F.struct("close"), F.struct("landed_at", "ticker_pos")).alias("newest")).groupBy(
        "ticker", "day").agg(F.array_sort(F.collect_list(F.struct("month", "newest"))).alias("closes"))
    then = panel.select("ticker", "month").join(closes, "ticker").select(
        "ticker", "month", "day", _last_until(F.col("closes"), F.col("month"))["newest"].alias("known")).where("known is not null")
    then = then.groupBy("ticker", "month").agg(F.array_sort(F.collect_list(F.struct("day", "known.close"))).alias("days"))
    newest = F.get("days", F.size("days") - 1)
    earlier = F.filter("days", lambda d: d["day"] <= F.date_sub(F.to_date(newest["day"]), MOMENTUM_DAYS).cast("string"))
    momentum = then.select("ticker", "month", price_change(newest["close"], F.get(earlier, F.size(earlier) - 1)["close"]).alias("momentum"))

    final = closes.select("ticker", "day", month_of(F.to_date("day")).alias("month"), F.get("closes", F.size("closes") - 1)["newest"]["close"].alias("close"))
    ends = _monthly_list(final, "ticker", ["day"], ["close"], "ends")
    reports = filing_index.where(F.col("filing_type").isin("10-K", "10-Q") & F.col("listed_date").isNotNull()).select(
        "ticker", "listed_date", month_of(F.col("listed_date")).alias("month"))
    reports = _monthly_list(reports, "ticker", ["listed_date"], ["listed_date"], "reports")

    month = F.col("month")
    following = F.get(F.filter("ends", lambda e: e["month"] == month + 1), F.lit(0))
    return panel.join(momentum, ["ticker", "month"], "left").join(ends, "ticker", "left").join(reports, "ticker", "left").select(
        "ticker", F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1).alias("month_name"),
        F.col("quote.landed_at").alias("quote_landed_at"), *(f"quote.{v}" for v in values[1:]), "momentum",
        _last_until(F.col("reports"), month)["newest"]["listed_date"].alias("last_report"),
        price_change(following["newest"]["close"], _last_until(F.col("ends"), month)["newest"]["close"]).alias("next_return")).withColumnRenamed("month_name", "month")
