"""Analytics over consolidated daily bars.

Consolidated bars hold one row per ``(symbol, day)``: the bar of the latest landing
(greatest ``landed_at``, then ``ticker_pos``).  The same day recurs in every landing
that covers it, so consolidation is a ``max_by`` aggregate that combines map-side.
After it, rows per symbol are bounded by the calendar, which is what makes windows
partitioned by symbol safe.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import materialize

# Symbols whose returns are correlated together: two blocks of ten years take about 50 MB a matrix at most.
SYMBOLS_A_BLOCK = 1000
VALUES = ("Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits")


def is_number(c: Column) -> Column:
    """Not NULL and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def consolidated_bars(price_bars: DataFrame, values=VALUES) -> DataFrame:
    """One bar per (symbol, local day) from the latest landing; all landed days count.

    ``values`` names the landed value columns to keep, so a report reads only the
    columns it needs from the scan.
    """
    symbol = F.upper("ticker").alias("symbol")
    day = F.substring("Date", 1, 10).alias("day")
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct("landed_at", "ticker_pos"))
    out = price_bars.groupBy(symbol, day).agg(latest.alias("_b"))
    return out.select("symbol", "day", *[F.col(f"_b.{v}").alias(v.lower()) for v in values])


def latest_bar_per_symbol(cons: DataFrame) -> DataFrame:
    bar = F.struct("day", "open", "high", "low", "close", "volume")
    out = cons.groupBy("symbol").agg(F.max_by(bar, F.col("day")).alias("_b"))
    return out.select("symbol", *[F.col(f"_b.{c}").alias(c) for c in ("day", "open", "high", "low", "close", "volume")])


def _by_symbol():
    return Window.partitionBy("symbol").orderBy("day")


def daily_returns(cons: DataFrame) -> DataFrame:
    """Close-to-close simple and log returns; NULL on the first day or a bad close."""
    w = _by_symbol()
    prev_close = F.lag("close").over(w)
    prev_day = F.lag("day").over(w)
    good = is_number(F.col("close")) & (F.col("close") > 0) & is_number(F.col("prev_close")) & (F.col("prev_close") > 0)
    ratio = F.col("close") / F.col("prev_close")
    return (
        cons.select("symbol", "day", "close", prev_close.alias("prev_close"), prev_day.alias("prev_day"))
        .select(
            "symbol", "day", "prev_day",
            F.when(good, ratio - 1).alias("ret"),
            F.when(good, F.ln(ratio)).alias("log_ret"),
        )
    )


def moving_averages(cons: DataFrame, lengths=(20, 50)) -> DataFrame:
    """Simple moving averages of the close over the last N rows (NULL if short or not numeric)."""
    cols = []
    bad = F.when(is_number(F.col("close")), 0).otherwise(1)
    for n in lengths:
        w = _by_symbol().rowsBetween(-(n - 1), 0)
        ok = (F.count(F.lit(1)).over(w) == n) & (F.sum(bad).over(w) == 0)
        cols.append(F.when(ok, F.avg("close").over(w)).alias(f"sma_{n}"))
    return cons.select("symbol", "day", "close", *cols)


def rolling_volatility(returns: DataFrame, n: int = 20, periods_per_year: int = 252) -> DataFrame:
    """Sample standard deviation of log returns over the last ``n`` rows, and annualised."""
    w = _by_symbol().rowsBetween(-(n - 1), 0)
    ok = (F.count(F.lit(1)).over(w) == n) & (F.count("log_ret").over(w) == n)
    vol = F.when(ok, F.stddev_samp("log_ret").over(w))
    return returns.select("symbol", "day", vol.alias("vol_20")).select(
        "symbol", "day", "vol_20", (F.col("vol_20") * math.sqrt(periods_per_year)).alias("ann_vol_20")
    )


def monthly_ohlc(cons: DataFrame) -> DataFrame:
    """Monthly open (first numeric), close (last numeric), high, low and volume per symbol."""
    def num(c):
        return F.when(is_number(F.col(c)), F.col(c))

    return cons.groupBy("symbol", F.substring("day", 1, 7).alias("month")).agg(
        F.min_by(F.col("open"), F.when(is_number(F.col("open")), F.col("day"))).alias("open"),
        F.max(num("high")).alias("high"),
        F.min(num("low")).alias("low"),
        F.max_by(F.col("close"), F.when(is_number(F.col("close")), F.col("day"))).alias("close"),
        F.coalesce(F.sum(num("volume")), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )


def corporate_actions(cons: DataFrame) -> DataFrame:
    """Days with a dividend or a split (NaN and NULL count as 0)."""
    def pos(c):
        return F.when(is_number(F.col(c)) & (F.col(c) > 0), F.col(c))

    return cons.select("symbol", "day", pos("dividends").alias("dividend"), pos("stock_splits").alias("split_ratio")).where(
        F.col("dividend").isNotNull() | F.col("split_ratio").isNotNull()
    )


def bar_restatements(price_bars: DataFrame) -> DataFrame:
    """(symbol, day) bars landed at least twice whose Close or Volume changed between landings."""
    rows = price_bars.select(
        F.upper("ticker").alias("symbol"), F.substring("Date", 1, 10).alias("day"),
        "ticker_pos", "landed_at", "Close", "Volume",
    )

    def distinct_with_null(c):
        return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))

    agg = rows.groupBy("symbol", "day").agg(
        F.count_distinct("ticker_pos", "landed_at").alias("landings"),
        distinct_with_null("Close").alias("distinct_closes"),
        distinct_with_null("Volume").alias("_volumes"),
        F.min(F.when(is_number(F.col("Close")), F.col("Close"))).alias("min_close"),
        F.max(F.when(is_number(F.col("Close")), F.col("Close"))).alias("max_close"),
        F.max_by(F.col("Close"), F.struct("landed_at", "ticker_pos")).alias("final_close"),
    )
    return agg.where((F.col("landings") >= 2) & ((F.col("distinct_closes") > 1) | (F.col("_volumes") > 1))).select(
        "symbol", "day", "landings", F.col("distinct_closes").cast("bigint").alias("distinct_closes"),
        "min_close", "max_close", "final_close",
    )


def bar_anomalies(price_bars: DataFrame) -> DataFrame:
    """Landed bars with issues: NaN prices or volume, fractional or negative values, bad ranges."""
    prices = [F.col(c) for c in ("Open", "High", "Low", "Close")]
    vol = F.col("Volume")
    def finite(c):
        return is_number(c) & (F.abs(c) != float("inf"))

    nan_price = F.lit(False)
    for p in prices:
        nan_price = nan_price | ~is_number(p)
    negative = F.lit(False)
    for c in prices + [vol]:
        negative = negative | (finite(c) & (c < 0))
    all_finite = F.lit(True)
    for p in prices:
        all_finite = all_finite & finite(p)
    o, h, lo, c = prices
    bad_range = all_finite & ((h < F.greatest(o, c)) | (lo > F.least(o, c)))
    issues = F.filter(
        F.array(
            F.when(nan_price, F.lit("nan_price")),
            F.when(~is_number(vol), F.lit("nan_volume")),
            F.when(finite(vol) & (vol != F.floor(vol)), F.lit("fractional_volume")),
            F.when(negative, F.lit("negative")),
            F.when(bad_range, F.lit("range")),
        ),
        lambda x: x.isNotNull(),
    )
    # Flag first, then drop copies: only flagged bars are shuffled.
    return (
        price_bars.select("ticker_pos", "landed_at", "Date", issues.alias("issues"))
        .where(F.size("issues") > 0)
        .dropDuplicates(["ticker_pos", "landed_at", "Date"])
    )


def price_change(later: Column, earlier: Column) -> Column:
    """Relative change of a price; NULL unless both are positive numbers."""
    good = is_number(later) & is_number(earlier) & (later > 0) & (earlier > 0)
    return F.when(good, later / earlier - 1)


def filing_price_reaction(cons: DataFrame, listed: DataFrame, days: int = 2, benchmark: str = "IDX") -> DataFrame:
    """Price change around each listed filing, next to the benchmark's on the same two days.

    The change runs from the symbol's last bar before the listing day to its ``days``-th bar on
    or after it; filings without a listing day or without both bars are left out.  Bars and
    filings of a symbol are put in one order, so each filing finds its bars without a range join.
    """
    after = F.lead(F.struct("day", "close"), days).over(_by_symbol())
    bars = cons.select("symbol", "day", F.struct("day", "close", after.alias("after")).alias("bar"))
    filings = listed.where(F.col("listed_date").isNotNull()).select(
        F.col("ticker").alias("symbol"), F.col("listed_date").cast("string").alias("day"), "filing_type", "accession_number").distinct()
    # A filing sorts before the bar of its own day, so the last bar above it is of an earlier day.
    so_far = (Window.partitionBy("symbol").orderBy("day", F.col("accession_number").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (bars.unionByName(filings, allowMissingColumns=True).withColumn("before", F.last("bar", ignorenulls=True).over(so_far))
             .where(F.col("accession_number").isNotNull() & F.col("before.after").isNotNull())
             .select("symbol", "filing_type", "accession_number", F.col("before.day").alias("day_before"),
                     F.col("before.after.day").alias("day_after"), price_change(F.col("before.after.close"), F.col("before.close")).alias("ret")))
    market = cons.where(F.col("symbol") == benchmark)
    for side in ("before", "after"):
        found = found.join(market.select(F.col("day").alias(f"day_{side}"), F.col("close").alias(f"market_{side}")), f"day_{side}", "left")
    return found.withColumn("market_ret", price_change(F.col("market_after"), F.col("market_before"))).select(
        F.col("symbol").alias("ticker"), "filing_type", "accession_number", "day_before", "day_after", "ret", "market_ret",
        (F.col("ret") - F.col("market_ret")).alias("excess"))


# ------------------------------------------------------------ correlations

def _correlations(pairs: pa.Table, returns: pa.Table, min_days: int) -> pa.Table:
    """Correlations of the given pairs over their common days, by products of whole matrices."""
    symbols, days = (returns[c].combine_chunks().dictionary_encode() for c in ("symbol", "day"))
    shape = len(days.dictionary), len(symbols.dictionary)
    at = days.indices.to_numpy(), symbols.indices.to_numpy()
    raw, known = np.zeros(shape), np.zeros(shape)
    raw[at], known[at] = returns["ret"].to_numpy(), 1
    # Around each symbol's own mean, so that sums of squares lose no digits.
    own = (raw - raw.sum(0) / np.maximum(known.sum(0), 1)) * known
    n, products, sums, squares, size = known.T @ known, own.T @ own, own.T @ known, (own**2).T @ known, (raw**2).T @ known
    a, b = (pc.fill_null(pc.index_in(pairs[f"symbol_{side}"], symbols.dictionary), -1).to_numpy() for side in "ab")
    chosen = np.flatnonzero((a >= 0) & (b >= 0) & (n[a, b] >= min_days)) if shape[1] else np.zeros(0, int)
    a, b = a[chosen], b[chosen]
    spread = [n[x, y] * squares[x, y] - sums[x, y] ** 2 for x, y in ((a, b), (b, a))]
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (n[a, b] * products[a, b] - sums[a, b] * sums[b, a]) / np.sqrt(spread[0] * spread[1])
    flat = ~((spread[0] > 1e-9 * n[a, b] * size[a, b]) & (spread[1] > 1e-9 * n[a, b] * size[b, a]))
    constant = np.zeros(len(a), bool)
    for i in np.flatnonzero(flat):  # series that hardly move: constant ones have no correlation
        x, y = (raw[(known[:, a[i]] * known[:, b[i]]) > 0, side] for side in (a[i], b[i]))
        constant[i] = np.ptp(x) == 0 or np.ptp(y) == 0
        found[i] = 0 if constant[i] else np.corrcoef(x, y)[0, 1]
    return pa.table({"symbol_a": pairs["symbol_a"].take(chosen), "symbol_b": pairs["symbol_b"].take(chosen),
                     "days": n[a, b].astype(np.int64), "corr": pa.array(found, mask=constant)})


def return_correlations(returns: DataFrame, run_symbols: DataFrame, min_days: int = 60, block: int = SYMBOLS_A_BLOCK) -> DataFrame:
    """Correlation of daily returns for every pair of symbols requested in the same run.

    ``run_symbols`` holds ``(run_id, symbol)``.  Symbols are dealt into blocks of about ``block``,
    and each two blocks meet in one task with the pairs requested between them.  Returns are so
    copied once for each block, not for each pair.
    """
    rets = materialize(returns.where(is_number(F.col("ret"))).select("symbol", "day", "ret"), "daily-returns")
    blocks = 1 + rets.select("symbol").distinct().count() // block

    def own(symbol: str) -> Column:
        return F.pmod(F.hash(symbol), F.lit(blocks))

    a, b = (run_symbols.distinct().select("run_id", F.col("symbol").alias(f"symbol_{side}")) for side in "ab")
    pairs = a.join(b, "run_id").where("symbol_a < symbol_b").select("symbol_a", "symbol_b").distinct()
    pairs = pairs.select(F.least(own("symbol_a"), own("symbol_b")).alias("low"), F.greatest(own("symbol_a"), own("symbol_b")).alias("high"), "*")
    copies = rets.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    copies = copies.select(F.least(own("symbol"), "other").alias("low"), F.greatest(own("symbol"), "other").alias("high"), "symbol", "day", "ret")
    return pairs.groupBy("low", "high").cogroup(copies.groupBy("low", "high")).applyInArrow(
        lambda asked, known: _correlations(asked, known, min_days), "symbol_a string, symbol_b string, days long, corr double")
