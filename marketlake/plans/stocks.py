"""The stocks job and the reports on quotes, bars and the stocks table.

Job: every watchlist entry's latest quote landing, if it is a JSON object with a
``symbol`` or ``shortName`` key, becomes a profile record with the entry's
trailing-year bars.  Records with a NaN volume in the window or a bad payload go to
quarantine.  Accepted records replace older ones per ticker in arrival order
``(run_started_at, ticker_pos)``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import bars as bar_ops
from marketlake.operators import stocks as ops
from marketlake.operators.conform import conform
from marketlake.operators import history, tables
from marketlake.operators.tables import write_snapshot
from marketlake.operators.tables import classify_changes, read_table
from marketlake.plans.common import default_cutoff, run_ts_lit
from marketlake.schemas import STOCKS
from marketlake.session import fresh_work_dir, materialize
from marketlake.sources.bars import scan_price_bars as scan_bars
from marketlake.sources.landing import read_landed
from marketlake.sources.quotes import (DOUBLE_KEYS, LONG_KEYS, READ_KEYS, parsed_quotes,
                                       raw_fields, typed_fields)
from marketlake.sources.quotes import scan_quotes as scan_quote_payloads
from marketlake.sources.watchlist import run_entries, ticker_universe as universe

# Label stored in the `source` column of every stock record (the quote vendor).
DEFAULT_SOURCE = "yfinance"
ARRIVAL = ["run_started_at", "ticker_pos"]


log = logging.getLogger(__name__)


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Each entry's latest quote landing, parsed (``raw`` map and typed ``q``).

    One aggregate picks the latest landing (re-delivered copies are identical, so it
    absorbs them too); only the chosen payloads are parsed.
    """
    latest = ops.latest_per_entry(quotes.select("ticker_pos", "ticker", "landed_at", "payload"))
    return latest.select(
        "ticker_pos", "ticker", "landed_at",
        raw_fields(F.col("payload")).alias("raw"), typed_fields(F.col("payload")).alias("q"),
    )


def entry_histories(entries: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Bar list and NaN-volume flag of every entry's latest bar landing in its window."""
    return ops.nest_price_history(scan_bars(entries, price_bars, dedupe=False))


def stock_candidates(spark: SparkSession, base: str, run_ts=None, source: str = DEFAULT_SOURCE,
                     watchlist: DataFrame | None = None, quotes: DataFrame | None = None,
                     price_bars: DataFrame | None = None, histories: DataFrame | None = None) -> DataFrame:
    """Every entry's quote as a stock record with ``status`` / ``reason`` and arrival order.

    ``histories`` takes the place of the bar lists nested from ``price_bars``.
    Reasons, first that applies: bad_payload, no_symbol_key, nan_volume, missing_required.
    """
    wl = watchlist if watchlist is not None else read_landed(spark, base, "watchlist")
    qt = quotes if quotes is not None else read_landed(spark, base, "quotes")
    entries = run_entries(wl)
    if histories is None:
        histories = entry_histories(entries, price_bars if price_bars is not None else read_landed(spark, base, "price_bars"))
    q = latest_quotes(qt).join(entries.select("ticker_pos", "run_started_at", F.col("ticker").alias("entry_ticker")),
                               "ticker_pos")
    rec = ops.attach_price_history(
        q.select("ticker_pos", "run_started_at", "landed_at", "entry_ticker", "raw",
                 *ops.profile_columns(F.col("ticker"))),
        histories,
    )
    defaults = {"fetched_at": run_ts_lit(run_ts), "source": F.lit(source)}
    conformed = conform(rec, STOCKS, defaults, extra=("ticker_pos", "run_started_at", "landed_at", "entry_ticker",
                                                      "raw", "has_nan_volume"))
    reason = (
        F.when(F.col("raw").isNull(), "bad_payload")
        .when(~ops.has_quote_keys(F.col("raw")), "no_symbol_key")
        .when(F.col("has_nan_volume"), "nan_volume")
        .when(F.col("status") == "rejected", "missing_required")
    )
    return conformed.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "ok").otherwise("rejected")
    ).drop("raw")


def accepted_stocks(candidates: DataFrame) -> DataFrame:
    """Stock candidates that passed every check."""
    return candidates.where(F.col("status") == "ok")


def store_stocks(spark: SparkSession, candidates: DataFrame, table: str, batch: int | None = None,
                 order: list[str] | None = None) -> int:
    """Quarantine rejected records, replace-upsert accepted ones by ticker.

    Returns the number of records saved (every accepted record).
    """
    order = order or ARRIVAL
    keep = [*STOCKS.schema.fieldNames(), *[c for c in order if c not in STOCKS.schema.fieldNames()],
            "ticker_pos", "status", "reason"]
    batch = tables.next_batch(spark, table) if batch is None else batch
    with tables.staged_batch(spark, candidates.select(*dict.fromkeys(keep)), table, batch) as accepted:
        return tables.upsert_replace(
            spark, accepted.select(*STOCKS.schema.fieldNames(), *order), table, STOCKS.keys, order,
            batch, STOCKS.schema, stage=False,
        )


# ---------------------------------------------------------------- queries


def ingest_stocks(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                  source: str = DEFAULT_SOURCE, table: str | None = None) -> DataFrame:
    """Run the stocks job into a stored table and return the stored rows."""
    table = table or fresh_work_dir(spark, "stocks")
    saved = store_stocks(spark, stock_candidates(spark, base, run_ts, source), table)
    log.info("stocks: %d records saved in %s", saved, table)
    return read_table(spark, table, STOCKS.schema, "replace")


def ticker_universe(spark: SparkSession, base: str) -> DataFrame:
    """Every watchlist entry with the upper-cased symbol the jobs use."""
    return universe(read_landed(spark, base, "watchlist"))


def scan_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct quote landing: parse flag, sorted keys and typed values of a few read keys."""
    return scan_quote_payloads(read_landed(spark, base, "quotes"))


def valid_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quote landings the stock job accepts: a JSON object with a symbol or shortName key."""
    return ops.valid_quotes(parsed_quotes(read_landed(spark, base, "quotes"))).select(
        "ticker_pos", "ticker", "landed_at", "payload"
    )


def stock_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Stock profile columns of every valid quote landing, with the name and price fallbacks."""
    return ops.stock_profiles(ops.valid_quotes(parsed_quotes(read_landed(spark, base, "quotes"))))


def scan_price_bars(spark: SparkSession, base: str) -> DataFrame:
    """Distinct bars of every landing inside the trailing year before its run date."""
    return scan_bars(run_entries(read_landed(spark, base, "watchlist")), read_landed(spark, base, "price_bars"))


def normalize_bars(spark: SparkSession, base: str) -> DataFrame:
    """Distinct landed bars in stored form: local date text, whole-number volume, a volume flag."""
    bars = read_landed(spark, base, "price_bars").dropDuplicates(["ticker_pos", "landed_at", "Date"])
    return ops.normalize_bars(bars)


def nest_price_history(spark: SparkSession, base: str) -> DataFrame:
    """The date-ordered bar list of each entry's latest bar landing inside its window."""
    entries = run_entries(read_landed(spark, base, "watchlist"))
    return entry_histories(entries, read_landed(spark, base, "price_bars")).select("ticker_pos", "price_history")


def _latest_valid_profiles(spark, base):
    """Profile of each entry's latest valid quote landing."""
    valid = ops.valid_quotes(parsed_quotes(read_landed(spark, base, "quotes"), dedupe=False))
    latest = ops.latest_per_entry(valid.select("ticker_pos", "ticker", "landed_at", "raw", "q"))
    return latest.select("ticker_pos", "landed_at", *ops.profile_columns(F.col("ticker")))


def attach_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Each entry's latest valid profile with its bar list (empty when there are none)."""
    entries = run_entries(read_landed(spark, base, "watchlist"))
    attached = ops.attach_price_history(
        _latest_valid_profiles(spark, base), entry_histories(entries, read_landed(spark, base, "price_bars"))
    )
    return attached.select("ticker_pos", "ticker", "company_name", "current_price", "price_history", "has_nan_volume")


def conform_stocks(spark: SparkSession, base: str, run_ts=None, work: str | None = None) -> DataFrame:
    """Status and first reason of every entry's latest quote as a stock record.

    Accepted records go to ``<work>/accepted``, rejected ones to ``<work>/quarantine``.
    """
    c = tables.write_conformed(spark, stock_candidates(spark, base, run_ts),
                               work or fresh_work_dir(spark, "conformed-stocks"), STOCKS.schema)
    return c.select("ticker_pos", F.col("entry_ticker").alias("ticker"), "status", "reason")


def _split_by_cutoff(spark, base, cutoff, run_ts=None):
    cand = materialize(accepted_stocks(stock_candidates(spark, base, run_ts)), "stock-records")
    if cutoff is None:
        cutoff = default_cutoff(read_landed(spark, base, "watchlist"))
    early = F.col("run_started_at") < F.lit(cutoff).cast("timestamp")
    return cand.where(early), cand.where(~early)


def classify_stock_changes(spark: SparkSession, base: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Label later runs' accepted records insert or replace against the earlier runs' table."""
    stored, batch = _split_by_cutoff(spark, base, cutoff)
    labelled = classify_changes(batch, stored, ["ticker"], ARRIVAL, "replace", "insert")
    return labelled.select("ticker_pos", "ticker", "action")


def upsert_replace(spark: SparkSession, base: str, cutoff: dt.datetime | None = None,
                   table: str | None = None) -> DataFrame:
    """Store the earlier runs, then replace-upsert the later runs; returns the new table."""
    stored, batch = _split_by_cutoff(spark, base, cutoff)
    table = table or fresh_work_dir(spark, "stocks-replace")
    store_stocks(spark, stored, table, batch=0)
    saved = store_stocks(spark, batch, table, batch=1)
    return read_table(spark, table, STOCKS.schema, "replace").select(
        "ticker", "company_name", "sector", "current_price", F.lit(saved).cast("bigint").alias("saved")
    )


VERSION_FIELDS = ("company_name", "sector", "industry", "current_price", "market_cap", "recommendation",
                  "target_mean_price", "analyst_count")
HISTORY_KEEP = ()


def stock_profile_history(spark: SparkSession, base: str, cutoff: dt.datetime | None = None,
                          table: str | None = None) -> DataFrame:
    """Every version of each symbol's profile with validity intervals.

    The history of the runs before ``cutoff`` is stored first, then the later runs'
    records are merged into it (closing open versions, adding new ones), as a
    scheduled job would do run after run.
    """
    rec = accepted_stocks(stock_candidates(spark, base)).select("ticker", *ARRIVAL, *VERSION_FIELDS)
    if cutoff is None:
        cutoff = default_cutoff(read_landed(spark, base, "watchlist"))
    early = F.col("run_started_at") < F.lit(cutoff).cast("timestamp")
    table = table or fresh_work_dir(spark, "profile-history")
    first = history.history_from_records(rec.where(early), VERSION_FIELDS, HISTORY_KEEP)
    write_snapshot(spark, first, table, 0)
    stored = read_table(spark, table, first.schema, "replace")
    merged = history.merge_history(stored, rec.where(~early), VERSION_FIELDS, HISTORY_KEEP)
    write_snapshot(spark, merged, table, 1)
    return read_table(spark, table, first.schema, "replace").select(
        "ticker", "version", "valid_from", "valid_to", "is_current",
        "company_name", "sector", "current_price", "market_cap", "recommendation",
    )


def _stocks_table(spark, base, table):
    return table if table is not None else ingest_stocks(spark, base)


def sector_summary(spark: SparkSession, base: str, table: DataFrame | None = None) -> DataFrame:
    """Per sector: symbols, market-cap coverage, total and lower-median cap, mean trailing P/E."""
    st = _stocks_table(spark, base, table)
    cap = F.when(bar_ops.is_number(F.col("market_cap")), F.col("market_cap"))
    pe = F.when(bar_ops.is_number(F.col("trailing_pe")), F.col("trailing_pe"))
    return st.groupBy("sector").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count(cap).alias("with_market_cap"),
        F.sum(cap).alias("total_market_cap"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN NOT isnan(market_cap) THEN market_cap END)")
        .alias("median_market_cap"),
        F.avg(pe).alias("mean_trailing_pe"),
    )


def fundamentals_screen(spark: SparkSession, base: str, max_trailing_pe: float = 25.0,
                        min_revenue_growth: float = 0.05, max_debt_to_equity: float = 150.0,
                        min_analysts: int = 5, table: DataFrame | None = None) -> DataFrame:
    """Stocks passing valuation and quality thresholds; a NULL or NaN operand fails."""
    st = _stocks_table(spark, base, table)
    num = bar_ops.is_number
    pe, rg, de = F.col("trailing_pe"), F.col("revenue_growth"), F.col("debt_to_equity")
    keep = (
        num(pe) & (pe > 0) & (pe <= max_trailing_pe)
        & num(rg) & (rg >= min_revenue_growth)
        & num(de) & (de <= max_debt_to_equity)
        & F.col("analyst_count").isNotNull() & (F.col("analyst_count") >= min_analysts)
    )
    upside = F.when(
        F.col("target_mean_price").isNotNull() & F.col("current_price").isNotNull() & (F.col("current_price") != 0),
        F.col("target_mean_price") / F.col("current_price") - 1,
    )
    return st.where(keep).select("ticker", "trailing_pe", "revenue_growth", "debt_to_equity", "analyst_count",
                                 upside.alias("upside"))


def _consolidated(spark, base, values=bar_ops.VALUES):
    return bar_ops.consolidated_bars(read_landed(spark, base, "price_bars"), values)


def latest_bar_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """The most recent consolidated daily bar of every symbol."""
    return bar_ops.latest_bar_per_symbol(_consolidated(spark, base, ("Open", "High", "Low", "Close", "Volume")))


def daily_returns(spark: SparkSession, base: str) -> DataFrame:
    """Close-to-close simple and log returns per symbol and day."""
    return bar_ops.daily_returns(_consolidated(spark, base, ("Close",)))


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    """20- and 50-day simple moving averages of the close per symbol."""
    return bar_ops.moving_averages(_consolidated(spark, base, ("Close",)))


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    """20-day rolling volatility of daily log returns per symbol, and annualised."""
    return bar_ops.rolling_volatility(daily_returns(spark, base))


def monthly_ohlc(spark: SparkSession, base: str) -> DataFrame:
    """Monthly open, high, low, close and volume per symbol."""
    return bar_ops.monthly_ohlc(_consolidated(spark, base, ("Open", "High", "Low", "Close", "Volume")))


def corporate_actions(spark: SparkSession, base: str) -> DataFrame:
    """Dividend and split days per symbol."""
    return bar_ops.corporate_actions(_consolidated(spark, base, ("Dividends", "Stock_Splits")))


def filing_price_reaction(spark: SparkSession, base: str, days: int = 2, benchmark: str = "IDX") -> DataFrame:
    """How each listed filing moved its symbol's price, compared with a benchmark on the same days."""
    return bar_ops.filing_price_reaction(_consolidated(spark, base, ("Close",)), read_landed(spark, base, "filing_index"), days, benchmark)


def bar_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars whose close or volume changed between landings."""
    return bar_ops.bar_restatements(read_landed(spark, base, "price_bars"))


def bar_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Landed bars with NaN values, fractional or negative numbers, or impossible ranges."""
    return bar_ops.bar_anomalies(read_landed(spark, base, "price_bars"))


def return_correlations(spark: SparkSession, base: str, run_id: int | None = None,
                        min_days: int = 60) -> DataFrame:
    """Return correlations of symbol pairs requested together (in ``run_id``, or in any run)."""
    wl = read_landed(spark, base, "watchlist")
    if run_id is not None:
        wl = wl.where(F.col("run_id") == run_id)
    run_symbols = wl.select("run_id", F.upper("ticker_raw").alias("symbol"))
    return bar_ops.return_correlations(daily_returns(spark, base), run_symbols, min_days)


def week52_range_check(spark: SparkSession, base: str) -> DataFrame:
    """Vendor 52-week high/low against the extremes of the bars landed with the quote."""
    entries = run_entries(read_landed(spark, base, "watchlist"))
    bars = scan_bars(entries, read_landed(spark, base, "price_bars"), dedupe=False)
    num = bar_ops.is_number
    ext = bars.groupBy("ticker_pos").agg(
        F.max(F.when(num(F.col("high")), F.col("high"))).alias("bars_high"),
        F.min(F.when(num(F.col("low")), F.col("low"))).alias("bars_low"),
    )
    prof = _latest_valid_profiles(spark, base).join(ext, "ticker_pos")

    def gap(v, b):
        return F.when(F.col(v).isNotNull() & F.col(b).isNotNull() & (F.col(b) != 0), F.col(v) / F.col(b) - 1)

    return prof.select(
        "ticker_pos", "ticker",
        F.col("fifty_two_week_high").alias("vendor_high"), "bars_high",
        gap("fifty_two_week_high", "bars_high").alias("high_gap"),
        F.col("fifty_two_week_low").alias("vendor_low"), "bars_low",
        gap("fifty_two_week_low", "bars_low").alias("low_gap"),
    )


def stale_quotes(spark: SparkSession, base: str, as_of: dt.datetime | None = None,
                 max_age: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Requested symbols whose last valid quote is missing or older than ``max_age``."""
    wl = read_landed(spark, base, "watchlist")
    quotes = read_landed(spark, base, "quotes")
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else None
    if as_of_col is None:
        as_of_col = F.lit(quotes.agg(F.max("landed_at")).first()[0]).cast("timestamp")
    symbols = wl.select("ticker_pos", F.upper("ticker_raw").alias("symbol"))
    valid = ops.valid_quotes(parsed_quotes(quotes, dedupe=False)).where(F.col("landed_at") <= as_of_col).select(
        "ticker_pos", "landed_at")
    last = valid.join(symbols, "ticker_pos").groupBy("symbol").agg(F.max("landed_at").alias("last_valid"))
    limit = as_of_col - F.make_dt_interval(secs=F.lit(max_age.total_seconds()))
    return symbols.select("symbol").distinct().join(last, "symbol", "left").select(
        "symbol", "last_valid", (F.col("last_valid").isNull() | (F.col("last_valid") < limit)).alias("stale")
    )


def quote_field_presence(spark: SparkSession, base: str) -> DataFrame:
    """Per read key: how often it is present, JSON null, empty text or numeric zero."""
    p = parsed_quotes(read_landed(spark, base, "quotes"))
    numeric = set(DOUBLE_KEYS) | set(LONG_KEYS)
    parts = []
    for k in READ_KEYS:
        raw_v = F.col("raw")[k]
        present = F.map_contains_key("raw", k)
        zero = (F.col(f"q.{k}") == 0) if k in numeric else F.lit(False)
        parts.append(F.struct(
            F.lit(k).alias("key_name"),
            present.alias("present"),
            (present & raw_v.isNull()).alias("is_null"),
            (present & (raw_v == "")).alias("is_empty"),
            (present & F.coalesce(zero, F.lit(False))).alias("is_zero"),
        ))
    parsed = p.where(F.col("raw").isNotNull()).select(F.explode(F.array(*parts)).alias("k"))
    per_key = parsed.groupBy(F.col("k.key_name").alias("key_name")).agg(
        F.count_if("k.present").alias("present"),
        F.count_if("k.is_null").alias("null_count"),
        F.count_if("k.is_empty").alias("empty_count"),
        F.count_if("k.is_zero").alias("zero_count"),
    )
    totals = p.agg(
        F.count_if(F.col("raw").isNotNull()).alias("parsed_total"),
        F.count_if(F.col("raw").isNull()).alias("unparsed"),
    ).first()
    keys = spark.createDataFrame([(k,) for k in READ_KEYS], "key_name string")
    return keys.join(per_key, "key_name", "left").select(
        "key_name",
        F.lit(totals["parsed_total"]).cast("bigint").alias("parsed_total"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("present", "null_count", "empty_count", "zero_count")],
        F.lit(totals["unparsed"]).cast("bigint").alias("unparsed"),
    )
