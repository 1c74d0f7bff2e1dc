"""Stock steps: validate quotes, map them to profiles, nest bars, build stock records.

Per-entry groups are bounded: one quote landing and at most two years of daily bars
per watchlist entry.  Aggregations are used instead of windows wherever a key (a
symbol) can recur without bound across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Vendor quote key -> stored stocks column, for the 20 keys copied as they are.
PROFILE_COPIED = {
    "sector": "sector",
    "industry": "industry",
    "longBusinessSummary": "business_summary",
    "fiftyTwoWeekHigh": "fifty_two_week_high",
    "fiftyTwoWeekLow": "fifty_two_week_low",
    "marketCap": "market_cap",
    "trailingPE": "trailing_pe",
    "forwardPE": "forward_pe",
    "revenueGrowth": "revenue_growth",
    "earningsGrowth": "earnings_growth",
    "profitMargins": "profit_margins",
    "returnOnEquity": "return_on_equity",
    "debtToEquity": "debt_to_equity",
    "freeCashflow": "free_cashflow",
    "totalRevenue": "total_revenue",
    "beta": "beta",
    "dividendYield": "dividend_yield",
    "recommendationKey": "recommendation",
    "targetMeanPrice": "target_mean_price",
    "numberOfAnalystOpinions": "analyst_count",
}
PROFILE_COLUMNS = (
    "ticker", "company_name", "sector", "industry", "business_summary", "current_price",
    "fifty_two_week_high", "fifty_two_week_low", "market_cap", "trailing_pe", "forward_pe",
    "revenue_growth", "earnings_growth", "profit_margins", "return_on_equity", "debt_to_equity",
    "free_cashflow", "total_revenue", "beta", "dividend_yield", "recommendation",
    "target_mean_price", "analyst_count",
)
HISTORY_TYPE = "array<struct<date:string,open:double,high:double,low:double,close:double,volume:bigint>>"


def has_quote_keys(raw: Column) -> Column:
    """A quote is accepted when the object has a ``symbol`` or ``shortName`` key (any value)."""
    return raw.isNotNull() & (F.map_contains_key(raw, "symbol") | F.map_contains_key(raw, "shortName"))


def valid_quotes(parsed: DataFrame) -> DataFrame:
    """Parsed landings whose payload is a JSON object with a symbol or shortName key."""
    return parsed.where(has_quote_keys(F.col("raw")))


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def profile_columns(requested: Column) -> list[Column]:
    """Stock profile columns from the typed quote ``q`` and the requested symbol.

    Fallbacks follow truthiness: an empty name or a zero price falls through like NULL;
    the last alternative is taken as is, and NaN does not fall through.
    """
    def q(key: str) -> Column:
        return F.col(f"q.{key}")

    by_name = {
        "ticker": F.upper(requested),
        "company_name": F.coalesce(_non_empty(q("shortName")), _non_empty(q("longName")), requested),
        "current_price": F.coalesce(F.when(q("currentPrice") != 0, q("currentPrice")), q("previousClose")),
    }
    by_name.update({stored: q(key) for key, stored in PROFILE_COPIED.items()})
    return [by_name[n].alias(n) for n in PROFILE_COLUMNS]


def stock_profiles(valid: DataFrame) -> DataFrame:
    return valid.select("ticker_pos", "landed_at", *profile_columns(F.col("ticker")))


def latest_per_entry(df: DataFrame, key: str = "ticker_pos", ts: str = "landed_at") -> DataFrame:
    """The row with the latest ``ts`` for every ``key`` (an aggregate, combined map-side)."""
    rest = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*rest), F.col(ts)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in rest])


def volume_missing(volume: Column) -> Column:
    return volume.isNull() | F.isnan(volume)


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Stored bar form: local date text, OHLC as landed, volume truncated to a whole number."""
    vol = F.col("Volume")
    return bars.select(
        "ticker_pos",
        "landed_at",
        F.substring("Date", 1, 10).alias("date"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.when(~volume_missing(vol), vol.try_cast("bigint")).alias("volume"),
        (~volume_missing(vol)).alias("volume_ok"),
    )


def _one_per_day(bars: Column) -> Column:
    """A sorted bar list with the first bar of each day only."""
    return F.filter(bars, lambda x, i: (i == 0) | (x["date"] != F.get(bars, i - 1)["date"]))


def landing_histories(window_bars: DataFrame) -> DataFrame:
    """One date-ordered bar list per entry and landing.

    ``window_bars`` are scanned bars (lower-case value columns, ``day``) that may still hold
    re-delivered copies.  Lists are bounded by the trailing-year window; copies of a day are
    dropped.  ``has_nan_volume`` flags a bar whose volume was NaN or NULL.
    """
    vol = F.col("volume")
    bar = F.struct(
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        F.col("open"), F.col("high"), F.col("low"), F.col("close"),
        F.when(~volume_missing(vol), vol.try_cast("bigint")).alias("volume"),
    )
    return window_bars.groupBy("ticker_pos", "landed_at").agg(
        F.array_sort(F.collect_list(bar)).alias("bars"),
        F.max(volume_missing(vol)).alias("has_nan_volume"),
    ).select("ticker_pos", "landed_at", _one_per_day(F.col("bars")).cast(HISTORY_TYPE).alias("price_history"), "has_nan_volume")


def merge_landings(histories: DataFrame) -> DataFrame:
    """Each entry's latest landing, put together from lists that hold parts of it."""
    whole = histories.groupBy("ticker_pos", "landed_at").agg(
        F.array_sort(F.flatten(F.collect_list("price_history"))).alias("bars"), F.max("has_nan_volume").alias("has_nan_volume"))
    return latest_per_entry(whole.select("ticker_pos", "landed_at", _one_per_day(F.col("bars")).alias("price_history"), "has_nan_volume"))


def nest_price_history(window_bars: DataFrame) -> DataFrame:
    """One date-ordered bar list per entry, from its latest landing; see :func:`landing_histories`."""
    return latest_per_entry(landing_histories(window_bars)).select("ticker_pos", "price_history", "has_nan_volume")


def attach_price_history(profiles: DataFrame, nested: DataFrame) -> DataFrame:
    """Left join of profiles to bar lists; no bars gives an empty list and keeps the row."""
    return profiles.join(nested, "ticker_pos", "left").select(
        *profiles.columns,
        F.coalesce(F.col("price_history"), F.array().cast(HISTORY_TYPE)).alias("price_history"),
        F.coalesce(F.col("has_nan_volume"), F.lit(False)).alias("has_nan_volume"),
    )

