"""Landed vendor quote payloads (JSON objects) parsed into typed columns.

Only the 25 keys the stock job reads are typed; the rest of the payload is ignored.
Parsing accepts bare ``NaN`` / ``Infinity`` number tokens.  A value of the wrong type
reads as NULL without losing the other keys of the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The quote keys the stock job reads, with their types.
STRING_KEYS = ("symbol", "shortName", "longName", "sector", "industry",
               "longBusinessSummary", "recommendationKey")
DOUBLE_KEYS = ("currentPrice", "previousClose", "fiftyTwoWeekHigh", "fiftyTwoWeekLow",
               "marketCap", "trailingPE", "forwardPE", "revenueGrowth", "earningsGrowth",
               "profitMargins", "returnOnEquity", "debtToEquity", "freeCashflow",
               "totalRevenue", "beta", "dividendYield", "targetMeanPrice")
LONG_KEYS = ("numberOfAnalystOpinions",)
READ_KEYS = STRING_KEYS + DOUBLE_KEYS + LONG_KEYS

QUOTE_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in STRING_KEYS]
    + [T.StructField(k, T.DoubleType()) for k in DOUBLE_KEYS]
    + [T.StructField(k, T.LongType()) for k in LONG_KEYS]
)

_JSON_OPTS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}


def raw_fields(payload: Column) -> Column:
    """Top-level keys with their raw values as text; NULL unless the payload is an object."""
    return F.from_json(payload, T.MapType(T.StringType(), T.StringType()), _JSON_OPTS)


# A value in quotes that the parser would still take for a number.
_QUOTED_NUMBER = r'("\s*:\s*)"(?:NaN|[+-]?(?:Infinity|INF))"'


def typed_fields(payload: Column) -> Column:
    """The 25 read keys as a typed struct (NULL where absent, null or unreadable).

    Text is never read as a number, not even "NaN" or "Infinity".
    """
    plain = F.from_json(payload, QUOTE_SCHEMA, _JSON_OPTS)
    numbers = F.from_json(F.regexp_replace(payload, _QUOTED_NUMBER, "$1null"), QUOTE_SCHEMA, _JSON_OPTS)
    mixed = F.struct(*(plain[k].alias(k) for k in STRING_KEYS), *(numbers[k].alias(k) for k in DOUBLE_KEYS + LONG_KEYS))
    return F.when(payload.rlike(_QUOTED_NUMBER), mixed).otherwise(plain)


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """One row per landing ``(ticker_pos, landed_at)``; re-delivered copies count once."""
    return quotes.dropDuplicates(["ticker_pos", "landed_at"])


def parsed_quotes(quotes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Quote landings with ``raw`` (key -> text map) and ``q`` (typed struct).

    With ``dedupe=False`` re-delivered copies are kept, for callers whose next step (a
    max, a distinct key set) absorbs them anyway; that saves a shuffle of the payloads.
    """
    rows = distinct_quotes(quotes) if dedupe else quotes
    return rows.select(
        "ticker_pos", "ticker", "landed_at", "payload",
        raw_fields(F.col("payload")).alias("raw"),
        typed_fields(F.col("payload")).alias("q"),
    )


def scan_quotes(quotes: DataFrame) -> DataFrame:
    """Typed view of every distinct landing, with its sorted key list and a parse flag."""
    p = parsed_quotes(quotes)
    parsed = F.col("raw").isNotNull()
    return p.select(
        "ticker_pos",
        "ticker",
        "landed_at",
        parsed.alias("parsed"),
        F.when(parsed, F.array_sort(F.array_distinct(F.map_keys("raw")))).alias("keys"),
        F.col("q.symbol").alias("symbol"),
        F.col("q.shortName").alias("short_name"),
        F.col("q.longName").alias("long_name"),
        F.col("q.currentPrice").alias("current_price"),
        F.col("q.previousClose").alias("previous_close"),
        F.col("q.marketCap").alias("market_cap"),
        F.col("q.numberOfAnalystOpinions").alias("analyst_count"),
    )
