"""Output table specs: schema, key fields, write mode and required fields."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BAR = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
PRICE_HISTORY = T.ArrayType(BAR)


def _s(name, dtype=T.StringType()):
    return T.StructField(name, dtype)


STOCKS_SCHEMA = T.StructType(
    [_s("ticker"), _s("company_name"), _s("sector"), _s("industry"), _s("business_summary")]
    + [_s(c, T.DoubleType()) for c in (
        "current_price", "fifty_two_week_high", "fifty_two_week_low", "market_cap",
        "trailing_pe", "forward_pe", "revenue_growth", "earnings_growth", "profit_margins",
        "return_on_equity", "debt_to_equity", "free_cashflow", "total_revenue", "beta",
        "dividend_yield")]
    + [_s("recommendation"), _s("target_mean_price", T.DoubleType()), _s("analyst_count", T.LongType()),
       _s("price_history", PRICE_HISTORY), _s("fetched_at", T.TimestampType()), _s("source")]
)

NEWS_SCHEMA = T.StructType(
    [_s("title"), _s("url"), _s("published_at"), _s("source_name"), _s("content"),
     _s("tickers_mentioned", T.ArrayType(T.StringType())), _s("fetched_at", T.TimestampType())]
)

FILINGS_SCHEMA = T.StructType(
    [_s("ticker"), _s("company_name"), _s("filing_type"), _s("accession_number"), _s("filed_date"),
     _s("period_of_report"), _s("content"), _s("url"), _s("fetched_at", T.TimestampType())]
)


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its schema, key fields, write mode and required columns.

    ``non_empty`` lists required string fields that must also be non-empty.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    mode: str
    required: tuple[str, ...]
    non_empty: tuple[str, ...] = field(default=())


STOCKS = TableSpec(
    "stocks", STOCKS_SCHEMA, ("ticker",), "replace",
    required=("ticker", "company_name", "price_history", "fetched_at", "source"),
    non_empty=("ticker", "company_name"),
)
NEWS = TableSpec(
    "news", NEWS_SCHEMA, ("url",), "skip",
    required=("title", "url", "published_at", "source_name", "tickers_mentioned", "fetched_at"),
    non_empty=("title", "url", "published_at", "source_name"),
)
FILINGS = TableSpec(
    "filings", FILINGS_SCHEMA, ("accession_number",), "skip",
    required=("ticker", "company_name", "filing_type", "accession_number", "filed_date",
              "period_of_report", "content", "url", "fetched_at"),
    non_empty=("ticker", "company_name", "filing_type", "accession_number", "content", "url"),
)

# Source labels of the run summary.
SOURCE_LABELS = {"stocks": "Stock", "news": "RSS News", "filings": "SEC Filings"}
