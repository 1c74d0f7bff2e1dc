"""News steps: resolve feed entries, filter, match generic items to symbols, de-duplicate,
tag tickers and give each item its body text.

Order of the steps matters: cap -> require URL and title -> mention filter (generic
feeds only) -> de-duplicate per watchlist entry.  Rejected entries use up the cap but
never claim their URL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import paragraph_text, unicode_strip
from marketlake.functions.tokens import ticker_tags, title_tokens
from marketlake.operators.tables import first_per_key

# Only the first this many items of each download count.
FEED_CAP = 50
# Visiting order of a watchlist entry's candidates.
VISIT_ORDER = ["feed_pos", "fetch_id", "entry_pos"]


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def with_feed(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Entries with their feed's registry name and whether it is a market-wide one."""
    return entries.join(feeds.select("feed_pos", "feed_name", "generic"), "feed_pos", "left")


def resolve_entries(entries: DataFrame, run_ts: dt.datetime, keep=()) -> DataFrame:
    """URL, title, published text, outlet and summary of each entry, with fallbacks.

    An empty string counts as missing everywhere.  url: link, else id.  title: stripped
    of Unicode White_Space (NULL if nothing is left).  published: stripped pubDate,
    else ``run_ts`` in ISO form.  source_name: the item's source text, else the feed's
    registry name.  summary: the description, markup kept.
    """
    iso = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat() if run_ts.tzinfo else run_ts.isoformat()
    return entries.select(
        "fetch_id", "entry_pos", *keep,
        F.coalesce(_non_empty(F.col("link")), _non_empty(F.col("id"))).alias("url"),
        _non_empty(unicode_strip(F.col("title"))).alias("title"),
        F.coalesce(_non_empty(unicode_strip(F.col("published"))), F.lit(iso)).alias("published"),
        F.coalesce(_non_empty(F.col("source_title")), F.col("feed_name")).alias("source_name"),
        _non_empty(F.col("description")).alias("summary"),
    )


def usable_entries(resolved: DataFrame) -> DataFrame:
    """Entries with a non-empty URL and a non-blank title."""
    return resolved.where(
        F.col("url").isNotNull() & (F.col("url") != "") & F.col("title").isNotNull() & (F.col("title") != "")
    )


def cap_feed_entries(entries: DataFrame, n: int = FEED_CAP) -> DataFrame:
    """First ``n`` items of each download (positions count every item block)."""
    return entries.where(F.col("entry_pos") < n)


def match_ticker_mentions(generic_usable: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Generic entries joined to every entry of the same run whose symbol is a title token.

    Titles are split into distinct tokens and equi-joined on ``(run_id, token)``, so no
    entry is compared with every symbol.
    """
    tokens = generic_usable.select(
        "*", F.explode(F.array_distinct(title_tokens(F.col("title")))).alias("token")
    )
    symbols = watchlist.select("run_id", "ticker_pos", F.upper("ticker_raw").alias("token"))
    return tokens.drop("ticker_pos").join(symbols, ["run_id", "token"]).withColumn("ticker", F.col("token")).drop("token")


def dedupe_urls(candidates: DataFrame) -> DataFrame:
    """Per watchlist entry, the first candidate of every URL in visiting order."""
    return first_per_key(candidates, ["ticker_pos", "url"], VISIT_ORDER)


def with_tags(rows: DataFrame) -> DataFrame:
    """``tickers_mentioned``: the visiting symbol, then other tokens that look like symbols."""
    return rows.withColumn("tickers_mentioned", ticker_tags(F.col("title"), F.col("primary")))


def best_pages(pages: DataFrame) -> DataFrame:
    """Per URL, the latest successful download (ties: longer html, then greater html)."""
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    order = F.struct("fetched_at", F.length("html"), "html")
    return ok.groupBy("url").agg(F.max_by(F.col("html"), order).alias("html"))


def backfill_content(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """``content``: the summary if present, else the paragraph text of the URL's page.

    Only pages of URLs without a summary are read, each one's text is extracted once, and
    the rows meet the extracted text, never the html.
    """
    wanted = rows.where(F.col("summary").isNull()).select("url").distinct()
    texts = best_pages(pages.join(wanted, "url", "left_semi")).select("url", paragraph_text(F.col("html")).alias("_page_text"))
    missing = F.col("summary").isNull()
    return (
        rows.join(texts, "url", "left")
        .withColumn("content", F.coalesce("summary", "_page_text"))
        .withColumn("from_page", missing & F.col("_page_text").isNotNull())
        .drop("_page_text")
    )
