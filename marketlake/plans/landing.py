"""Reports on the landings themselves: re-deliveries, late arrivals and requests that landed nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import stocks as stock_ops
from marketlake.plans import news as news_plan
from marketlake.sources.landing import read_landed
from marketlake.sources.quotes import parsed_quotes

# Natural key of every landed table that may hold re-delivered copies.
NATURAL_KEYS = {
    "quotes": ["ticker_pos", "landed_at"],
    "price_bars": ["ticker_pos", "landed_at", "Date"],
    "feed_payloads": ["fetch_id"],
    "filing_index": ["accession_number"],
}


def _duplicates(df: DataFrame, name: str, key: list[str]) -> DataFrame:
    """One row: rows, distinct whole rows (NULL equals NULL, NaN equals NaN), repeats, keys seen twice.

    Whole rows are counted by a digest, so that documents are not shuffled, then per natural key, and one final
    aggregate gives all four numbers; every step combines map-side.
    """
    # 0.0 and -0.0 are equal; as JSON, times would lose their microseconds.
    exact = {"double": lambda c: c + 0.0, "timestamp": F.unix_micros}
    values = [exact.get(kind, lambda c: c)(F.col(c)) for c, kind in df.dtypes]
    digest = F.sha2(F.to_json(F.struct(*(v.alias(c) for v, c in zip(values, df.columns, strict=True)))), 256)
    per_row = df.groupBy(*key, digest.alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*key).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("d"))
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("d"), F.lit(0)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("keys_repeated"),
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("keys_repeated").cast("bigint").alias("keys_repeated"),
    )


def landing_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Per landing table: rows, distinct rows, repeated rows and natural keys seen twice."""
    parts = [_duplicates(read_landed(spark, base, t), t, key) for t, key in NATURAL_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_landings(spark: SparkSession, base: str, lag: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Quote landings late against their run's start and feed downloads late against their fetch."""
    wl = read_landed(spark, base, "watchlist").select("ticker_pos", "run_started_at")
    quotes = read_landed(spark, base, "quotes").select("ticker_pos", "landed_at").join(wl, "ticker_pos")
    feeds = read_landed(spark, base, "feed_payloads").select("fetch_id", "fetched_at", "landed_at")
    limit = lag.total_seconds()

    def seconds(later, earlier):
        return F.unix_micros(later) - F.unix_micros(earlier)

    q = quotes.select(F.lit("quotes").alias("table_name"), F.col("ticker_pos").alias("id"),
                      seconds(F.col("landed_at"), F.col("run_started_at")).alias("us"))
    f = feeds.select(F.lit("feed_payloads").alias("table_name"), F.col("fetch_id").alias("id"),
                     seconds(F.col("landed_at"), F.col("fetched_at")).alias("us"))
    late = q.unionByName(f).where(F.col("us") > F.lit(int(limit * 1_000_000)))
    return late.groupBy("table_name", "id").agg(
        F.max(F.floor(F.col("us") / 1_000_000)).cast("bigint").alias("delay_seconds")
    )


def unfetched_requests(spark: SparkSession, base: str) -> DataFrame:
    """Watchlist entries missing a quote, a valid quote, bars or a usable feed item."""
    wl = read_landed(spark, base, "watchlist").select("ticker_pos", F.upper("ticker_raw").alias("symbol"))
    quotes = read_landed(spark, base, "quotes")
    has_quote = quotes.select("ticker_pos").distinct().withColumn("has_quote", F.lit(True))
    valid = stock_ops.valid_quotes(parsed_quotes(quotes, dedupe=False)).select("ticker_pos").distinct().withColumn(
        "has_valid_quote", F.lit(True)
    )
    bars = read_landed(spark, base, "price_bars").select("ticker_pos").distinct().withColumn("has_bars", F.lit(True))
    usable = news_plan.usable_feed_entries(spark, base, cap=None)
    items = usable.where(F.col("ticker_pos").isNotNull()).select("ticker_pos").distinct().withColumn(
        "has_feed_items", F.lit(True)
    )
    flags = ["has_quote", "has_valid_quote", "has_bars", "has_feed_items"]
    out = wl
    for part in (has_quote, valid, bars, items):
        out = out.join(part, "ticker_pos", "left")
    out = out.select("ticker_pos", "symbol", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in flags])
    any_missing = F.lit(False)
    for c in flags:
        any_missing = any_missing | ~F.col(c)
    return out.where(any_missing)


def append_unkeyed(spark: SparkSession, base: str, cutoff: dt.datetime | None = None,
                   table: str | None = None) -> DataFrame:
    """Raw quote landings stored without keys: earlier landings, then the later ones appended.

    Every row is kept, repeats included, so the row counts add up exactly.  The append
    returns the batch's saved count (its row count); the result is the stored table.
    """
    from marketlake.operators import tables
    from marketlake.plans.common import default_cutoff
    from marketlake.session import fresh_work_dir

    quotes = read_landed(spark, base, "quotes").select("ticker_pos", "landed_at", "payload")
    if cutoff is None:
        cutoff = default_cutoff(read_landed(spark, base, "watchlist"))
    early = F.col("landed_at") < F.lit(cutoff).cast("timestamp")
    table = table or fresh_work_dir(spark, "quotes-unkeyed")
    tables.append_unkeyed(spark, quotes.where(early), table, batch=0)
    tables.append_unkeyed(spark, quotes.where(~early), table, batch=1)
    return tables.read_table(spark, table, quotes.schema, "append")
