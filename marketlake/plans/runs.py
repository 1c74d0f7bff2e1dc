"""Whole runs: any subset of the three jobs over chosen runs, per-run totals and per-entry counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.filings import FILING_FORMS
from marketlake.operators.tables import first_per_key
from marketlake.plans import filings as filing_plan
from marketlake.plans import news as news_plan
from marketlake.plans import stocks as stock_plan
from marketlake.schemas import SOURCE_LABELS
from marketlake.session import fresh_work_dir, materialize
from marketlake.sources.landing import read_landed

SOURCES = ("stocks", "news", "filings")


def check_sources(sources) -> list[str]:
    chosen = list(dict.fromkeys(sources))
    unknown = [s for s in chosen if s not in SOURCES]
    if unknown:
        raise ValueError(f"unknown source(s): {unknown}; choose from {list(SOURCES)}")
    return chosen


def ingest_all_sources(spark: SparkSession, base: str, run_ids=None, sources=SOURCES,
                       run_ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Run the chosen jobs over the chosen runs' entries, each into its own fresh table.

    Unknown source names fail before any write.  Each job writes and commits its own
    table, so finished sources survive a later failure.  Returns one row per chosen
    source: label, saved count and the number of watchlist entries of the chosen runs.
    """
    chosen = check_sources(sources)
    wl = read_landed(spark, base, "watchlist")
    if run_ids is not None:
        wl = wl.where(F.col("run_id").isin(list(run_ids)))
    root = root or fresh_work_dir(spark, "run")
    entries = wl.count()
    results = []
    for source in chosen:
        table = f"{root}/{source}"
        if source == "stocks":
            cands = stock_plan.stock_candidates(spark, base, run_ts, watchlist=wl)
            saved = stock_plan.store_stocks(spark, cands, table)
        elif source == "news":
            saved = news_plan.store_news(spark, news_plan.news_rows(spark, base, run_ts, watchlist=wl), table)
        else:
            saved = filing_plan.store_filings(spark, filing_plan.build_filings(spark, base, run_ts, watchlist=wl), table)
        results.append((SOURCE_LABELS[source], int(saved), int(entries)))
    return spark.createDataFrame(results, "source string, total_saved bigint, tickers_count bigint")


def _filing_rows_per_entry(spark, base, wl, run_ts=None):
    """Filing records each watchlist entry builds: those of its symbol."""
    records = filing_plan.build_filings(spark, base, run_ts, watchlist=wl)
    entries = wl.select("ticker_pos", "run_started_at", F.upper("ticker_raw").alias("ticker"))
    form_order = F.array_position(F.array(*[F.lit(f) for f in FILING_FORMS]), F.col("filing_type"))
    return records.select("ticker", "filing_type", "accession_number").join(entries, "ticker").withColumn(
        "form_order", form_order
    )


def _first_arrivals(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Rows that win their key in arrival order (what a sequential skip upsert inserts)."""
    return first_per_key(rows.select(key, *order), [key], order)


def run_summary(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per run and source: records saved when runs are applied in start order, and list length.

    Stocks save every accepted record; news and filings save keys first seen in the
    run.  Computed in one pass: the first arrival of every key is found with an
    aggregate, instead of replaying the runs one by one.
    """
    wl = read_landed(spark, base, "watchlist")
    run_of = wl.select("ticker_pos", "run_id")
    sizes = wl.groupBy("run_id").agg(F.count(F.lit(1)).alias("tickers_count"))

    stocks = stock_plan.accepted_stocks(stock_plan.stock_candidates(spark, base, run_ts)).select("ticker_pos")
    news_rows = news_plan.conformed_news(news_plan.news_rows(spark, base, run_ts)).where(F.col("status") == "ok")
    news_new = _first_arrivals(news_rows, "url", news_plan.ARRIVAL).select("ticker_pos")
    filings = _filing_rows_per_entry(spark, base, wl, run_ts)
    filings_new = _first_arrivals(filings, "accession_number", ["run_started_at", "ticker_pos", "form_order"]).select(
        "ticker_pos"
    )

    def saved(df, label):
        counts = df.join(run_of, "ticker_pos").groupBy("run_id").agg(F.count(F.lit(1)).alias("total_saved"))
        return sizes.join(counts, "run_id", "left").select(
            "run_id", F.lit(label).alias("source"),
            F.coalesce(F.col("total_saved"), F.lit(0)).cast("bigint").alias("total_saved"),
            F.col("tickers_count").cast("bigint").alias("tickers_count"),
        )

    return (
        saved(stocks, SOURCE_LABELS["stocks"])
        .unionByName(saved(news_new, SOURCE_LABELS["news"]))
        .unionByName(saved(filings_new, SOURCE_LABELS["filings"]))
    )


def ingest_counts(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per watchlist entry and channel (feed or form): rows fetched, offered and saved."""
    wl = read_landed(spark, base, "watchlist")
    feeds = read_landed(spark, base, "feeds").select(
        F.lit("RSS News").alias("source"), F.col("feed_name").alias("channel"), F.col("feed_pos").cast("int").alias("channel_pos"))
    forms = spark.createDataFrame([("SEC Filings", f, i) for i, f in enumerate(FILING_FORMS)], feeds.schema)

    news_rows = news_plan.conformed_news(news_plan.news_rows(spark, base, run_ts)).where(F.col("status") == "ok")
    news_rows = materialize(news_rows.select("url", *news_plan.ARRIVAL), "news-rows")
    news_fetched = news_rows.groupBy("ticker_pos", F.col("feed_pos").alias("channel_pos")).agg(
        F.count(F.lit(1)).alias("fetched")
    ).withColumn("source", F.lit("RSS News"))
    news_saved = _first_arrivals(news_rows, "url", news_plan.ARRIVAL).groupBy("ticker_pos").agg(
        F.count(F.lit(1)).alias("saved")
    ).withColumn("source", F.lit("RSS News"))

    filings = materialize(_filing_rows_per_entry(spark, base, wl, run_ts), "filing-rows")
    filing_fetched = filings.groupBy("ticker_pos", (F.col("form_order") - 1).alias("channel_pos")).agg(
        F.count(F.lit(1)).alias("fetched")
    ).withColumn("source", F.lit("SEC Filings"))
    filing_saved = _first_arrivals(filings, "accession_number", ["run_started_at", "ticker_pos", "form_order"]).groupBy(
        "ticker_pos"
    ).agg(F.count(F.lit(1)).alias("saved")).withColumn("source", F.lit("SEC Filings"))

    grid = wl.select("ticker_pos").crossJoin(feeds.unionByName(forms))
    fetched = news_fetched.unionByName(filing_fetched)
    saved = news_saved.unionByName(filing_saved)
    out = grid.join(fetched, ["ticker_pos", "source", "channel_pos"], "left").withColumn(
        "fetched", F.coalesce(F.col("fetched"), F.lit(0)).cast("bigint")
    )
    offered = out.groupBy("ticker_pos", "source").agg(F.sum("fetched").alias("offered"))
    return (
        out.join(offered, ["ticker_pos", "source"])
        .join(saved, ["ticker_pos", "source"], "left")
        .select(
            "ticker_pos", "source", "channel", "fetched",
            F.col("offered").cast("bigint").alias("offered"),
            F.coalesce(F.col("saved"), F.lit(0)).cast("bigint").alias("saved"),
        )
    )
