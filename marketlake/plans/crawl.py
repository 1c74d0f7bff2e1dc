"""From a list of symbols to stored tables.

News are crawled: feeds are downloaded first, then the pages that articles lack.  Quotes,
bars and filings are taken from what landed, whichever run asked for it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.news import best_pages
from marketlake.operators.tables import first_per_key, read_table
from marketlake.plans import filings as filing_plan
from marketlake.plans import news as news_plan
from marketlake.plans import stocks as stock_plan
from marketlake.plans.common import run_ts_value
from marketlake.plans.runs import SOURCES, check_sources
from marketlake.schemas import FILINGS, NEWS, SOURCE_LABELS, STOCKS
from marketlake.session import fresh_work_dir, materialize
from marketlake.sources.download import PageFetcher, download, read_log
from marketlake.sources.fetch import fetch_payloads
from marketlake.sources.landing import read_landed
from marketlake.sources.watchlist import feed_requests

log = logging.getLogger(__name__)

Fetcher = Callable[[str], object]


def ticker_list(spark: SparkSession, base: str, tickers: Iterable[str] | None, run_ts: dt.datetime) -> DataFrame:
    """The symbols as one run's watchlist, in list order; by default every symbol ever requested."""
    if tickers is None:
        firsts = read_landed(spark, base, "watchlist").groupBy(F.upper("ticker_raw").alias("ticker_raw")).agg(
            F.min("ticker_pos").alias("ticker_pos"))
    else:
        firsts = spark.createDataFrame([(t, i) for i, t in enumerate(tickers)], "ticker_raw string, ticker_pos long")
    return firsts.select("ticker_pos", "ticker_raw", F.lit(0).cast("long").alias("run_id"),
                         F.lit(run_ts).cast("timestamp").alias("run_started_at"))


def _landed_feeds(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """Answer feed requests with the newest download landed for the same feed and symbol."""
    newest = read_landed(spark, base, "feed_payloads").join(
        read_landed(spark, base, "feeds").select("feed_pos", "generic"), "feed_pos").groupBy(
        "feed_pos", F.when(~F.col("generic"), F.upper("ticker")).alias("symbol")).agg(
        F.max_by("xml", F.struct("fetched_at", "fetch_id")).alias("payload"))
    asked = requests.withColumnRenamed("feed_pos", "asked")
    found = asked.join(newest, (F.col("asked") == F.col("feed_pos")) & F.col("ticker").eqNullSafe(F.col("symbol")), "left")
    return _with_error(found.select(*(F.col("asked" if c == "feed_pos" else c).alias(c) for c in requests.columns), "payload"))


def _landed_pages(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """Answer page requests with the page landed for the same URL."""
    return _with_error(requests.join(best_pages(read_landed(spark, base, "article_pages")), "url", "left").withColumnRenamed("html", "payload"))


def _with_error(answers: DataFrame) -> DataFrame:
    return answers.withColumn("error", F.when(F.col("payload").isNull(), "nothing landed"))


def _store_crawled_news(spark: SparkSession, base: str, watchlist: DataFrame, run_ts: dt.datetime,
                        fetcher: Fetcher | None, work: str) -> int:
    """Download and store a list's news; returns the number of new urls.

    ``<work>/visited`` keeps the accepted articles of each entry, ``<work>/articles`` the first
    one of each url, in list order.
    """
    def land(requests: DataFrame, name: str, from_tables: Callable[[SparkSession, str, DataFrame], DataFrame]) -> DataFrame:
        answers = fetch_payloads(requests, fetcher) if fetcher else from_tables(spark, base, requests)
        answers.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    at = F.lit(run_ts).cast("timestamp")
    feeds = land(feed_requests(watchlist, read_landed(spark, base, "feeds")), "feed-downloads", _landed_feeds)
    payloads = feeds.select(F.xxhash64("ticker_pos", "feed_pos").alias("fetch_id"), "run_id", "feed_pos", "ticker_pos", "ticker",
                            at.alias("fetched_at"), at.alias("landed_at"), F.col("payload").alias("xml"))
    # URL and title are never empty here; only an article without an outlet can't be stored.
    news_plan.visited_articles(spark, base, run_ts, watchlist, payloads).where("source_name <> ''").write.parquet(f"{work}/visited")
    first_per_key(spark.read.parquet(f"{work}/visited"), ["url"], news_plan.ARRIVAL).write.parquet(f"{work}/articles")
    articles = spark.read.parquet(f"{work}/articles")
    pages = land(articles.where("summary is null").select("url"), "page-downloads", _landed_pages)
    pages = pages.select("url", at.alias("fetched_at"), F.when(F.col("payload").isNotNull(), 200).alias("status"), F.col("payload").alias("html"))
    saved = news_plan.store_news(spark, news_plan.with_body(articles, pages, run_ts), f"{work}/news")
    log.info("crawl: %d new urls in %s/news", saved, work)
    return saved


def crawl_news(spark: SparkSession, base: str, tickers: Iterable[str] | None = None, run_ts: dt.datetime | None = None,
               fetcher: Fetcher | None = None, work: str | None = None) -> DataFrame:
    """Download and store the news of a ticker list; returns the news table.

    ``fetcher`` answers a URL with a document or an exception; without one, requests are
    answered from the landed tables.  All answers and errors are written below ``work`` before
    anything is parsed.  Each market-wide feed is requested once, and a page only for a stored
    article without a summary, once.  A failed request yields nothing and stops no other.
    """
    run_ts = run_ts_value(run_ts)
    work = work or fresh_work_dir(spark, "crawl")
    _store_crawled_news(spark, base, ticker_list(spark, base, tickers, run_ts), run_ts, fetcher, work)
    return read_table(spark, f"{work}/news", NEWS.schema, NEWS.mode)


def _store_newest_stocks(spark: SparkSession, base: str, entries: DataFrame, run_ts: dt.datetime, work: str) -> DataFrame:
    """Store each symbol's newest landed quote; returns fetched and saved records by position."""
    quotes = read_landed(spark, base, "quotes")
    symbols = entries.select("ticker").distinct()
    newest = quotes.groupBy(F.upper("ticker").alias("symbol")).agg(
        F.max_by(F.struct(*quotes.columns), F.struct("landed_at", "ticker_pos")).alias("quote"))
    newest = newest.join(symbols, F.col("symbol") == F.col("ticker"), "left_semi").select("quote.*")
    stock_plan.store_stocks(spark, stock_plan.stock_candidates(spark, base, run_ts, quotes=newest), f"{work}/stocks")
    # The table starts empty and takes one record for each symbol.
    stored = read_table(spark, f"{work}/stocks", STOCKS.schema, STOCKS.mode)
    return entries.join(stored.select("ticker"), "ticker").select("position", F.lit(1).alias("fetched"), F.lit(1).alias("saved"))


def _store_latest_filings(spark: SparkSession, base: str, watchlist: DataFrame, entries: DataFrame, run_ts: dt.datetime,
                          work: str) -> DataFrame:
    """Store each symbol's latest filings; returns fetched and saved records by position."""
    records = filing_plan.build_filings(spark, base, run_ts, watchlist=watchlist)
    first = entries.groupBy("ticker").agg(F.min("position").alias("position"))
    filing_plan.store_filings(spark, records.join(first, "ticker"), f"{work}/filings", order=["position", "form_order"])
    # A symbol's first entry saves its filings, but for those stored under an earlier symbol.
    fetched = spark.read.parquet(f"{work}/filings/_fetched/batch=0").groupBy("ticker").agg(F.sum("count").alias("fetched"))
    saved = read_table(spark, f"{work}/filings", FILINGS.schema, FILINGS.mode).groupBy("ticker").agg(F.count("*").alias("saved"))
    saved = saved.join(first, "ticker").select("position", "saved")
    return entries.join(fetched, "ticker").join(saved, "position", "left").select("position", "fetched", "saved")


def crawl_tickers(spark: SparkSession, base: str, tickers: Iterable[str] | None = None, run_ts: dt.datetime | None = None,
                  sources: Iterable[str] = SOURCES, fetcher: Fetcher | None = None, work: str | None = None) -> DataFrame:
    """Run the chosen jobs for a ticker list; returns what each entry fetched and saved per source.

    The list need not match any landed run; by default it holds every symbol ever requested.
    Tables start empty below ``work`` (``stocks``, ``news``, ``filings``) and entries are applied
    in list order, so a repeated symbol fetches its news and filings again but saves none.
    Unknown sources fail before anything is written.
    """
    chosen = check_sources(sources)
    run_ts = run_ts_value(run_ts)
    work = work or fresh_work_dir(spark, "crawl")
    tickers = tickers if tickers is None else list(tickers)
    result = "position int, ticker string, source string, fetched bigint, saved bigint"
    if tickers is not None and not tickers:
        log.warning("crawl: the ticker list is empty")
        return spark.createDataFrame([], result)
    watchlist = ticker_list(spark, base, tickers, run_ts)
    # One row for each listed symbol is numbered, never landed data.
    position = F.row_number().over(Window.orderBy("ticker_pos", "ticker_raw")) - 1
    watchlist.withColumn("ticker_pos", position.cast("long")).write.parquet(f"{work}/watchlist")
    watchlist = spark.read.parquet(f"{work}/watchlist")
    entries = watchlist.select(F.col("ticker_pos").cast("int").alias("position"), F.upper("ticker_raw").alias("ticker"))
    counts = None
    for source in chosen:
        if source == "stocks":
            found = _store_newest_stocks(spark, base, entries, run_ts, work)
        elif source == "filings":
            found = _store_latest_filings(spark, base, watchlist, entries, run_ts, work)
        else:
            _store_crawled_news(spark, base, watchlist, run_ts, fetcher, work)
            fetched, saved = (spark.read.parquet(f"{work}/{kept}").groupBy("ticker_pos").agg(F.count("*").alias(name))
                              for kept, name in (("visited", "fetched"), ("articles", "saved")))
            found = fetched.join(saved, "ticker_pos", "left").withColumnRenamed("ticker_pos", "position")
        rows = entries.join(found, "position", "left").select(
            "position", "ticker", F.lit(SOURCE_LABELS[source]).alias("source"),
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("fetched", "saved")))
        counts = rows if counts is None else counts.unionByName(rows)
    return counts if counts is not None else spark.createDataFrame([], result)


def page_requests(spark: SparkSession, base: str) -> DataFrame:
    """Article pages still to be downloaded: stored articles without text whose page never arrived."""
    lacking = news_plan.ingest_news(spark, base).where(F.col("content").isNull() & F.col("url").rlike("(?i)^https?://")).select("url")
    tries = read_landed(spark, base, "article_pages").groupBy("url").agg(
        F.count_distinct("fetched_at").alias("attempts"), F.max(F.struct("fetched_at", "status"))["status"].alias("last_status"),
        F.coalesce(F.bool_or((F.col("status") == 200) & F.col("html").isNotNull()), F.lit(False)).alias("arrived"))
    return lacking.join(tries, "url", "left").where(~F.coalesce("arrived", F.lit(False))).select(
        "url", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), F.col("last_status").cast("int").alias("last_status"))


def download_pages(spark: SparkSession, base: str, fetcher: PageFetcher | None = None, attempts: int = 3, pause: float = 0.0,
                   work: str | None = None) -> DataFrame:
    """Download the page of each stored article without a summary; returns how each request ended.

    ``fetcher`` answers a URL with status and page, for example
    :func:`marketlake.sources.download.http_page`.  Without one, a URL's attempts get its landed
    downloads in turn, then time-outs.  Run it again with the same ``work`` to resume after a stop.
    All attempts are landed in ``<work>/article_pages.parquet``, which :func:`~marketlake.plans.news.ingest_news`
    takes as ``pages``.
    """
    work = work or fresh_work_dir(spark, "page-downloads")
    visited = news_plan.visited_articles(spark, base).where("source_name <> ''")
    articles = first_per_key(visited.select("url", F.col("summary").isNull().alias("lacking"), *news_plan.ARRIVAL), ["url"], news_plan.ARRIVAL)
    requests = articles.where(F.col("lacking") & F.col("url").rlike("(?i)^https?://")).select("url")
    if fetcher is None:
        answer = F.struct("fetched_at", "status", "html")
        landed = read_landed(spark, base, "article_pages").groupBy("url").agg(F.array_sort(F.collect_set(answer)).alias("found"))
        answers = F.transform(F.coalesce("found", F.array()), lambda a: F.struct(a["status"].alias("status"), a["html"].alias("html")))
        requests = requests.join(landed, "url", "left").select("url", answers.alias("answers"))
    ended = download(materialize(requests, "page-requests"), f"{work}/attempts", fetcher, attempts, pause)
    read_log(spark, f"{work}/attempts").select("url", "fetched_at", "status", "html").write.mode("overwrite").parquet(f"{work}/article_pages.parquet")
    return ended
