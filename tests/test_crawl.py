"""From a ticker list to stored news, with a made-up web of two feeds and their pages."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators.tables import read_table
from marketlake.plans import crawl
from marketlake.plans import filings as filing_plan
from marketlake.plans import news as news_plan
from marketlake.plans import stocks as stock_plan
from marketlake.schemas import NEWS

from helpers import norm


def _item(title, url, summary=""):
    text = f"<description>{summary}</description>" if summary else ""
    return f"<item><title>{title}</title><link>{url}</link>{text}</item>"


WEB = {
    "https://t.example.com/AAA": f"<rss><channel>{_item('AAA up', 'https://n.example.com/1')}{_item('More', 'https://n.example.com/2', 'Short')}</channel></rss>",
    "https://m.example.com/all": f"<rss><channel>{_item('BBB falls', 'https://n.example.com/3')}{_item('No symbol', 'https://n.example.com/4')}</channel></rss>",
    "https://n.example.com/1": "<p>Body of one</p>",
}


def test_from_ticker_list_to_stored_news(spark, tmp_path):
    spark.createDataFrame([(0, "Ticker Wire", "https://t.example.com/{ticker}", False), (1, "Market Wire", "https://m.example.com/all", True)],
                          "feed_pos int, feed_name string, url_template string, generic boolean").write.parquet(f"{tmp_path}/feeds.parquet")
    news = crawl.crawl_news(spark, str(tmp_path), ["aaa", "BBB"], fetcher=WEB.__getitem__, work=f"{tmp_path}/work")
    got = {r["url"][-1]: (r["title"], r["source_name"], r["content"], r["tickers_mentioned"]) for r in news.collect()}
    assert got == {"1": ("AAA up", "Ticker Wire", "Body of one", ["AAA"]), "2": ("More", "Ticker Wire", "Short", ["AAA"]),
                   "3": ("BBB falls", "Market Wire", None, ["BBB"])}
    feeds = spark.read.parquet(f"{tmp_path}/work/feed-downloads").collect()
    assert sorted((r["url"], r["error"] is None) for r in feeds) == [
        ("https://m.example.com/all", True), ("https://t.example.com/AAA", True), ("https://t.example.com/BBB", False)]
    pages = spark.read.parquet(f"{tmp_path}/work/page-downloads").collect()
    assert sorted(r["url"][-1] for r in pages) == ["1", "3"]


def test_landed_tables_answer_by_default(spark, sf0001):
    news = crawl.crawl_news(spark, sf0001).collect()
    known = {r["url"] for r in news_plan.ingest_news(spark, sf0001).collect()}
    assert news and len({r["url"] for r in news}) == len(news) and {r["url"] for r in news} & known


def test_all_sources_for_a_ticker_list(spark, sf0001, tmp_path):
    rated = stock_plan.stock_candidates(spark, sf0001).select("ticker_pos", "status").collect()
    accepted = {r["ticker_pos"] for r in rated if r["status"] == "ok"}
    newest = {}
    for q in spark.read.parquet(f"{sf0001}/quotes.parquet").collect():
        newest[q["ticker"].upper()] = max(newest.get(q["ticker"].upper(), ()), (q["landed_at"], q["ticker_pos"]))
    filings = collections.Counter(r["ticker"] for r in filing_plan.ingest_filings(spark, sf0001).select("ticker").collect())
    known = sorted(set(newest) | set(filings))
    listed = [known[0].lower(), "NO SUCH", *known[1:], known[0]]
    got = {(r["position"], r["source"]): (r["ticker"], r["fetched"], r["saved"])
           for r in crawl.crawl_tickers(spark, sf0001, listed, work=f"{tmp_path}/crawl").collect()}
    assert len(got) == 3 * len(listed)
    for i, symbol in enumerate(s.upper() for s in listed):
        quote = int(symbol in newest and newest[symbol][1] in accepted)
        assert got[i, "Stock"] == (symbol, quote, quote)
        assert got[i, "SEC Filings"] == (symbol, filings[symbol], 0 if i == len(listed) - 1 else filings[symbol])
    news = [got[i, "RSS News"] for i in range(len(listed))]
    assert sum(saved for _, _, saved in news) == read_table(spark, f"{tmp_path}/crawl/news", NEWS.schema, NEWS.mode).count() > 0
    # The last entry repeats the first symbol: it finds the same articles and saves none.
    assert news[-1] == (listed[-1], news[0][1], 0) and news[1] == ("NO SUCH", 0, 0)


def test_ticker_list_checks(spark, sf0001, tmp_path, caplog):
    assert crawl.crawl_tickers(spark, sf0001, []).count() == 0 and "empty" in caplog.text
    with pytest.raises(ValueError, match="bonds"):
        crawl.crawl_tickers(spark, sf0001, ["A"], sources=["stocks", "bonds"], work=f"{tmp_path}/none")
    assert not (tmp_path / "none").exists()


def test_page_requests(spark, sf001):
    lacking = {r["url"] for r in news_plan.ingest_news(spark, sf001).where("content is null").collect()}
    pages = spark.read.parquet(f"{sf001}/article_pages.parquet").collect()
    arrived = {p["url"] for p in pages if p["status"] == 200 and p["html"] is not None}
    got = {r["url"]: (r["attempts"], r["last_status"]) for r in crawl.page_requests(spark, sf001).collect()}
    want = {}
    for url in lacking - arrived:
        if url.lower().startswith(("http://", "https://")):
            own = [(p["fetched_at"], p["status"] or -1) for p in pages if p["url"] == url]
            want[url] = len({t for t, _ in own}), (None if not own or max(own)[1] == -1 else max(own)[1])
    assert got == want


def test_news_by_symbol_day(spark, sf001):
    rows = news_plan.news_by_symbol_day(spark, sf001).collect()
    built = news_plan.news_rows(spark, sf001)
    urls = built.groupBy(F.col("tickers_mentioned")[0].alias("s")).agg(F.count_distinct("url").alias("n")).collect()
    total = {}
    for r in rows:
        total[r["symbol"]] = total.get(r["symbol"], 0) + r["articles"]
        assert norm(r["page_share"]) == norm(r["from_page"] / r["articles"])
    assert total == {r["s"]: r["n"] for r in urls}


def test_publication_days(spark):
    texts = {"Mon, 17 Aug 2026 23:51:28 +0000": dt.date(2026, 8, 17), "Mon, 17 Aug 2026 23:51:28 -0500": dt.date(2026, 8, 18),
             "2026-08-17T23:51:28Z": dt.date(2026, 8, 17), "2027-01-01T00:00:00": None, "yesterday": None, "Mon, 99 Aug 2026 23:51:28 +0000": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", news_plan.publication_day(F.col("t")).alias("day")).collect()
    assert {r["t"]: r["day"] for r in rows} == texts
