"""Reports over the built tables against plain-Python versions computed from the same rows."""

from __future__ import annotations

import collections
import math
import statistics

import pytest
from pyspark.sql import functions as F

from marketlake.plans import filings as filing_plan
from marketlake.plans import news as news_plan
from marketlake.plans import stocks as stock_plan

from helpers import norm


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def news_table(spark, base):
    return news_plan.ingest_news(spark, base)


@pytest.fixture(scope="module")
def news_rows(news_table):
    return news_table.collect()


def test_mention_counts_and_top_k(spark, base, news_table, news_rows):
    articles, primary = collections.Counter(), collections.Counter()
    for r in news_rows:
        for t in set(r["tickers_mentioned"]):
            articles[t] += 1
        primary[r["tickers_mentioned"][0]] += 1
    got = {r["tag"]: (r["articles"], r["as_primary"])
           for r in news_plan.ticker_mention_counts(spark, base, table=news_table).collect()}
    assert got == {t: (n, primary.get(t, 0)) for t, n in articles.items()}
    top = [(r["rank"], r["tag"], r["articles"]) for r in
           news_plan.top_mentioned_tickers(spark, base, k=5, table=news_table).orderBy("rank").collect()]
    want = sorted(articles.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert top == [(i + 1, t, n) for i, (t, n) in enumerate(want)]


def test_co_mentions(spark, base, news_table, news_rows):
    pairs = collections.Counter()
    for r in news_rows:
        tags = sorted(set(r["tickers_mentioned"]))
        for i in range(len(tags)):
            for j in range(i + 1, len(tags)):
                pairs[(tags[i], tags[j])] += 1
    got = {(r["tag_a"], r["tag_b"]): r["articles"]
           for r in news_plan.ticker_co_mentions(spark, base, table=news_table).collect()}
    assert got == dict(pairs)


def test_outlet_summary_and_search(spark, base, news_table, news_rows):
    by = collections.defaultdict(list)
    for r in news_rows:
        by[r["source_name"]].append(r["content"])
    got = {r["source_name"]: (r["articles"], r["with_content"], norm(r["avg_content_chars"]))
           for r in news_plan.outlet_summary(spark, base, table=news_table).collect()}
    want = {}
    for s, contents in by.items():
        lens = [len(c) for c in contents if c is not None]
        want[s] = (len(contents), len(lens), norm(statistics.fmean(lens)) if lens else None)
    assert got == want
    phrase = "Earnings"
    hits = {r["url"]: r["in_title"] for r in news_plan.news_search(spark, base, phrase, table=news_table).collect()}
    want_hits = {}
    for r in news_rows:
        t = phrase.lower() in r["title"].lower()
        c = r["content"] is not None and phrase.lower() in r["content"].lower()
        if t or c:
            want_hits[r["url"]] = t
    assert hits == want_hits


def test_approx_top_tags_guarantee(spark, base, news_table, news_rows):
    phi, eps = 0.01, 0.001
    counts = collections.Counter(t for r in news_rows for t in r["tickers_mentioned"])
    n = sum(counts.values())
    got = {r["tag"]: r["est_count"] for r in news_plan.approx_top_tags(spark, base, phi, eps, table=news_table).collect()}
    assert all(t in got for t, c in counts.items() if c >= phi * n)
    assert all(counts[t] >= (phi - eps) * n and abs(est - counts[t]) <= eps * n for t, est in got.items())


def test_approx_distinct_urls_within_bound(spark, base):
    usable = news_plan.usable_feed_entries(spark, base, cap=None)
    exact = {r["source_name"]: r["n"] for r in
             usable.groupBy("source_name").agg(F.count_distinct("url").alias("n")).collect()}
    got = {r["source_name"]: r["est_urls"] for r in news_plan.approx_distinct_urls_by_outlet(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] + 1 for s in exact)


def test_content_length_quantiles_rank_bound(spark, base, news_table):
    filings = filing_plan.ingest_filings(spark, base)
    out = news_plan.approx_content_length_quantiles(spark, base, news=news_table, filings=filings).collect()
    for name, table in (("news", news_table), ("filings", filings)):
        lengths = sorted(len(r["content"]) for r in table.collect() if r["content"] is not None)
        n = len(lengths)
        for r in [r for r in out if r["table_name"] == name]:
            if r["q"] == 1.0:
                assert r["est_chars"] == lengths[-1]
            else:
                lo = sum(1 for x in lengths if x < r["est_chars"])
                hi = sum(1 for x in lengths if x <= r["est_chars"])
                assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n


def test_filing_search_and_coverage(spark, base):
    table = filing_plan.ingest_filings(spark, base)
    rows = table.collect()
    phrase = "Revenue"
    got = {r["accession_number"]: r["hits"] for r in filing_plan.filing_search(spark, base, phrase, table=table).collect()}
    want = {r["accession_number"]: r["content"].lower().count(phrase.lower()) for r in rows
            if phrase.lower() in r["content"].lower()}
    assert got == want
    cov = {r["filing_type"]: tuple(r[1:]) for r in filing_plan.filing_header_coverage(spark, base, table=table).collect()}
    want_cov = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rows:
        w = want_cov[r["filing_type"]]
        w[0] += 1
        w[1] += r["filed_date"] != ""
        w[2] += r["period_of_report"] != ""
        w[3] += r["company_name"] != r["ticker"]
        w[4] += r["content"].endswith("\n...[TRUNCATED TO FIT DB LIMIT]...")
    assert cov == {k: tuple(v) for k, v in want_cov.items()}


def test_sector_summary_and_screen(spark, base):
    table = stock_plan.ingest_stocks(spark, base)
    rows = table.collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[r["sector"]].append(r)
    got = {r["sector"]: r for r in stock_plan.sector_summary(spark, base, table=table).collect()}
    assert set(got) == set(by)
    for sector, rs in by.items():
        caps = sorted(r["market_cap"] for r in rs if r["market_cap"] is not None and not math.isnan(r["market_cap"]))
        pes = [r["trailing_pe"] for r in rs if r["trailing_pe"] is not None and not math.isnan(r["trailing_pe"])]
        g = got[sector]
        assert g["tickers"] == len(rs) and g["with_market_cap"] == len(caps)
        assert norm(g["total_market_cap"]) == (norm(float(sum(caps))) if caps else None)
        assert g["median_market_cap"] == (caps[math.ceil(len(caps) / 2) - 1] if caps else None)
        assert norm(g["mean_trailing_pe"]) == (norm(statistics.fmean(pes)) if pes else None)

    def ok(v):
        return v is not None and not math.isnan(v)

    want = {r["ticker"] for r in rows
            if ok(r["trailing_pe"]) and 0 < r["trailing_pe"] <= 25 and ok(r["revenue_growth"])
            and r["revenue_growth"] >= 0.05 and ok(r["debt_to_equity"]) and r["debt_to_equity"] <= 150
            and r["analyst_count"] is not None and r["analyst_count"] >= 5}
    screen = {r["ticker"] for r in stock_plan.fundamentals_screen(spark, base, table=table).collect()}
    assert screen == want
