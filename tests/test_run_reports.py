"""Landing and run reports against plain-Python versions built from the same inputs."""

from __future__ import annotations

import collections

import pytest

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketlake.plans import filings as filing_plan
from marketlake.plans import landing
from marketlake.plans import news as news_plan
from marketlake.plans import runs
from marketlake.plans import stocks as stock_plan
from marketlake.plans.common import default_cutoff


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_change_labels_follow_arrival_order(spark, request, which):
    base = request.getfixturevalue(which)
    cut = default_cutoff(spark.read.parquet(f"{base}/watchlist.parquet"))
    rows = news_plan.conformed_news(news_plan.news_rows(spark, base)).where("status = 'ok'").collect()
    ordered = sorted(rows, key=lambda r: tuple(r[c] for c in news_plan.ARRIVAL))
    seen, want = set(), {}
    for r in ordered:
        if r["run_started_at"] < cut.replace(tzinfo=None):
            seen.add(r["url"])
    for r in ordered:
        if r["run_started_at"] >= cut.replace(tzinfo=None):
            want[(r["ticker_pos"], r["url"])] = "skip" if r["url"] in seen else "insert"
            seen.add(r["url"])
    got = {(r["ticker_pos"], r["url"]): r["action"] for r in news_plan.classify_news_changes(spark, base, cut).collect()}
    assert got == want
    stocks = stock_plan.accepted_stocks(stock_plan.stock_candidates(spark, base)).collect()
    ordered = sorted(stocks, key=lambda r: (r["run_started_at"], r["ticker_pos"]))
    seen, want = set(), {}
    for r in ordered:
        if r["run_started_at"] < cut.replace(tzinfo=None):
            seen.add(r["ticker"])
    for r in ordered:
        if r["run_started_at"] >= cut.replace(tzinfo=None):
            want[r["ticker_pos"]] = "replace" if r["ticker"] in seen else "insert"
            seen.add(r["ticker"])
    got = {r["ticker_pos"]: r["action"] for r in stock_plan.classify_stock_changes(spark, base, cut).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ingest_counts_add_up(spark, request, which):
    base = request.getfixturevalue(which)
    counts = runs.ingest_counts(spark, base).collect()
    wl = _rows(f"{base}/watchlist.parquet")
    assert len(counts) == len(wl) * 7
    per = collections.defaultdict(list)
    for r in counts:
        per[(r["ticker_pos"], r["source"])].append(r)
    for rs in per.values():
        assert len({r["offered"] for r in rs}) == 1 and rs[0]["offered"] == sum(r["fetched"] for r in rs)
        assert rs[0]["saved"] <= rs[0]["offered"]
    news_saved = sum(rs[0]["saved"] for (pos, src), rs in per.items() if src == "RSS News")
    assert news_saved == news_plan.ingest_news(spark, base).count()
    filing_saved = sum(rs[0]["saved"] for (pos, src), rs in per.items() if src == "SEC Filings")
    assert filing_saved == filing_plan.ingest_filings(spark, base).count()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_unfetched_requests(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r["ticker_pos"]: tuple(r[c] for c in ("has_quote", "has_valid_quote", "has_bars", "has_feed_items"))
           for r in landing.unfetched_requests(spark, base).collect()}
    quotes = {r["ticker_pos"] for r in _rows(f"{base}/quotes.parquet")}
    valid = {r["ticker_pos"] for r in stock_plan.valid_quotes(spark, base).collect()}
    bars = {r["ticker_pos"] for r in _rows(f"{base}/price_bars.parquet")}
    usable = news_plan.usable_feed_entries(spark, base, cap=None)
    items = {r["ticker_pos"] for r in usable.where(F.col("ticker_pos").isNotNull()).select("ticker_pos").collect()}
    want = {}
    for w in _rows(f"{base}/watchlist.parquet"):
        p = w["ticker_pos"]
        flags = (p in quotes, p in valid, p in bars, p in items)
        if not all(flags):
            want[p] = flags
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_download_gaps_are_the_chosen_filings_not_stored(spark, request, which):
    base = request.getfixturevalue(which)
    gaps = {r["accession_number"]: r["reason"] for r in filing_plan.filing_download_gaps(spark, base).collect()}
    chosen = {r["accession_number"] for r in filing_plan.chosen_filings(
        spark.read.parquet(f"{base}/watchlist.parquet"), spark.read.parquet(f"{base}/filing_index.parquet")).collect()}
    stored = {r["accession_number"] for r in filing_plan.ingest_filings(spark, base).collect()}
    assert set(gaps) == chosen - stored
    assert set(gaps.values()) <= {"not_downloaded", "no_primary", "no_text"}
