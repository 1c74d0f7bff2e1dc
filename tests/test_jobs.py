"""Whole jobs: the stored tables' invariants, incremental runs and run totals."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketlake.operators.tables import read_table
from marketlake.plans import filings as filing_plan
from marketlake.plans import news as news_plan
from marketlake.plans import runs
from marketlake.plans import stocks as stock_plan
from marketlake.schemas import FILINGS, NEWS, STOCKS

from helpers import spark_rows


def test_news_table_invariants(spark, sf001):
    news = news_plan.ingest_news(spark, sf001)
    rows = news.collect()
    assert rows
    assert all(r["title"] and r["url"] and r["published_at"] for r in rows)
    assert len({r["url"] for r in rows}) == len(rows)
    assert all(r["tickers_mentioned"] and r["tickers_mentioned"][0] for r in rows)


def test_stock_table_invariants(spark, sf001):
    stocks = stock_plan.ingest_stocks(spark, sf001).collect()
    assert stocks
    assert len({r["ticker"] for r in stocks}) == len(stocks)
    assert all(r["ticker"] == r["ticker"].upper() and r["company_name"] for r in stocks)
    assert any(r["price_history"] for r in stocks)


def _split_landing(src: str, dest: str, key: str, parts: int) -> None:
    """Write a landed table as several files in landing order (oldest first)."""
    table = pq.read_table(src).sort_by([(key, "ascending")])
    os.makedirs(dest, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    for i in range(0, table.num_rows, step):
        path = f"{dest}/part-{i // step:04d}.parquet"
        pq.write_table(table.slice(i, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _split_by_folder(src: str, dest: str, parts: int) -> None:
    """Write the filing tree as several files; the files of one folder stay in one file."""
    table = pq.read_table(src).sort_by([("path", "ascending")])
    folder = [p.rsplit("/", 1)[0] for p in table.column("path").to_pylist()]
    names = sorted(set(folder))
    part_of = {f: i * parts // max(len(names), 1) for i, f in enumerate(names)}
    os.makedirs(dest, exist_ok=True)
    for k in range(parts):
        rows = [i for i, f in enumerate(folder) if part_of[f] == k]
        if rows:
            path = f"{dest}/part-{k:04d}.parquet"
            pq.write_table(table.take(rows), path)
            os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def test_run_summary_matches_sequential_runs(spark, sf0001, workdir):
    summary = {(r["run_id"], r["source"]): r["total_saved"] for r in runs.run_summary(spark, sf0001).collect()}
    wl = spark.read.parquet(f"{sf0001}/watchlist.parquet")
    run_ids = [r["run_id"] for r in wl.groupBy("run_id").agg(F.min("run_started_at").alias("s")).orderBy("s").collect()]
    root = f"{workdir}/seq"
    totals = {}
    for i, run_id in enumerate(run_ids):
        part = wl.where(F.col("run_id") == run_id)
        news_rows = news_plan.news_rows(spark, sf0001, watchlist=part)
        totals[(run_id, "RSS News")] = news_plan.store_news(spark, news_rows, f"{root}/news", batch=i)
        recs = filing_plan.build_filings(spark, sf0001, watchlist=part)
        totals[(run_id, "SEC Filings")] = filing_plan.store_filings(spark, recs, f"{root}/filings", batch=i)
    for key, saved in totals.items():
        assert summary[key] == saved, key


def test_unknown_source_fails_before_writing(spark, sf0001, workdir):
    import pytest

    with pytest.raises(ValueError):
        runs.ingest_all_sources(spark, sf0001, sources=["news", "nope"], root=f"{workdir}/all")
    assert not os.path.exists(f"{workdir}/all")


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(news_plan.dedupe_urls(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(news_plan.dedupe_urls(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_default_cutoff_splits_runs(spark, sf001):
    from marketlake.plans.common import default_cutoff

    cut = default_cutoff(spark.read.parquet(f"{sf001}/watchlist.parquet"))
    assert isinstance(cut, dt.datetime)


def test_a_second_run_adds_to_the_tables(spark, sf001, workdir):
    """Two runs are ingested one after the other into the same tables."""
    wl = spark.read.parquet(f"{sf001}/watchlist.parquet")
    runs_ = [r["run_id"] for r in wl.select("run_id").distinct().orderBy("run_id").collect()]
    chosen = [runs_[0], runs_[-1]]
    keys = {"stocks": "ticker", "news": "url", "filings": "accession_number"}
    specs = {"stocks": STOCKS, "news": NEWS, "filings": FILINGS}
    alone = {}
    for run in chosen:
        runs.ingest_all_sources(spark, sf001, run_ids=[run], root=f"{workdir}/alone-{run}")
        runs.ingest_all_sources(spark, sf001, run_ids=[run], root=f"{workdir}/both")
        for name, spec in specs.items():
            table = read_table(spark, f"{workdir}/alone-{run}/{name}", spec.schema, spec.mode)
            alone.setdefault(name, []).append({r[0] for r in table.select(keys[name]).collect()})
    for name, spec in specs.items():
        both = [r[0] for r in read_table(spark, f"{workdir}/both/{name}", spec.schema, spec.mode).select(keys[name]).collect()]
        assert sorted(both) == sorted(set.union(*alone[name]))
