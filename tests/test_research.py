"""Symbol dossiers and text ranking against plain-Python versions over the same stored tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import re

import pytest

from marketlake.plans import filings as filing_plan
from marketlake.plans import news as news_plan
from marketlake.plans import research
from marketlake.plans import stocks as stock_plan

from helpers import norm

QUESTION = "Revenue GROWTH and debt risk, revenue"


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def stored(spark, request):
    base = request.getfixturevalue(request.param)
    tables = {"stocks": stock_plan.ingest_stocks(spark, base), "news": news_plan.ingest_news(spark, base),
              "filings": filing_plan.ingest_filings(spark, base)}
    symbols = {r["ticker_raw"].upper() for r in spark.read.parquet(f"{base}/watchlist.parquet").collect()}
    return base, tables, symbols


def test_symbol_dossier(spark, stored):
    base, tables, symbols = stored
    stocks = {r["ticker"]: r for r in tables["stocks"].collect()}
    days = {r["url"]: r["day"] for r in tables["news"].select("url", news_plan.publication_day(tables["news"]["published_at"]).alias("day")).collect()}
    news, filings = tables["news"].collect(), tables["filings"].collect()
    got = {r["symbol"]: r for r in research.symbol_dossier(spark, base, **tables).collect()}
    assert set(got) == symbols
    for symbol, r in got.items():
        own = stocks.get(symbol)
        for c in ("company_name", "sector", "current_price", "recommendation"):
            assert norm(r[c]) == norm(own[c] if own else None)
        closes = [b["close"] for b in own["price_history"]] if own else []
        good = closes and all(c is not None and c > 0 for c in (closes[0], closes[-1]))
        assert norm(r["year_change"]) == (norm(closes[-1] / closes[0] - 1) if good else None)
        want = sorted((["10-K", "10-Q", "8-K"].index(f["filing_type"]), f["accession_number"]) for f in filings if f["ticker"] == symbol)
        assert [f["accession_number"] for f in r["filings"]] == [a for _, a in want]
        want = sorted((-(days[a["url"]] or dt.date.min).toordinal(), a["url"]) for a in news if symbol in a["tickers_mentioned"])
        assert [a["url"] for a in r["articles"]] == [u for _, u in want]


def _ranked(texts, symbols, question, k):
    """BM25 by its formula, over (source, id, text, symbols)."""
    def words(text):
        return [w.lower() for w in re.findall(r"[^\W_]+", text)]

    texts = [(source, key, collections.Counter(words(text)), own) for source, key, text, own in texts]
    mean = sum(c.total() for _, _, c, _ in texts) / max(len(texts), 1)
    best = collections.defaultdict(list)
    asked = sorted(set(words(question)))
    found = {w: sum(w in c for _, _, c, _ in texts) for w in asked}
    for source, key, count, own in texts:
        if any(count[w] for w in asked):
            score = sum(math.log(1 + (len(texts) - found[w] + 0.5) / (found[w] + 0.5)) * count[w] * 2.2
                        / (count[w] + 1.2 * (0.25 + 0.75 * count.total() / mean)) for w in asked)
            for symbol in set(own) & symbols:
                best[symbol].append((-round(score, 6), source, key))
    return {(s, i + 1): (source, key, -score) for s, rows in best.items() for i, (score, source, key) in enumerate(sorted(rows)[:k])}


def test_relevant_context(spark, stored):
    base, tables, symbols = stored
    texts = [("news", r["url"], "\n".join(t for t in (r["title"], r["content"]) if t is not None), r["tickers_mentioned"]) for r in tables["news"].collect()]
    texts += [("filings", r["accession_number"], r["content"], [r["ticker"]]) for r in tables["filings"].collect()]
    got = research.relevant_context(spark, base, QUESTION, 3, tables["news"], tables["filings"]).collect()
    got = {(r["symbol"], r["rank"]): (r["source"], r["id"], r["score"]) for r in got}
    want = _ranked(texts, symbols, QUESTION, 3)
    assert got.keys() == want.keys() and got
    for key, (source, name, score) in want.items():
        assert got[key][:2] == (source, name) and got[key][2] == pytest.approx(score, abs=2e-6)


def test_no_words_or_texts(spark):
    schema = "source string, id string, text string, symbols array<string>"
    texts = spark.createDataFrame([("news", "1", None, ["A"]), ("news", "2", "", None)], schema)
    assert research.rank_texts(texts, "debt").count() == 0
    assert research.rank_texts(texts, " ?! ").count() == 0
    assert research.rank_texts(spark.createDataFrame([], schema), "debt").count() == 0
