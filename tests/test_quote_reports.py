"""Quote-based queries against plain-Python versions (json module, NaN accepted)."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest

from marketlake.plans import stocks as stock_plan
from marketlake.sources.quotes import READ_KEYS

from helpers import norm

NUMERIC = {"currentPrice", "previousClose", "fiftyTwoWeekHigh", "fiftyTwoWeekLow", "marketCap", "trailingPE",
           "forwardPE", "revenueGrowth", "earningsGrowth", "profitMargins", "returnOnEquity", "debtToEquity",
           "freeCashflow", "totalRevenue", "beta", "dividendYield", "targetMeanPrice", "numberOfAnalystOpinions"}


def _rows(path):
    return pq.read_table(path).to_pylist()


def _distinct_quotes(base):
    out = {}
    for q in _rows(f"{base}/quotes.parquet"):
        out.setdefault((q["ticker_pos"], q["landed_at"]), q)
    return list(out.values())


def _parse(payload):
    try:
        d = json.loads(payload) if payload is not None else None
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_scan_quotes(spark, request, which):
    base = request.getfixturevalue(which)
    want = []
    for q in _distinct_quotes(base):
        d = _parse(q["payload"])
        def get(k, d=d):
            return d.get(k) if d is not None else None

        def s(k, get=get):
            return get(k) if isinstance(get(k), str) else None

        n = get("numberOfAnalystOpinions")
        want.append((q["ticker_pos"], q["ticker"], q["landed_at"], d is not None,
                     sorted(d) if d is not None else None, s("symbol"), s("shortName"), s("longName"),
                     _num(get("currentPrice")), _num(get("previousClose")), _num(get("marketCap")),
                     n if isinstance(n, int) and not isinstance(n, bool) else None))
    cols = ["ticker_pos", "ticker", "landed_at", "parsed", "keys", "symbol", "short_name", "long_name",
            "current_price", "previous_close", "market_cap", "analyst_count"]
    got = stock_plan.scan_quotes(spark, base).collect()
    assert sorted((tuple(norm(r[c]) for c in cols) for r in got), key=repr) == \
        sorted((tuple(norm(v) for v in w) for w in want), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_quote_field_presence(spark, request, which):
    base = request.getfixturevalue(which)
    parsed = [d for d in (_parse(q["payload"]) for q in _distinct_quotes(base)) if d is not None]
    unparsed = len(_distinct_quotes(base)) - len(parsed)
    want = []
    for k in READ_KEYS:
        vals = [d[k] for d in parsed if k in d]
        want.append((k, len(parsed), len(vals), sum(v is None for v in vals), sum(v == "" for v in vals),
                     sum(1 for v in vals if k in NUMERIC and _num(v) == 0.0), unparsed))
    cols = ["key_name", "parsed_total", "present", "null_count", "empty_count", "zero_count", "unparsed"]
    got = [tuple(r[c] for c in cols) for r in stock_plan.quote_field_presence(spark, base).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_valid_quotes_and_profiles(spark, request, which):
    base = request.getfixturevalue(which)
    valid = {}
    for q in _distinct_quotes(base):
        d = _parse(q["payload"])
        if d is not None and ("symbol" in d or "shortName" in d):
            valid[(q["ticker_pos"], norm(q["landed_at"]))] = (q, d)
    got = {(r["ticker_pos"], norm(r["landed_at"])) for r in stock_plan.valid_quotes(spark, base).collect()}
    assert got == set(valid)
    profiles = {(r["ticker_pos"], norm(r["landed_at"])): r for r in stock_plan.stock_profiles(spark, base).collect()}
    assert set(profiles) == set(valid)
    for key, (q, d) in valid.items():
        r = profiles[key]
        assert r["ticker"] == q["ticker"].upper()
        assert r["company_name"] == (d.get("shortName") or d.get("longName") or q["ticker"])
        price = d.get("currentPrice") or d.get("previousClose")
        assert norm(r["current_price"]) == norm(None if price is None else float(price))


def test_stale_quotes(spark, sf001):
    as_of = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    got = {r["symbol"]: (r["last_valid"], r["stale"]) for r in stock_plan.stale_quotes(spark, sf001, as_of).collect()}
    wl = _rows(f"{sf001}/watchlist.parquet")
    sym = {w["ticker_pos"]: w["ticker_raw"].upper() for w in wl}
    last = {}
    for q in _distinct_quotes(sf001):
        d = _parse(q["payload"])
        if d is None or not ("symbol" in d or "shortName" in d) or q["ticker_pos"] not in sym:
            continue
        if q["landed_at"] <= as_of:
            s = sym[q["ticker_pos"]]
            last[s] = max(last.get(s, q["landed_at"]), q["landed_at"])
    for s in set(sym.values()):
        lv = last.get(s)
        stale = lv is None or lv < as_of - dt.timedelta(days=7)
        g = got[s]
        assert (norm(g[0]), g[1]) == (norm(lv), stale), s
    assert len(got) == len(set(sym.values()))


def test_week52_gaps(spark, sf001):
    rows = stock_plan.week52_range_check(spark, sf001).collect()
    assert rows
    for r in rows:
        if r["vendor_high"] is not None and r["bars_high"]:
            assert math.isclose(r["high_gap"], r["vendor_high"] / r["bars_high"] - 1, rel_tol=1e-12)
        else:
            assert r["high_gap"] is None
