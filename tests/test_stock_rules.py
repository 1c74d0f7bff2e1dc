"""Quote validity, profile fallbacks, local bar dates and bar nesting on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import history
from marketlake.plans import stocks as stock_plan

UTC = dt.timezone.utc
START = dt.datetime(2026, 4, 7, 23, 0, tzinfo=UTC)


def frames(spark, quotes, bars=(), entries=None):
    entries = entries or sorted({(q[0], q[1]) for q in quotes})
    wl = spark.createDataFrame([(pos, 0, raw, START) for pos, raw in entries],
                               "ticker_pos bigint, run_id bigint, ticker_raw string, run_started_at timestamp")
    qt = spark.createDataFrame([(pos, raw, START + dt.timedelta(minutes=1), payload) for pos, raw, payload in quotes],
                               "ticker_pos bigint, ticker string, landed_at timestamp, payload string")
    pb = spark.createDataFrame(
        [(pos, raw, START + dt.timedelta(minutes=1), date, 1.0, 2.0, 0.5, 1.5, vol, 0.0, 0.0)
         for pos, raw, date, vol in bars],
        "ticker_pos bigint, ticker string, landed_at timestamp, Date string, Open double, High double, "
        "Low double, Close double, Volume double, Dividends double, Stock_Splits double")
    return wl, qt, pb


def candidates(spark, quotes, bars=()):
    wl, qt, pb = frames(spark, quotes, bars)
    c = stock_plan.stock_candidates(spark, "unused", START, watchlist=wl, quotes=qt, price_bars=pb)
    return {r["ticker_pos"]: r for r in c.collect()}


def test_validity_is_key_presence(spark):
    rows = candidates(spark, [
        (0, "abc", '{"symbol": null}'),
        (1, "def", "{}"),
        (2, "ghi", '{"longName": "X"}'),
        (3, "jkl", '{"symbol": "JKL", "shortName": '),
        (4, "mno", '{"Symbol": "MNO"}'),
    ])
    assert rows[0]["status"] == "ok" and rows[0]["ticker"] == "ABC" and rows[0]["company_name"] == "abc"
    assert rows[1]["reason"] == "no_symbol_key" and rows[2]["reason"] == "no_symbol_key"
    assert rows[3]["reason"] == "bad_payload" and rows[4]["reason"] == "no_symbol_key"


def test_truthiness_fallbacks(spark):
    rows = candidates(spark, [
        (0, "AAA", '{"symbol": "AAA", "currentPrice": 0, "previousClose": 7}'),
        (1, "BBB", '{"symbol": "BBB", "shortName": "", "longName": "X", "currentPrice": NaN, "previousClose": 3}'),
        (2, "CCC", '{"shortName": "Short", "currentPrice": 0}'),
        (3, "DDD", '{"symbol": "DDD", "marketCap": 12, "numberOfAnalystOpinions": 4, "trailingPE": "n/a"}'),
    ])
    assert rows[0]["current_price"] == 7.0
    assert rows[1]["company_name"] == "X" and rows[1]["current_price"] != rows[1]["current_price"]
    assert rows[2]["company_name"] == "Short" and rows[2]["current_price"] is None
    assert rows[3]["market_cap"] == 12.0 and rows[3]["analyst_count"] == 4 and rows[3]["trailing_pe"] is None


def test_bars_use_the_local_date_and_window(spark):
    bars = [
        (0, "AAA", "2026-04-07 00:00:00+09:00", 100.0),
        (0, "AAA", "2026-04-07 00:00:00+09:00", 100.0),
        (0, "AAA", "2026-04-06 00:00:00-04:00", 200.7),
        (0, "AAA", "2025-04-07 00:00:00-04:00", 300.0),
        (0, "AAA", "2026-04-08 00:00:00-04:00", 400.0),
    ]
    rows = candidates(spark, [(0, "AAA", '{"symbol": "AAA"}'), (1, "BBB", '{"symbol": "BBB"}')], bars)
    hist = rows[0]["price_history"]
    assert [(b["date"], b["volume"]) for b in hist] == [("2026-04-06", 200), ("2026-04-07", 100)]
    assert rows[1]["price_history"] == [] and rows[1]["status"] == "ok"


def test_nan_volume_rejects_the_record(spark):
    rows = candidates(spark, [(0, "AAA", '{"symbol": "AAA"}')],
                      [(0, "AAA", "2026-04-01 00:00:00-04:00", float("nan"))])
    assert rows[0]["status"] == "rejected" and rows[0]["reason"] == "nan_volume"


def test_last_accepted_record_per_ticker_wins_whole(spark, workdir):
    wl = spark.createDataFrame(
        [(0, 0, "aaa", START), (1, 1, "AAA", START + dt.timedelta(days=1))],
        "ticker_pos bigint, run_id bigint, ticker_raw string, run_started_at timestamp")
    qt = spark.createDataFrame(
        [(0, "aaa", START, '{"symbol": "A", "sector": "Tech"}'),
         (1, "AAA", START + dt.timedelta(days=1), '{"symbol": "A"}')],
        "ticker_pos bigint, ticker string, landed_at timestamp, payload string")
    pb = spark.createDataFrame([], "ticker_pos bigint, ticker string, landed_at timestamp, Date string, "
                                   "Open double, High double, Low double, Close double, Volume double, "
                                   "Dividends double, Stock_Splits double")
    cands = stock_plan.stock_candidates(spark, "unused", START, watchlist=wl, quotes=qt, price_bars=pb)
    saved = stock_plan.store_stocks(spark, cands, f"{workdir}/stocks")
    from marketlake.operators.tables import read_table
    from marketlake.schemas import STOCKS
    table = read_table(spark, f"{workdir}/stocks", STOCKS.schema, "replace").collect()
    assert saved == 2 and len(table) == 1
    assert table[0]["ticker"] == "AAA" and table[0]["company_name"] == "AAA" and table[0]["sector"] is None
    assert table[0]["source"] == "yfinance"


def test_profile_history_merge_equals_one_pass_and_replay_is_a_no_op(spark, sf001):
    from marketlake.plans.common import default_cutoff

    rec = stock_plan.accepted_stocks(stock_plan.stock_candidates(spark, sf001)).select(
        "ticker", *stock_plan.ARRIVAL, *stock_plan.VERSION_FIELDS)
    fields = stock_plan.VERSION_FIELDS
    one_pass = history.history_from_records(rec, fields, ())
    cut = default_cutoff(spark.read.parquet(f"{sf001}/watchlist.parquet"))
    early = F.col("run_started_at") < F.lit(cut).cast("timestamp")
    first = history.history_from_records(rec.where(early), fields, ())
    merged = history.merge_history(first, rec.where(~early), fields, ())
    cols = one_pass.columns

    def key(rows):
        return sorted(tuple(str(r[c]) for c in cols) for r in rows)

    assert key(merged.collect()) == key(one_pass.collect())
    again = history.merge_history(merged, rec.where(~early), fields, ())
    assert key(again.collect()) == key(merged.collect())
    one_bucket = history.history_from_records(rec, fields, (), bucket_unit="year")
    assert key(one_bucket.collect()) == key(one_pass.collect())
    versions = {}
    for r in one_pass.collect():
        versions.setdefault(r["ticker"], []).append(r)
    assert any(len(v) > 1 for v in versions.values())
    for v in versions.values():
        v.sort(key=lambda r: r["version"])
        assert [r["version"] for r in v] == list(range(1, len(v) + 1))
        assert [r["is_current"] for r in v] == [False] * (len(v) - 1) + [True]


def test_rejected_records_go_to_quarantine(spark, workdir):
    from marketlake.operators.tables import read_quarantine

    wl, qt, pb = frames(spark, [(0, "AAA", '{"symbol": "AAA"}'), (1, "BBB", '{"symbol": "BBB"}')],
                        [(0, "AAA", "2026-04-01 00:00:00-04:00", float("nan"))])
    cands = stock_plan.stock_candidates(spark, "unused", START, watchlist=wl, quotes=qt, price_bars=pb)
    table = f"{workdir}/stocks"
    assert stock_plan.store_stocks(spark, cands, table) == 1
    q = read_quarantine(spark, table).collect()
    assert [(r["ticker"], r["reason"]) for r in q] == [("AAA", "nan_volume")]


def test_a_late_record_gets_its_place_in_the_history(spark):
    def records(*rows):
        return spark.createDataFrame([(t, dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc), pos, name) for t, day, pos, name in rows],
                                     "ticker string, run_started_at timestamp, ticker_pos long, company_name string")

    stored = history.history_from_records(records(("A", 1, 1, "one"), ("A", 9, 5, "two"), ("B", 1, 2, "b")), ["company_name"], [])
    late = records(("A", 4, 3, "between"), ("A", 1, 1, "one"))
    for _ in range(2):
        stored = history.merge_history(stored, late, ["company_name"], [])
        got = sorted((r["ticker"], r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["company_name"]) for r in stored.collect())
        assert got == [("A", 1, 1, 4, "one"), ("A", 2, 4, 9, "between"), ("A", 3, 9, None, "two"), ("B", 1, 1, None, "b")]
