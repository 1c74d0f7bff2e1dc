"""Alerts on streamed quotes against a sequential version, in one batch and in many."""

from __future__ import annotations

import datetime as dt
import json
import random

from marketlake.streaming.alerts import quote_alerts

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "ticker_pos long, ticker string, landed_at timestamp, payload string"


def _made_up_quotes():
    """Quotes of four tickers in landing order, with gaps, bad values, copies and payloads that are no quotes."""
    rng, rows = random.Random(7), []
    for i in range(240):
        price = rng.choice([None, 0, -3.0, 100.0, 104.0, 110.0, 90.0, 121.0, "n/a"])
        quote = {"symbol": "x", "currentPrice": price, "recommendationKey": rng.choice([None, "buy", "hold", "Buy"])}
        payload = rng.choice([json.dumps(quote)] * 8 + ["[1]", json.dumps({"currentPrice": 1.0})])
        row = (i, rng.choice(["AA", "aa", "B", "C.D", "E"]), START + dt.timedelta(minutes=13 * (i // 2)), payload)
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _expected(rows, move):
    prices, ratings, out = {}, {}, set()
    for pos, ticker, at, payload in dict.fromkeys(rows):
        quote, ticker = json.loads(payload), ticker.upper()
        if not isinstance(quote, dict) or "symbol" not in quote:
            continue
        price, rating = quote["currentPrice"], quote["recommendationKey"]
        price = price if isinstance(price, (int, float)) and price > 0 else None
        change = price / prices[ticker] - 1 if price and ticker in prices else None
        before = ratings.get(ticker)
        if (change is not None and abs(change) >= move) or (rating and before and rating != before):
            out.add((pos, at.replace(tzinfo=None), ticker, change, before, rating))
        if price:
            prices[ticker] = price
        if rating:
            ratings[ticker] = rating
    return out


def _found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_alerts_do_not_depend_on_batches(spark, tmp_path):
    rows = _made_up_quotes()
    want = _expected(rows, 0.1)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/whole")
    assert _found(quote_alerts(spark, str(tmp_path), quotes_path=f"{tmp_path}/whole", work=f"{tmp_path}/one")) == want and want
    # The same quotes in parts, cut between copies too, with a stop after each part.
    for start in range(0, len(rows), 97):
        spark.createDataFrame(rows[start:start + 97], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/parts")
        found = _found(quote_alerts(spark, str(tmp_path), quotes_path=f"{tmp_path}/parts", work=f"{tmp_path}/many"))
    assert found == want


def test_landed_quotes(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        assert all(r["change"] is None or abs(r["change"]) >= 0.1 or r["recommendation"] != r["previous_recommendation"]
                   for r in quote_alerts(spark, base).collect())
