"""Records whose values can't be read as their field's type, and exact counts of landed copies."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators.conform import conform
from marketlake.plans.landing import _duplicates
from marketlake.schemas import STOCKS
from marketlake.sources.quotes import scan_quotes


def test_a_bad_value_rejects_its_own_record_only(spark):
    rows = spark.createDataFrame([("A", "n/a", "x"), ("B", "1.5", "7"), ("C", None, None)], "ticker string, current_price string, analyst_count string")
    rows = rows.withColumns({"company_name": F.lit("c"), "price_history": F.array().cast(STOCKS.schema["price_history"].dataType),
                             "fetched_at": F.current_timestamp(), "source": F.lit("s")})
    got = {r.ticker: (r.status, r.reason, r.current_price, r.analyst_count) for r in conform(rows, STOCKS).collect()}
    assert got == {"A": ("rejected", "bad_value: current_price, analyst_count", None, None), "B": ("ok", None, 1.5, 7), "C": ("ok", None, None, None)}


def test_copies_that_differ_by_a_microsecond_are_two_rows(spark):
    at = dt.datetime(2026, 1, 5, 1, 2, 3, 4)
    rows = spark.createDataFrame([(1, at, -0.0), (1, at, 0.0), (1, at.replace(microsecond=5), 0.0)], "k int, at timestamp, v double")
    got = _duplicates(rows, "t", ["k"]).first()
    assert (got.rows, got.distinct_rows, got.keys_repeated) == (3, 2, 1)


def test_a_repeated_key_is_listed_once(spark):
    quotes = spark.createDataFrame([(1, "A", dt.datetime(2026, 1, 5), '{"symbol":"A","symbol":"B","beta":1}')],
                                   "ticker_pos long, ticker string, landed_at timestamp, payload string")
    assert scan_quotes(quotes).first()["keys"] == ["beta", "symbol"]
