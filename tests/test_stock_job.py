"""The stocks job against a sequential plain-Python version of the same rules."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.operators import stocks as ops
from marketlake.sources.quotes import parsed_quotes


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("payload,name,price", [
    ('{"shortName": "Short", "longName": "Long", "currentPrice": 5, "previousClose": 4}', "Short", 5.0),
    ('{"shortName": "", "longName": "Long", "currentPrice": 0, "previousClose": 4}', "Long", 4.0),
    ('{"symbol": "X", "currentPrice": null}', "abc", None),
])
def test_name_and_price_fall_back(spark, payload, name, price):
    quotes = spark.createDataFrame([(1, "abc", dt.datetime(2026, 1, 5), payload)],
                                   "ticker_pos long, ticker string, landed_at timestamp, payload string")
    row = parsed_quotes(quotes).select(*ops.profile_columns(F.col("ticker"))).first()
    assert (row["company_name"], row["current_price"]) == (name, price)


def test_text_is_never_a_number(spark):
    payload = '{"symbol": "NaN", "beta": "NaN", "marketCap": "Infinity", "trailingPE": NaN, "currentPrice": "12", "previousClose": 3}'
    quotes = spark.createDataFrame([(1, "abc", dt.datetime(2026, 1, 5), payload)],
                                   "ticker_pos long, ticker string, landed_at timestamp, payload string")
    q = parsed_quotes(quotes).first()["q"]
    assert (q["symbol"], q["beta"], q["marketCap"], q["currentPrice"], q["previousClose"]) == ("NaN", None, None, None, 3.0)
    assert q["trailingPE"] != q["trailingPE"]
