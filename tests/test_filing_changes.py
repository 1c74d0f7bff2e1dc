"""Text changes between filings against a plain-Python version over the same clean texts."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest

from marketlake.operators.filings import text_changes
from marketlake.plans import filings as plan

KEY = ("ticker", "filing_type", "accession_number")


def _expected(texts, listed):
    groups = collections.defaultdict(list)
    for ticker, form, accession, clean in texts:
        day = listed.get((ticker, form, accession)) or dt.date.min
        groups[ticker, form].append((day, accession, clean))
    want = {}
    for key, filings in groups.items():
        if len(filings) > 1:
            (_, new_id, new), (_, old_id, old) = sorted(filings, reverse=True)[:2]
            new_words, old_words = (set(re.findall(r"[^\W\d_]+", t.lower())) for t in (new, old))
            total = len(new_words | old_words)
            want[key] = (new_id, old_id, len(new), len(new) - len(old), len(new_words - old_words), len(old_words - new_words),
                         round(len(new_words ^ old_words) / total, 9) if total else 0.0)
    return want


def _found(df):
    return {(r["ticker"], r["filing_type"]): (*r[2:8], round(r["vocabulary_change"], 9)) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_landed_filings(spark, request, which):
    base = request.getfixturevalue(which)
    accession = spark.read.parquet(f"{base}/filing_index.parquet").collect()
    files = plan.primary_filing_file(spark, base)
    texts = [tuple(r) for r in files.join(plan.drop_noise_filings(spark, base), "accession_number").select(*KEY, "clean").collect()]
    got = _found(plan.filing_text_changes(spark, base))
    assert got == _expected(texts, {tuple(r[k] for k in KEY): r["listed_date"] for r in accession})
    assert got or which == "odd_dir"


def test_odd_texts(spark):
    texts = [("A", "8-K", "1", "Übung macht 2 Meister"), ("A", "8-K", "2", "MEISTER übung: macht!"), ("A", "8-K", "3", "unlisted"),
             ("B", "8-K", "4", "12 34"), ("B", "8-K", "5", "99"), ("C", "8-K", "6", "alone")]
    listed = {("A", "8-K", "1"): dt.date(2026, 1, 2), ("A", "8-K", "2"): dt.date(2026, 1, 1), ("A", "8-K", "3"): None}
    index = [(*k, day) for k, day in listed.items()] * 2
    got = _found(text_changes(spark.createDataFrame(texts, "ticker string, filing_type string, accession_number string, clean string"),
                              spark.createDataFrame(index, "ticker string, filing_type string, accession_number string, listed_date date")))
    assert got == _expected(texts, listed)
    assert got["A", "8-K"] == ("1", "2", 21, 0, 0, 0, 0.0) and got["B", "8-K"][-1] == 0.0


def test_word_lists_are_not_broadcast(spark, sf0001, capsys):
    """Equal words make small files, whose size says little of the room that the lists take in memory."""
    plan.filing_text_changes(spark, sf0001).explain("formatted")
    sent = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert not [columns for columns in sent if "words" in columns]
