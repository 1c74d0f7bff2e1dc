"""Passages of stored texts, and an index that embeds each text once."""

import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans.index import context_index, first_copies, passages, read_index
from marketlake.schemas import FILINGS, NEWS
from marketlake.sources.feeds import scan_feed_entries
from marketlake.sources.landing import read_landed


def cut(words, size, overlap):
    found, start = [], 0
    while words:
        found.append(" ".join(words[start:start + size]))
        if start + size >= len(words):
            break
        start += size - overlap
    return found


@pytest.mark.parametrize("size, overlap", [(200, 40), (5, 2), (1, 0), (7, 6)])
def test_no_word_is_lost(spark, size, overlap):
    texts = {str(n): "  ".join(f"w{i}" for i in range(n)) for n in (0, 1, 4, 5, 6, 8, 9, 200, 201, 360, 361)}
    docs = spark.createDataFrame([("news", i, t, ["A"]) for i, t in texts.items()] + [("news", "null", None, ["A"])],
                                 "source string, id string, text string, symbols array<string>")
    got = {}
    for r in passages(docs, size, overlap).orderBy("id", "passage").collect():
        assert r.passage == len(got.setdefault(r.id, []))
        got[r.id].append(r.text)
    assert got == {i: cut(t.split(), size, overlap) for i, t in texts.items() if t}


def test_later_runs_embed_new_texts_only(spark, tmp_path):
    seen = tmp_path / "seen"
    seen.mkdir()

    def embed(texts):
        for t in texts:
            with open(f"{seen}/{hash(t)}-{len(os.listdir(seen))}", "x") as f:
                f.write(t)
        return [[float(len(t)), 1.0] for t in texts]

    def articles(bodies):
        return spark.createDataFrame([("t", f"u{i}", "p", "s", b, ["X", "A"], None) for i, b in enumerate(bodies)], NEWS.schema)

    filings = spark.createDataFrame([("A", "c", "10-K", "1", "", "", "t\nsame", "u", None)], FILINGS.schema)
    for bodies in (["same", "same", "one"], ["same", "same", "one", "two", "same"]):
        got = context_index(spark, "", embed, news=articles(bodies), filings=filings, work=f"{tmp_path}/index")
        assert got.columns == ["source", "id", "passage", "symbols", "text"]
        assert sorted((r.id, r.text) for r in got.collect()) == sorted([("1", "t same"), *((f"u{i}", f"t {b}") for i, b in enumerate(bodies))])
    assert sorted(open(f"{seen}/{f}").read() for f in os.listdir(seen)) == ["t one", "t same", "t two"]
    assert all(list(r.embedding) == [len(r.text), 1.0] for r in read_index(spark, f"{tmp_path}/index").collect())


def shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_texts_to_embed_stay_where_they_lie(spark, capsys):
    texts = spark.createDataFrame([("a", 3), ("b", 1), ("a", 2), ("c", 0), ("a", 5)], "text string, row long").withColumn("digest", F.sha2("text", 256))
    found = first_copies(texts)
    assert sorted((r.text, r.row) for r in found.collect()) == [("a", 2), ("b", 1), ("c", 0)]
    assert shuffles(found, capsys) == 0


def test_feed_items_are_shuffled_once(spark, sf0001, capsys):
    assert shuffles(scan_feed_entries(read_landed(spark, sf0001, "feed_payloads")), capsys) == 1
