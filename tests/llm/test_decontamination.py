import re

import pytest

from marketlake.llm import decontamination

ITEMS = [(1, "The quick brown fox jumps over the lazy dog while seven owls watch"), (2, "Short item here"),
         (3, None), (4, ""), (5, "over the lazy dog while seven owls watch and wait for rain"), (2, "Short item here"),
         (6, "a a a a a a a a a a a a"), (7, "item")]
DOCS = [(0, "x the quick, brown fox jumps over the LAZY dog while seven owls watch. y"), (1, "short-item here? Short item"),
        (2, None), (3, ""), (4, "a " * 25), (5, "jumps over the lazy dog while seven owls watch and wait for rain ok"),
        (6, "unrelated words " * 3000), (7, "été quick brown"), (8, "x the quick, brown fox")]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, window=10):
    own, hit, found = words(text), set(), set()
    for item, passage in ITEMS:
        other = words(passage)
        size = min(window, len(other))
        for i in range(len(other) - size + 1 if other else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == other[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [16_000_000, 60])
def test_overlap_matches_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    docs = spark.createDataFrame([(*d, 9) for d in DOCS], "doc_id long, text string, runs int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = decontamination.benchmark_overlap(docs, items).collect()
    got = {r.doc_id: (r.n_words, sum(b - a for a, b in r.runs), r.items) for r in rows}
    assert got == {i: brute(text) for i, text in DOCS}


def test_removal_cuts_passages_and_keeps_clean_documents(spark):
    docs = spark.createDataFrame([(0, "keep this. " * 9 + "The quick brown fox jumps over the lazy dog while! And this."),
                                  (1, "short item here"), (2, None), (3, "clean")], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS[:3], "item_id long, text string")
    got = {r.doc_id: r.text for r in decontamination.remove_benchmark_text(docs, items).collect()}
    assert got == {0: "keep this. " * 9 + "! And this.", 2: None, 3: "clean"}


def test_removal_does_not_depend_on_how_items_are_grouped(spark, monkeypatch):
    first, second = (" ".join(f"{c}{i}" for i in range(12)) for c in "pq")
    filler = "unrelated words " * 8
    docs = spark.createDataFrame([(0, f"{first} {filler}{second}"), (1, f"{filler}fox {DOCS[5][1]}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, first), (2, second), ITEMS[0], ITEMS[4]], "item_id long, text string")
    for block_chars in (16_000_000, 10):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
        got = {r.doc_id: r.text for r in decontamination.remove_benchmark_text(docs, items).collect()}
        assert got == {1: f"{filler} ok"}


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.benchmark_overlap(docs.limit(0), items).count() == 0
    assert {len(r.items) for r in decontamination.benchmark_overlap(docs, items.limit(0)).collect()} == {0}
