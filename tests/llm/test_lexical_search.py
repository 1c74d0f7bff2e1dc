import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def brute(docs, items, k=20):
    """Scores of all documents for all items, term by term."""
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    total = sum(bool(c) for _, c in counted)
    words = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms_of(text) if c[t])
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def made_up(seed):
    """Documents of few frequent and many rare words, so that pairs of frequent ones count."""
    rng = random.Random(seed)
    frequent, rare = ["the", "of", "And", "é", "in", "to"], [f"w{i}" for i in range(300)]

    def text(n):
        return rng.choice([" ", "-", "\n", "_ "]).join(rng.choices(frequent, k=n // 2) + rng.choices(rare, k=n - n // 2))

    docs = [(i * 3, text(rng.randint(1, 60))) for i in range(500)]
    docs += [(i + 1, t) for i, t in docs[:80]] + [(9000, None), (9001, "--"), (9002, "the " * 20_000)]
    return docs, [(i, text(rng.randint(1, 25))) for i in range(40)] + [(50, None), (51, ""), (52, "unheard-of"), (53, "zzz")]


@pytest.mark.parametrize("block_bytes", [2_000_000, 4000])
def test_equals_brute_force(spark, monkeypatch, workdir, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", block_bytes // 20)
    docs, items = made_up(block_bytes)
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, number int").repartition(2)
    asked = spark.createDataFrame(items + items[:3], "item_id int, text string")
    index = lexical_search.build_index(table, f"{workdir}/index")
    got = lexical_search.search(index, asked, f"{workdir}/ranks")
    assert sorted(map(tuple, got.collect())) == brute(docs, items)


def test_bounds_hold_and_pairs_tighten_them():
    rng = np.random.default_rng(3)
    scores = rng.integers(1, 50, (200, 6)) * (rng.random((200, 6)) < 0.3)
    repeats = np.array([1, 2, 1, 1, 3, 1])
    upper = np.sort(scores.max(axis=0) * repeats)
    order = np.argsort(scores.max(axis=0) * repeats, kind="stable")
    bounds = lexical_search.prefix_bounds(upper, repeats[order], order, lexical_search.joint_maxima(scores))
    for n in range(7):
        assert (scores[:, order[:n]] * repeats[order[:n]]).sum(axis=1).max(initial=0) <= bounds[n] <= upper[:n].sum()
    assert bounds[-1] < upper.sum()


def test_missing_ids_ties_and_empty_tables(spark, workdir):
    docs = spark.createDataFrame([(2, "a b"), (None, "a b"), (1, "b a"), (5, "c"), (6, "d")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "A!"), ("x", "c"), (None, "d")], "item_id string, text string")
    index = lexical_search.build_index(docs, f"{workdir}/index")
    got = lexical_search.search(index, items, f"{workdir}/ranks").drop("score").collect()
    assert sorted(map(tuple, got), key=str) == sorted([("x", 1, None), ("x", 2, 1), ("x", 3, 2), ("x", 1, 5), (None, 1, 6)], key=str)
    assert lexical_search.search(index, items.limit(0), f"{workdir}/none").count() == 0
    empty = lexical_search.build_index(docs.limit(0), f"{workdir}/empty")
    assert lexical_search.search(empty, items, f"{workdir}/empty-ranks").count() == 0


def test_best_documents_of_a_folder(spark, workdir):
    docs, items = made_up(1)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    got = lexical_search.best_documents(spark, workdir)
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and sorted(map(tuple, got.collect())) == brute(docs, items)
