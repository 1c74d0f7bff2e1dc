import hashlib
import random

import numpy as np
import pytest

from marketlake.llm import periodic_runs


def brute(words):
    """Runs by comparing all words q apart for each q, and the words that stay."""
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                best.setdefault((i, j - i + q), q)
            i = j + 1
    runs = sorted((start, q, length) for (start, length), q in best.items())
    gone = {i for start, q, length in runs for i in range(start + q, start + length)}
    return [(start, length, q) for start, q, length in runs], " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(seed, n):
    rng = random.Random(seed)
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 6)):
            if rng.random() < 0.5:
                unit = rng.choices("abc", k=rng.randint(1, 7))
                words += (unit * 9)[:rng.randint(1, 9 * len(unit))]
            else:
                words += rng.choices("abcdé", k=rng.randint(0, 40))
        yield rng.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("slice_bytes", [2_000_000, 300])
def test_equals_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(periodic_runs, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(periodic_runs, "GRID_POINTS", slice_bytes // 10)
    texts = [None, "", "  ", "a", "a " * 5, " a" * 6, "x y " * 500, "a\x1fb a\x1fb", "no repeats here at all", *made_up(slice_bytes, 300)]
    texts += texts[20:40]
    docs = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = sorted((r.row.text, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse_runs(docs).collect())
    want = [brute([w.decode() for w in (t or "").encode().split()]) for t in texts]
    assert got == sorted((text, runs) for runs, text in want)


def test_long_text_in_bounded_time():
    rng = random.Random(4)
    words = [rng.choice("abcdefgh") for _ in range(60_000)] + ["x"] * 60_000 + ["p", "q", "r"] * 20_000
    texts, runs = periodic_runs.collapse(periodic_runs.pa.array([" ".join(words)]))
    long_ones = [tuple(r.values()) for r in runs[0].as_py() if r["length"] > 1000]
    assert long_ones == [(60_000, 60_000, 1), (120_000, 60_000, 3)]
    assert texts[0].as_py().endswith(" x p q r")


def test_grammar_measures_common_lengths():
    rng = np.random.default_rng(2)
    symbols = np.concatenate([[90], rng.integers(0, 2, 300), [91], np.tile([0, 1, 1], 50), [92]]).astype(np.int32)
    levels = periodic_runs.compress(symbols, symbols >= 90)
    a = rng.integers(0, len(symbols) - 1, 2000)
    b = np.minimum(a + rng.integers(1, 200, 2000), len(symbols) - 1)
    want = [next(n for n in range(len(symbols)) if symbols[x + n] != symbols[y + n]) for x, y in zip(a, b, strict=True)]
    assert periodic_runs.common_lengths(levels, a, b).tolist() == want


def test_digests(spark):
    docs = spark.createDataFrame([(7, "a b a b a b a b c c c c c c c c"), (8, None), (None, "one")], "doc_id long, text string")
    got = {r.doc_id: r[1:] for r in periodic_runs.run_digests(docs).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {7: (2, 0, 8, 2, 4000, digest("0,8,2\n8,8,1\n"), digest("a b c")),
                   8: (0, None, None, None, None, digest(""), digest("")), None: (0, None, None, None, None, digest(""), digest("one"))}
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
