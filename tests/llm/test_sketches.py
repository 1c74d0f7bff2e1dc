import random
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import sketches
from marketlake.llm.neighbours import with_next_text


def test_differences_are_recovered_exactly():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 3000, np.uint64)
    old = [keys[:n] for n in (0, 1, 5, 40, 900, 3000, 0, 300)]
    new = [keys[a:b] for a, b in ((0, 0), (0, 1), (2, 9), (30, 70), (100, 950), (0, 0), (0, 7), (300, 600))]
    for a, b, (removed, added) in zip(old, new, sketches.differences(old, new), strict=True):
        assert set(removed.tolist()) == set(a.tolist()) - set(b.tolist())
        assert set(added.tolist()) == set(b.tolist()) - set(a.tolist())


def test_digests_are_distinct_and_local():
    rng = random.Random(3)
    text = " ".join(rng.choices(["aa", "bb", "cce", "dd\n", "éf"], k=3000)).encode()
    digests = sketches.paragraph_digests(text)
    assert len(set(digests.tolist())) == len(digests) > 400
    changed = sketches.paragraph_digests(text[:5000] + b"new words here " + text[5000:])
    assert len(set(digests.tolist()) ^ set(changed.tolist())) < 20
    assert len(sketches.paragraph_digests(b"")) == 0 and len(sketches.paragraph_digests(b"one")) == 1


@pytest.mark.parametrize("n", [1, 2, 50])
def test_next_text(spark, n):
    rows = [(i * i % 1009, f"text {i}") for i in range(n)]
    rows = [*{r[0]: r for r in rows}.values()]
    got = with_next_text(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    order = sorted(rows)
    assert sorted(map(tuple, got)) == [(*r, order[(i + 1) % len(order)][1]) for i, r in enumerate(order)]


def test_next_text_with_repeats_and_nulls(spark):
    rows = [(1, "b"), (1, "a"), (1, "a"), (2, None), (None, "x"), (None, "y"), (3, "c" * 100_000)]
    got = with_next_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = ["a", "a", "b", "", "c" * 100_000, "x", "y"]
    assert Counter((r.text, r.next_text) for r in got) == Counter(zip(texts, texts[1:] + texts[:1], strict=True))
    assert with_next_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0
