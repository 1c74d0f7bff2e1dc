import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import language_model as lm


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())), b""]


@pytest.mark.parametrize("top", [50, 5000, 2**40, 2**62])
def test_monotone_sequence_finds_exactly_its_values(top):
    rng = np.random.default_rng(4)
    values = np.unique(rng.integers(0, top, 700, np.uint64))
    asked = np.concatenate([values, rng.integers(0, 2 * top, 900, np.uint64)])
    found = lm.MonotoneSequence(*lm.MonotoneSequence.encode(values), len(values)).find(asked)
    place = {v: i for i, v in enumerate(values.tolist())}
    assert found.tolist() == [place.get(v, -1) for v in asked.tolist()]
    assert np.array_equal(lm.MonotoneSequence(*lm.MonotoneSequence.encode(values), len(values)).values(), values)
    assert lm.MonotoneSequence(*lm.MonotoneSequence.encode(values[:0]), 0).find(asked[:3]).tolist() == [-1] * 3


@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_counts_and_held_out_scores(spark, monkeypatch, request, name):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 100_000)
    base_dir = request.getfixturevalue(name)
    docs = {r.doc_id: tokens(r.text) for r in spark.read.parquet(f"{base_dir}/documents.parquet").collect()}
    counts = Counter(t for i, words in docs.items() if zlib.crc32(str(i).encode()) % 5 != 1 for t in words)
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in lm.corpus_scores(spark, base_dir).collect()}
    assert got.keys() == docs.keys()
    for i, words in docs.items():
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 1)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words), rel_tol=1e-9)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) and all(r.score < 0 for r in held)


def test_scores_equal_plain_bigram_counts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randint(0, 9))) for _ in range(90)]
    words, pairs = Counter(), Counter()
    for text in texts:
        words.update(tokens(text))
        pairs.update(zip([b"", *tokens(text)], tokens(text), strict=False))
    once, twice = (list(words.values()).count(n) for n in (1, 2))
    discount, total = once / (once + 2 * twice) if once and twice else 0.5, words.total()

    def chance(before, word):
        share = (words[word] - discount if word in words else discount * len(words)) / total
        return (pairs[before, word] + 5 * share) / (words[before] + 5)

    assert sum(chance(b"c", w) for w in [*words, b"unseen"]) == pytest.approx(1)
    asked = [*texts, "a new word", "unseen", None]
    docs = spark.createDataFrame([*enumerate(asked)], "doc_id long, text string").repartition(3)
    got = lm.score_texts(docs, F.col("doc_id") < len(texts), prior=5).collect()
    assert len(got) == len(asked) and {r.train_tokens for r in got} == {total}
    for row in got:
        own = tokens(asked[row.doc_id])
        assert row.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip([b"", *own], own, strict=False)))


def test_empty_training_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (1, "", 1.0), (None, "x " * 50_000, 1.0)], "doc_id long, text string, score double")
    for learned in (F.lit(False), F.col("doc_id").isNull(), F.lit(True)):
        assert sorted(r.n_tokens for r in lm.score_texts(docs, learned).collect()) == [1, 1, 50_001]
        assert lm.score_texts(docs.limit(0), learned).count() == 0
