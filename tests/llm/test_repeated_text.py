import hashlib
import random

import numpy as np
import pytest

from marketlake.llm import repeated_text


def brute(docs, length=50):
    """Every string's smallest document, then the bytes covered by strings seen earlier."""
    first, out = {}, {}
    for key, _, text in docs:
        for i in range(len(text) - length + 1):
            first[text[i:i + length]] = min(first.get(text[i:i + length], key), key)
    for key, row, text in docs:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < key:
                gone[i:i + length] = True
        spans = int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())
        out[row] = len(text), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()
    return out


def made_up(seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcdé \n", k=rng.randint(45, 160))) for _ in range(12)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 400, "xy" * 300, "x" * 170]
    for _ in range(150):
        parts = [rng.choice(passages)[rng.choice([0, 0, 7]):] if rng.random() < 0.4 else "".join(rng.choices("abcdefgh ", k=rng.randint(1, 90)))
                 for _ in range(rng.randint(1, 7))]
        texts.append("".join(parts))
    return texts + texts[20:60]


@pytest.mark.parametrize("block_bytes", [1_000_000, 900])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block_bytes)
    texts = made_up(block_bytes)
    ids = random.Random(9).sample(range(-500, 5000), len(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, block int").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in repeated_text.remove_repeated_text(docs).collect()}
    assert got == brute([(i, i, (t or "").encode()) for i, t in zip(ids, texts, strict=True)])


def test_shared_and_missing_ids(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=80))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, "y" + text)], "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.n_removed) for r in repeated_text.remove_repeated_text(docs).collect())
    assert got == [(5, 0), (5, 0), (99, 80), (99, 80)]
    assert repeated_text.remove_repeated_text(docs.limit(0)).count() == 0


def test_runs_alike_in_half_their_digest_are_kept(spark):
    head = "A sentence that many documents share: "  # the endings are made up so that the low 32 bits of the digests agree
    texts = [head + end for end in ("39fc69c6bad0", "ccca8bb93c3f", "d2db92b7692b", "fb676449e2c5")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in repeated_text.remove_repeated_text(docs).collect()] == [0] * 4
