"""The junk below is made up for the test."""
import random
import zlib

import numpy as np
import pytest

from marketlake.llm import quality


def texts(n, seed):
    rng = random.Random(seed)
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(5, 120))
        bad = rng.random() < 0.2
        if bad:
            words = rng.choice([[w + "##" for w in words], [words[0]] * len(words), [w.upper() + "!!" for w in words]])
        yield i, " ".join(words), int(not bad)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [*texts(1500, 5)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (7000, None), (7001, 5)], "doc_id long, quality int")
    return docs, labels


def test_held_out_accuracy_and_filter(spark, labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels.where("doc_id % 5 <> 0"))
    got = model.score(docs).select("row.doc_id", "score").join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert len(got) == 300 and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in got) >= 0.97 * len(got)
    fine = docs.where("doc_id = 0").first().text
    odd = spark.createDataFrame([(None, None, "a"), (1, "", "b"), (2, "zork## zork## " * 30, "c"), (3, f"{fine} " * 2000, "d")], docs.schema)
    scored = {r.row.score: r.score for r in model.score(odd).collect()}
    assert scored["a"] == scored["b"] and all(0 <= s <= 1 for s in scored.values()) and scored["c"] < 0.3
    assert quality.remove_bad(odd, model).columns == docs.columns


def test_one_class_and_empty_tables(labelled):
    docs, labels = labelled
    good = quality.fit_quality(docs, labels.where("quality = 1"))
    assert {r.score for r in good.score(docs).collect()} == {1.0}
    empty = quality.fit_quality(docs.limit(0), labels.limit(0))
    assert empty.score(docs.limit(0)).count() == 0


def test_machine_reaches_the_best_dual():
    rng = np.random.default_rng(1)
    cells = [np.unique(rng.integers(0, 40, 12)) for _ in range(120)]
    good = np.array([(c < 12).sum() + rng.normal() > 3 for c in cells])
    ratios = quality.log_count_ratios(cells, good)
    weights = quality.fit_machine(cells, good, ratios)
    x = np.zeros((len(cells), quality.FEATURES + 1))
    for row, c in zip(x, cells, strict=True):
        row[c], row[-1] = quality.unit_vector(c, ratios), 1
    costs = len(good) / (2 * np.where(good, good.sum(), (~good).sum()))

    def loss(w):
        return w @ w / 2 + (costs * np.maximum(0, 1 - np.where(good, 1, -1) * (x @ w))).sum()

    # No step from the fitted weights lowers the hinge loss by more than a little.
    assert all(loss(weights) <= loss(weights + s * d) * 1.01 for d in x[:40] for s in (-0.3, 0.3))


def test_scores_of_a_folder(spark, labelled, workdir):
    docs, labels = labelled
    docs.write.parquet(f"{workdir}/documents.parquet")
    labels.write.parquet(f"{workdir}/labels.parquet")
    got = quality.quality_scores(spark, workdir)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = got.collect()
    assert sorted(r.doc_id for r in rows) == [*range(1500)]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in rows)
