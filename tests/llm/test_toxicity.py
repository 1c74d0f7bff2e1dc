"""The insults below are made-up words, invented for the test."""
import random

import pytest

from marketlake.llm import toxicity


def texts(n, seed):
    rng = random.Random(seed)
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    for i in range(n):
        toxic = rng.random() < 0.25
        words = rng.choices(plain, k=rng.randint(3, 120))
        if toxic:
            words += ["you", rng.choice(["zorkface", "zorkhead", "Zorky!!"]), rng.choice(plain), "quimblet"]
        yield i, " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [*texts(1500, 3)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, features string").repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (7000, None), (7001, 5)], "doc_id long, toxic int")
    return docs, labels


def test_held_out_accuracy_and_filter(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 5 <> 0"))
    got = model.score(docs).select("row.doc_id", "score").join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert len(got) == 300 and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in got) >= 0.97 * len(got)
    odd = spark.createDataFrame([(None, None, "a"), (1, "", "b"), (2, "you zorkface and quimblet", "c"), (3, "fine " * 50_000, "d")],
                                docs.schema)
    kept = toxicity.remove_toxic(odd, model)
    assert kept.columns == docs.columns and {r.features for r in kept.collect()} == {"a", "b", "d"}


def test_one_class_and_empty_tables(labelled):
    docs, labels = labelled
    clean = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert {r.score for r in clean.score(docs).collect()} == {0.0}
    empty = toxicity.fit_toxicity(docs.limit(0), labels.limit(0))
    assert empty.score(docs.limit(0)).count() == 0
