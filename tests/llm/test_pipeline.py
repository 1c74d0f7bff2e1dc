"""All stages together on documents made up for the test, insults and personal data included."""
import random

import pytest

import corpus_pipeline
from marketlake.session import materialize


def write(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def stage_results(spark, folder):
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    names = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), "stage")
        found[name] = docs
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == names
    return found


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(600)]

    def prose(n=80):
        return " ".join(rng.choices(words, k=n))

    texts = {i: prose() + (" you zorkface and quimblet" if i % 4 == 0 else "") for i in range(1000)}
    item = prose(30)
    texts |= {2001: texts[1], 2002: texts[1], 2003: f"{prose()} {item} {prose()}", 2004: item, 2005: f"{prose()} mail ann@mail.example.com now",
              2006: None, 2007: "", 2008: prose(60_000)}
    docs = [(i, t, "en", "ab"[i % 2] if i % 7 else None, len(t or ""), 1) for i, t in texts.items()]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(900)]
    return texts, item, stage_results(spark, write(spark, tmp_path_factory.mktemp("corpus"), docs, labels, [("x", item), ("none", None)]))


def test_each_stage_takes_effect_and_keeps_clean_documents(stages):
    texts, item, found = stages
    kept = {name: {r.doc_id: r for r in df.collect()} for name, df in found.items()}
    fine = {i for i in range(1000) if i % 4}
    toxic = texts.keys() - kept["toxicity"].keys()
    assert len(toxic - fine) >= 245 and not toxic & fine and not {i for i in toxic if i > 2000}
    gone = kept["toxicity"].keys() - kept["near-duplicates"].keys()
    assert {2001, 2002, 2007} <= gone and 2006 in kept["near-duplicates"]  # null and empty texts are alike
    assert gone <= {2001, 2002, 2007}
    clean = kept["decontamination"]
    assert kept["near-duplicates"].keys() - clean.keys() == {2004}
    assert clean[2003].text == texts[2003].replace(item, "") and clean[2008].text == texts[2008]
    masked = kept["personal data"]
    assert masked.keys() == clean.keys() and masked[2005].text == texts[2005].replace("ann@mail.example.com", "<email>")
    assert all(masked[i].text == clean[i].text for i in masked if i != 2005)
    mix = kept["source mix"]
    assert mix.keys() == masked.keys() and all(0 <= r.taken <= 3 * r.size for r in mix.values())


def test_empty_tables(spark, tmp_path):
    folder = write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
