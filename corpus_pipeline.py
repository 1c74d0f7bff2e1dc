"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last one returns how many words of each document the training mix takes.

Documents with a null or an empty text pass all filters but count as copies of one another, so one
of them stays.  Rows that share an id stay or go together.  An empty table gives an empty result.
Columns beside those of documents stay as they are until the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import decontamination, mixing, personal_data, simhash, toxicity
from marketlake.llm.common import read_table
from marketlake.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the toxicity model, fitted on the labelled ones, scores 0.5 or more."""
    return toxicity.remove_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 3-word shingles differ in 3 bits at most."""
    return simhash.keep_one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that consist mostly of them."""
    return decontamination.remove_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs, personal_data.fit_spans(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Decide how many words of each document the weighted mix takes."""
    return mixing.mix_sources(docs, mixing.cycled_weights(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
