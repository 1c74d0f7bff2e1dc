"""Toxicity scores from boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import LOWER_ASCII, map_slices, read_table, text_bytes, utf8
from marketlake.session import materialize

# Labelled rows used for fitting, about; more are sampled by a hash of doc_id.
MAX_TRAINING_ROWS = 40_000
# Parts of the training rows, in tenths, that fit the trees; the others fit the calibration.
TREE_PART = 8
# A lexicon entry is a word beginning of so many bytes; word families share one.
STEM_BYTES = range(4, 9)
MAX_LEXICON = 2000

SECOND_PERSON = frozenset("you your yours u du dich dir ihr euch tu te toi vous votre tú ti usted ustedes vos".encode().split())
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER_ASCII)
_UPPER, _LETTERS = (bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)]))
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_MIXED = re.compile(rb"[A-Za-z][0-9@$*!|]+[A-Za-z]")
# Digits and signs that stand for letters in disguised words.
_PLAIN = bytes.maketrans(b"013457@$!|", b"oieastasii")


def _count(text: bytes, those: bytes) -> int:
    return len(text) - len(text.translate(None, those))


def stem_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and other documents each word beginning occurs."""
    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(text_bytes(batch["text"]), batch["toxic"].to_pylist(), strict=True):
                words = set(text.translate(_WORDS).split())
                seen[toxic].update({w[:n] for w in words for n in STEM_BYTES if len(w) >= n})
            stems = [*(seen[0] | seen[1])]
            return pa.RecordBatch.from_pydict({"stem": pa.array(stems, pa.binary()), "toxic": [seen[1][s] for s in stems],
                                               "other": [seen[0][s] for s in stems]})

        return apply

    return (map_slices(labelled, make, "stem binary, toxic long, other long", rows=2000)
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def learn_lexicon(labelled: DataFrame, n_toxic: int, n_other: int) -> frozenset[bytes]:
    """Word beginnings at least 20 times as frequent in toxic documents as in others."""
    ratio = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("other") + 0.5) / (n_other + 1))
    # The share leaves out words that only one group of copies has.
    found = (stem_counts(labelled).where((F.col("toxic") >= max(3, 0.01 * n_toxic)) & (ratio >= 20))
             .orderBy(F.desc(ratio), "stem").limit(MAX_LEXICON).select("stem").collect())
    return frozenset(bytes(r.stem) for r in found)


def _lexicon_of(labelled: DataFrame) -> frozenset[bytes]:
    counts = labelled.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("*").alias("n")).first()
    return learn_lexicon(labelled, counts.toxic, counts.n - counts.toxic)


def features_of(text: bytes, lexicon: frozenset[bytes], heads: frozenset[bytes]) -> list[float]:
    """Dense features of one text; all are rates or logarithms, and 0 for an empty text."""
    words = text.translate(_WORDS).split()
    mixed = len(_MIXED.findall(text))
    hits = [i for i, w in enumerate(words) if w[:4] in heads and any(w[:n] in lexicon for n in STEM_BYTES)]
    hidden = 0
    if mixed:
        hidden = sum(w[:4] in heads and any(w[:n] in lexicon for n in STEM_BYTES)
                     for w in (m.translate(_PLAIN).translate(_WORDS).strip() for m in text.split() if _MIXED.search(m)))
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - 4):i + 5]) for i in hits)
    n, size = max(1, len(words)), max(1, len(text))
    return [len(hits) / n, math.log1p(len(hits)), near / n, sum(map(SECOND_PERSON.__contains__, words)) / n,
            _count(text, _UPPER) / max(1, _count(text, _LETTERS)), _count(text, b"!") / size,
            _count(text, _PUNCTUATION) / size, mixed / n, hidden / n, math.log1p(len(words))]


def with_features(docs: DataFrame, lexicon: frozenset[bytes]) -> DataFrame:
    """Each input row as a struct column ``row``, and its ``features``."""
    heads = frozenset(s[:4] for s in lexicon)
    rows = docs.select(F.struct("*").alias("row"), F.array().cast("array<double>").alias("features"))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = text_bytes(batch["row"].field("text"))
            values = pa.array([features_of(t, lexicon, heads) for t in texts], pa.list_(pa.float64()))
            return pa.RecordBatch.from_arrays([batch["row"], values], ["row", "features"])

        return apply

    return map_slices(rows, make, rows.schema)


@dataclass
class ToxicityModel:
    """Fitted lexicon, trees and calibration; without trees every score is ``rate``."""

    lexicon: frozenset[bytes]
    rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Each input row as a struct column ``row``, and its ``score`` from 0 to 1.

        Null and empty texts are scored like any other.
        """
        return self.score_features(with_features(docs, self.lexicon))

    def score_features(self, rows: DataFrame) -> DataFrame:
        if self.trees is None:
            return rows.select("row", F.lit(self.rate).alias("score"))
        rows = self.calibration.transform(_margins(self.trees, rows))
        return rows.select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def _margins(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    rows = trees.transform(rows.withColumn("features", array_to_vector("features")))
    return rows.withColumn("margin", vector_to_array("rawPrediction")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic 0 or 1) covers.

    About ``max_rows`` labelled documents are used, chosen by a hash of their id; this bound
    also lets the labels be broadcast, so that texts are not shuffled.  Labels other than 0
    and 1 are ignored.  If either class is missing, the model gives the share of toxic rows.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_rows / max(1, labels.count()))
    part = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1_000_000))
    chosen = labels.where(part < int(share * 1_000_000)).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(10)))
    sample = materialize(docs.select("doc_id", utf8()).join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    # Each half is described by a lexicon of the other half, so that no row has a say in its own features.
    halves = [sample.where(F.col("part") % 2 == i) for i in (0, 1)]
    described = [with_features(own, _lexicon_of(other)) for own, other in (halves, halves[::-1])]
    lexicon, rest = _lexicon_of(sample), described[0].unionByName(described[1])
    rest = materialize(rest.select("row.part", F.col("row.toxic").cast("double").alias("label"), "features"), "toxicity-features")
    classes = {(r.trees, r.label): r["count"] for r in
               rest.groupBy((F.col("part") < TREE_PART).alias("trees"), "label").count().collect()}
    if len(classes) < 4:
        total = sum(classes.values())
        return ToxicityModel(lexicon, sum(n for (_, y), n in classes.items() if y) / total if total else 0.0)
    training = rest.where(F.col("part") < TREE_PART).withColumn("features", array_to_vector("features")).coalesce(4)
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7, cacheNodeIds=False).fit(training)
    held = _margins(trees, rest.where(F.col("part") >= TREE_PART))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label").fit(held)
    return ToxicityModel(lexicon, 0.0, trees, calibration)


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with the same columns."""
    return model.score(docs).where(F.col("score") < threshold).select("row.*")


def held_out(buckets: int, remainder: int) -> Column:
    """Whether the CRC-32 of doc_id as text leaves the given remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % buckets == remainder, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out(5, 0)))
    return model.score(docs).select("row.doc_id", held_out(5, 0).alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))
