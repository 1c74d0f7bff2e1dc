"""Quality scores from a linear model over n-grams scaled by naive Bayes.

A text is the set of its tokens and pairs of neighbouring tokens, each hashed to one of
``FEATURES`` cells.  A cell counts with the logarithm of how much more frequent it is in good
texts than in bad ones; a support vector machine on these scaled indicators, fitted by dual
coordinate descent, gives the margin, and a logistic curve turns the margin into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import map_slices, read_table, replace_column, text_bytes, utf8
from marketlake.llm.toxicity import held_out

# Labelled rows used for fitting, about; more are sampled by a hash of doc_id.
MAX_TRAINING_ROWS = 20_000
FEATURES = 1 << 18
# Training rows, in tenths, that fit the machine; the others fit the curve.
MACHINE_PART = 8
PASSES, COST = 12, 1.0

# A run of letters and digits, or of other signs; bytes over 127 count as letters.
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def ngrams_of(text: bytes) -> np.ndarray:
    """The cells of a text's tokens and token pairs, each once; none for a text without tokens."""
    tokens = np.fromiter(map(zlib.crc32, _TOKEN.findall(text)), np.uint64)
    repeats = [np.flatnonzero(tokens[back:] == tokens[:-back]) + back for back in (2, 1)]
    for back, those in zip((2, 1), repeats, strict=True):
        tokens[those] = back  # a token that stands one or two places before counts as that distance
    pairs = (tokens[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (tokens[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
    both = np.concatenate([tokens * np.uint64(0xD6E8FEB86659FD93), pairs])
    return np.unique((both >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int32))


def log_count_ratios(cells: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per cell: log of its share among the n-grams of good texts over that among bad texts."""
    counts = np.ones((2, FEATURES))
    for found, side in zip(cells, good.astype(int), strict=True):
        counts[side, found] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def unit_vector(cells: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[cells]
    return values / max(1e-12, float(np.sqrt(values @ values)))


def fit_machine(cells: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent; the last one is the constant.

    Each pass visits the rows in another order and moves one row's dual variable to its best
    value between 0 and the cost.  Both classes carry the same total cost.
    """
    weights = np.zeros(FEATURES + 1)
    rows = [np.append(c, FEATURES) for c in cells]
    values = [np.append(unit_vector(c, ratios), 1.0) for c in cells]
    sides = np.where(good, 1.0, -1.0)
    costs = COST * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    duals, order = np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            x, y = values[i], sides[i]
            slack = y * (weights[rows[i]] @ x) - 1
            moved = min(max(duals[i] - slack / (x @ x), 0.0), costs[i])
            if moved != duals[i]:
                weights[rows[i]] += (moved - duals[i]) * y * x
                duals[i] = moved
    return weights


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, by Newton's method."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    # Targets short of 0 and 1 keep the slope finite when the classes are apart.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * curve)
        curve += np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return float(curve[0]), float(curve[1])


@dataclass
class QualityModel:
    """Fitted ratios, weights and curve; without weights every score is ``rate``."""

    rate: float
    ratios: np.ndarray | None = None
    weights: np.ndarray | None = None
    slope: float = 0.0
    offset: float = 0.0

    def margin(self, cells: np.ndarray) -> float:
        return float(self.weights[cells] @ unit_vector(cells, self.ratios)) + float(self.weights[-1])

    def score(self, docs: DataFrame) -> DataFrame:
        """Each input row as a struct column ``row``, and its ``score`` from 0 (bad) to 1 (good).

        Null and empty texts have no n-grams; they get the score of the model's constant alone.
        """
        rows = docs.select(F.struct("*").alias("row"), F.lit(self.rate).alias("score"))
        if self.weights is None:
            return rows

        def make():
            def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
                margins = np.array([self.margin(ngrams_of(t)) for t in text_bytes(batch["row"].field("text"))])
                scores = 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))
                return pa.RecordBatch.from_arrays([batch["row"], pa.array(scores)], ["row", "score"])

            return apply

        return map_slices(rows, make, rows.schema)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from the documents that ``labels`` (doc_id, quality 0 or 1) covers.

    About ``max_rows`` labelled documents are used, chosen by a hash of their id; this bound lets
    the labels be broadcast, so that texts are not shuffled, and one task fit the model.  Labels
    other than 0 and 1 are ignored.  If a class is missing, every score is the share of good rows.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("good"))
    total = labels.agg(F.count("*").alias("n"), F.sum("good").alias("good")).first()
    rate = total.good / total.n if total.n else 0.0
    chosen = labels.where(F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1_000_000)) < int(min(1.0, max_rows / max(1, total.n)) * 1_000_000))
    sample = docs.select("doc_id", utf8()).join(F.broadcast(chosen), "doc_id").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(10)).cast("int"))

    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        return replace_column(batch, "text", [ngrams_of(t).tobytes() for t in text_bytes(batch["text"])])

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, None)
        cells, good, fits = [np.frombuffer(c, np.int32) for c in rows["text"].to_pylist()], rows["good"].to_numpy() == 1, rows["part"].to_numpy() < MACHINE_PART
        if any(len(set(good[part])) < 2 for part in (fits, ~fits)):
            return
        own, others = ([c for c, m in zip(cells, fits, strict=True) if m == side] for side in (True, False))
        ratios = log_count_ratios(own, good[fits])
        model = QualityModel(rate, ratios, fit_machine(own, good[fits], ratios))
        slope, offset = fit_curve(np.array([model.margin(c) for c in others]), good[~fits])
        yield pa.RecordBatch.from_pydict({"ratios": [ratios.tobytes()], "weights": [model.weights.tobytes()], "slope": [slope], "offset": [offset]})

    # The order of the rows makes reruns agree.
    rows = map_slices(sample, lambda: described, sample.schema).repartition(1).sortWithinPartitions("doc_id", "text")
    for found in rows.mapInArrow(fit, "ratios binary, weights binary, slope double, offset double").collect():
        return QualityModel(rate, np.frombuffer(bytes(found.ratios)), np.frombuffer(bytes(found.weights)), found.slope, found.offset)
    return QualityModel(rate)


def remove_bad(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score the threshold or more, with the same columns."""
    return model.score(docs).where(F.col("score") >= threshold).select("row.*")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, base_dir, "labels").where(~held_out(5, 0)))
    return model.score(docs).select("row.doc_id", held_out(5, 0).alias("held_out"), "score",
                                    (F.col("score") >= 0.3).cast("int").alias("predicted"))
