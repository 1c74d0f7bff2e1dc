"""Stored articles and filings cut into passages with embeddings, for retrieval."""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators import keyed
from marketlake.plans.filings import ingest_filings
from marketlake.plans.news import ingest_news
from marketlake.plans.research import stored_texts
from marketlake.session import fresh_work_dir, materialize

log = logging.getLogger(__name__)

# Gives each text of a list its vector.
Embedder = Callable[[list[str]], list[list[float]]]
PASSAGES = "source string, id string, passage int, symbols array<string>, text string, embedding array<float>"
VECTORS = "digest string, embedding array<float>"
# Texts given to the embedding function at a time.
TEXTS_AT_ONCE = 64


def hashed_words(texts: list[str], size: int = 64) -> list[list[float]]:
    """A plain embedding: counts of words, each in one of ``size`` places, as a vector of length 1."""
    found = []
    for text in texts:
        vector = [0.0] * size
        for word in text.lower().split():
            vector[int.from_bytes(hashlib.blake2b(word.encode(), digest_size=4).digest()) % size] += 1
        length = math.sqrt(sum(v * v for v in vector)) or 1.0
        found.append([v / length for v in vector])
    return found


def passages(texts: DataFrame, size: int = 200, overlap: int = 40) -> DataFrame:
    """Overlapping passages of ``size`` words (source, id, passage, symbols, text).

    The passage that reaches a text's last word is its last; a text without words has none.
    """
    if not 0 <= overlap < size:
        raise ValueError("overlap must be below size")
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"(?U)\s+"), lambda w: w != "")
    step = size - overlap
    last = F.greatest(F.lit(0), F.ceil((F.size("words") - size) / step)).cast("int")
    cut = texts.select("source", "id", "symbols", words.alias("words")).where(F.size("words") > 0).select(
        "source", "id", "symbols", "words", F.explode(F.sequence(F.lit(0), last)).alias("passage"))
    return cut.select("source", "id", "passage", "symbols", F.array_join(F.slice("words", F.col("passage") * step + 1, F.lit(size)), " ").alias("text"))


def embedded(texts: DataFrame, embed: Embedder) -> DataFrame:
    """``texts`` (digest, text) with the embedding in place of the text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(embed(batch["text"].to_pylist()), pa.list_(pa.float32()))], ["digest", "embedding"])

    return texts.select("digest", "text").mapInArrow(run, VECTORS)


def first_copies(texts: DataFrame) -> DataFrame:
    """One row of each text, by ``digest``: the one with the least ``row``.

    Only the digests are gathered.  Those of repeated texts are written first, so that Spark knows how
    few they are and can leave the texts where they lie.
    """
    repeated = materialize(texts.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("copies")).where(
        "copies > 1").select("digest", "first"), "repeated-texts")
    return texts.join(repeated, "digest", "left").where(F.col("first").isNull() | (F.col("row") == F.col("first"))).drop("first")


def context_index(spark: SparkSession, base: str, embed: Embedder = hashed_words, size: int = 200, overlap: int = 40,
                  news: DataFrame | None = None, filings: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """Bring the index below ``work`` in step with the stored texts; returns its passages.

    Only passages that are not in the index are added.  Equal texts are embedded once, and never
    again in a later run.  The embeddings are in ``<work>/passages``; see :func:`read_index`.
    """
    work = work or fresh_work_dir(spark, "context-index")
    news = news if news is not None else ingest_news(spark, base)
    filings = filings if filings is not None else ingest_filings(spark, base)
    key, (index, vectors) = ["source", "id", "passage"], (f"{work}/{name}" for name in ("passages", "vectors"))
    schema, vector_schema = T.StructType.fromDDL(PASSAGES), T.StructType.fromDDL(VECTORS)
    found = materialize(passages(stored_texts(news, filings), size, overlap).withColumns(
        {"digest": F.sha2("text", 256), "row": F.monotonically_increasing_id()}), "passages")
    new = found.join(keyed.rows_with(found.select(key), index, schema).select(key), key, "left_anti")
    digests = new.select("digest")
    unknown = first_copies(new).join(keyed.rows_near(digests, vectors, vector_schema).select("digest"), "digest", "left_anti")
    batch = max([*keyed.commits(spark, index), *keyed.commits(spark, vectors)], default=-1) + 1
    count = keyed.apply(embedded(unknown, embed), vectors, ["digest"], vector_schema, batch, replaces=False)
    known = keyed.rows_near(digests, vectors, vector_schema)
    added = keyed.apply(new.drop("row").join(known, "digest"), index, key, schema, batch, replaces=False)
    log.info("index: %d passages added, %d texts embedded", added, count)
    return read_index(spark, work).drop("embedding")


def read_index(spark: SparkSession, work: str) -> DataFrame:
    """All passages with their embeddings."""
    return keyed.read(spark, f"{work}/passages", T.StructType.fromDDL(PASSAGES))
