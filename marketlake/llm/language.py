"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

A page's text, the language its markup declares, the suffix of its address and what else its
host publishes each speak for some languages.  How far to trust declarations, suffixes and
hosts is learned from the pages themselves by grouped counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import LOWER_ASCII, map_slices, read_table, text_bytes
from marketlake.llm.main_text import main_text
from marketlake.session import materialize

_BITS = 14
_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?\s*([A-Za-z]{2,3})\b", re.I)
# Neighbouring trigrams overlap; so much of their summed evidence counts.
TEXT_WEIGHT = 1 / 3
# Weight of the next wider level, in pages, when a level has few pages of its own.
SMOOTHING = 5.0


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of hashed byte trigrams of the lower-cased text."""
    b = np.frombuffer(text.translate(LOWER_ASCII), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(1 << _BITS, np.int64)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(32 - _BITS), minlength=1 << _BITS)


@dataclass
class TextModel:
    """Log probabilities of the hashed trigrams: one row per language."""

    languages: list[str]
    table: np.ndarray

    def score(self, text: bytes) -> np.ndarray:
        return self.table @ trigram_counts(text) * TEXT_WEIGHT


def fit_text_model(docs: DataFrame) -> TextModel:
    """Learn trigram frequencies of each language from all documents with a known ``lang``.

    At most ``2 ** 14`` counts per language reach the driver.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), text_bytes(batch["text"]), strict=True):
                if lang not in sums:
                    sums[lang] = np.zeros(1 << _BITS, np.int64)
                sums[lang] += trigram_counts(text)
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(at), pa.string()), "at": at, "n": total[at]})

    rows = (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages), 1 << _BITS), 0.5)
    np.add.at(table, (np.searchsorted(languages, rows["lang"]), rows["at"].to_numpy(int)), rows["n"].to_numpy(float))
    return TextModel(languages, np.log(table / table.sum(1, keepdims=True)))


# A name and its ending, which may have two parts, such as "co.uk".
_DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """What a page says itself: page_id, url, host, domain, suffix, declared and text scores."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.regexp_extract(host, _DOMAIN, 1).alias("domain"),
                        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"), F.coalesce("html", F.lit("")).alias("declared"),
                        F.array().cast("array<double>").alias("text"))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            html = batch["declared"].to_pylist()
            scores = [model.score(main_text(h).encode(errors="ignore")).tolist() for h in html]
            declared = [m[1].lower() if (m := _DECLARED.search(h)) else "" for h in html]
            return pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(declared), pa.array(scores, pa.list_(pa.float64()))],
                                              batch.schema.names)

        return apply

    return map_slices(rows, make, rows.schema)


def identify_language(pages: DataFrame, model: TextModel) -> DataFrame:
    """The most probable language of each page and its probability: page_id, url, lang, probability.

    Prior: the languages of the host's other pages, smoothed by those of its domain, and
    these by those of all pages.  Likelihoods: the text's trigrams, the declared language and
    the address suffix.  Missing evidence says nothing, so an empty page without a usable
    address gets the most frequent language.  Each input row gives one row; without any known
    language ``lang`` is null.  Other columns are left out.
    """
    n = len(model.languages)
    if not n:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("probability"))
    rows = materialize(page_evidence(pages, model), "page-evidence")
    top = F.array_position("text", F.array_max("text")) - 1
    rows = rows.withColumn("own", F.when(F.array_max("text") > F.array_min("text"), top).otherwise(-1) if n > 1 else F.lit(0))

    def counts(by: list[str], name: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.array(*(F.count_if(F.col("own") == i) for i in range(n))).alias(name))

    def each(value) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), value)

    def total(array: Column) -> Column:
        return F.aggregate(array, F.lit(0.0), lambda s, x: s + x)

    overall = counts([], "all").first()["all"]
    share = F.array(*(F.lit((x + 1) / (sum(overall) + n)) for x in overall))
    all_pages = F.array(*(F.lit(float(x)) for x in overall))
    for name in ("domain", "host", "suffix", "declared"):
        rows = rows.join(counts([name], f"{name}_pages"), name)

    def others(name: str, i: Column) -> Column:
        """Pages of the group in language i, without the page itself."""
        return F.get(f"{name}_pages", i) - F.when(F.col("own") == i, 1).otherwise(0)

    def level(name: str, wider: Column) -> Column:
        size = total(each(lambda i: others(name, i).cast("double")))
        return each(lambda i: (others(name, i) + SMOOTHING * F.get(wider, i)) / (size + SMOOTHING))

    def likelihood(name: str, i: Column) -> Column:
        """How probable the value is on pages in language i, up to a factor that all languages share."""
        size = total(each(lambda j: others(name, j).cast("double")))
        rate = (others(name, i) + SMOOTHING * (size + 1) / (sum(overall) + 1)) / (F.get(all_pages, i) + SMOOTHING)
        return F.when(F.col(name) == "", 0.0).otherwise(F.log(rate))

    rows = rows.withColumn("domain_prior", level("domain", share)).withColumn("prior", level("host", F.col("domain_prior")))
    rows = rows.withColumn("score", each(lambda i: F.get("text", i) + F.log(F.get("prior", i)) + likelihood("suffix", i) + likelihood("declared", i)))
    best = F.array_max("score")
    names = F.array(*map(F.lit, model.languages))
    return rows.select("page_id", "url", F.get(names, (F.array_position("score", best) - 1).cast("int")).alias("lang"),
                       (1 / total(F.transform("score", lambda s: F.exp(s - best)))).alias("probability"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every page; the text model is learned from the documents."""
    return identify_language(read_table(spark, base_dir, "pages"), fit_text_model(read_table(spark, base_dir, "documents")))
