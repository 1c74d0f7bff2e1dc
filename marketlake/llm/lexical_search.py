"""Rank all documents for many queries at once, by the words they share.

The index holds blocks of documents.  Each has the list of documents and counts of every term, and,
for each pair of frequent terms, the greatest sum of scores that one document with both of them
gets.  A query takes a block's terms from the one that can score most to the one that can score
least, and stops looking for new documents once the terms left can't reach the scores found so far.
Frequent terms are the ones left: they score little, and a document rarely has the best of each,
so bounds for their pairs end the search earlier than a bound for each term alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import LOWER_ASCII, bounds_of, read_table, spans_by_size
from marketlake.session import fresh_work_dir, scratch_dir

# Bytes of text in a block of the index.
BLOCK_BYTES = 2_000_000
# So many of the most frequent terms have bounds for their pairs.
FREQUENT_TERMS = 64
# Queries are searched together up to about so many of their terms.
QUERY_TERMS = 200_000
RESULTS = 20
# Stands for a missing doc_id, before all others.
NO_ID = -1 << 63

# ASCII letters in lower case and digits stay, and all bytes over 127; the others part terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER_ASCII)


def term_lists(texts: pa.Array) -> pa.ListArray:
    """The terms of each text, repeats included, among empty strings; null has none."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    own = data[ends[0]:ends[-1]].to_pybytes().translate(_TERM_BYTES) if data else b""
    return pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(own)]))


def encoded(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms, then the number of each term and of the text it stands in."""
    terms, text_of = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(terms), 0)
    terms = terms.filter(real).dictionary_encode()
    return terms.dictionary, terms.indices.to_numpy().astype(np.int64), text_of.filter(real).to_numpy().astype(np.int64)


def term_counts(docs: DataFrame) -> DataFrame:
    """In how many documents each term occurs, and how often.

    The row without a term counts the documents that have any.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (b["text"].slice(start, end - start) for b in batches for start, end in spans_by_size(b["text"], 4 * BLOCK_BYTES)):
            terms, codes, text_of = encoded(term_lists(texts))
            documents = np.bincount(np.unique(codes * len(texts) + text_of) // len(texts), minlength=len(terms))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([terms, pa.nulls(1, terms.type)]), pa.array(np.append(documents, len(np.unique(text_of)))),
                 pa.array(np.append(np.bincount(codes, minlength=len(terms)), 0))], ["term", "documents", "occurrences"])

    return docs.select("text").mapInArrow(count, "term string, documents long, occurrences long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, and the terms of all documents, repeats included."""

    documents: int
    terms: int

    def weight(self, documents: int) -> int:
        """What a term that so many documents have counts."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * documents + 1)))

    def impacts(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The score of a term for each document, before its weight: more for more occurrences, less in longer texts."""
        return 1_000_000_000 * counts // (1000 * counts + 12 * (75 + 25 * sizes * self.documents // self.terms))


@dataclass(frozen=True)
class Index:
    """Blocks of documents with their lists, the counts of all terms, and the frequent terms with their weights."""

    blocks: DataFrame
    counts: DataFrame
    corpus: Corpus
    frequent: dict[str, int]


def joint_maxima(scores: np.ndarray) -> np.ndarray:
    """For each two columns, the greatest sum in a row that has both of them, or 0."""
    joint = np.zeros((scores.shape[1],) * 2, np.int64)
    for at, column in enumerate(scores.T):
        rows = scores[column > 0]
        if len(rows):
            joint[at] = np.where(rows > 0, rows + rows[:, at:at + 1], 0).max(axis=0)
    return joint


def _whole(values: pa.Array) -> pa.ListArray:
    """The values as one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def build_index(docs: DataFrame, path: str) -> Index:
    """Index every row of ``docs`` (doc_id, text) below ``path``; :func:`open_index` opens it again."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    term_counts(docs).write.parquet(f"{path}/terms")
    _, corpus, frequent = _statistics(docs.sparkSession, path)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in spans_by_size(batch["text"], BLOCK_BYTES):
                n = end - start
                terms, codes, text_of = encoded(term_lists(batch["text"].slice(start, n)))
                found, counts = np.unique(codes * n + text_of, return_counts=True)
                code, text = found // n, found % n
                first, sizes = np.searchsorted(code, np.arange(len(terms) + 1)), np.bincount(text_of, minlength=n)
                scores = np.zeros((n, len(frequent)), np.int64)
                for column, (place, weight) in enumerate(zip(pc.index_in(pa.array([*frequent], terms.type), terms).to_pylist(), frequent.values(), strict=True)):
                    if place is not None:
                        those = slice(first[place], first[place + 1])
                        scores[text[those], column] = weight * corpus.impacts(counts[those], sizes[text[those]])
                numbers = [pa.array([x.astype(np.int32).tobytes()]) for x in (sizes, first, text, counts)]
                yield pa.RecordBatch.from_arrays([_whole(batch["doc_id"].slice(start, n)), _whole(terms), *numbers, pa.array([joint_maxima(scores).tobytes()])],
                                                 ["ids", "terms", "sizes", "first", "texts", "counts", "joint"])

    docs.mapInArrow(build, "ids array<long>, terms array<string>, sizes binary, first binary, texts binary, counts binary, joint binary").write.parquet(
        f"{path}/blocks")
    return open_index(docs.sparkSession, path)


def _statistics(spark: SparkSession, path: str) -> tuple[DataFrame, Corpus, dict[str, int]]:
    counts = spark.read.parquet(f"{path}/terms")
    total = counts.agg(F.sum(F.when(F.col("term").isNull(), F.col("documents"))).alias("documents"), F.sum("occurrences").alias("terms")).first()
    corpus = Corpus(total.documents or 0, total.terms or 0)
    top = counts.where("term is not null").orderBy(F.desc("documents"), "term").limit(FREQUENT_TERMS).collect()
    return counts, corpus, {r.term: corpus.weight(r.documents) for r in top}


def open_index(spark: SparkSession, path: str) -> Index:
    """The index that was built below ``path``."""
    return Index(spark.read.parquet(f"{path}/blocks"), *_statistics(spark, path))


@dataclass(frozen=True)
class Query:
    """Places of a query's terms among all terms searched for, and what each counts, repeats included."""

    number: int
    terms: np.ndarray
    repeats: np.ndarray
    weights: np.ndarray


def prefix_bounds(upper: np.ndarray, repeats: np.ndarray, columns: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """What the first terms can score together at most, for none, one, two and so on.

    Each term may be paired with an earlier one, where a document with both scores less than the
    best of each together.  ``columns`` are the terms' places in ``joint``, or -1.
    """
    bounds, free = np.zeros(len(upper) + 1, np.int64), np.empty(0, np.int64)
    for i, own in enumerate(upper):
        saved = 0
        if columns[i] >= 0:
            if len(free):
                both = np.minimum(own + upper[free], np.maximum(repeats[i], repeats[free]) * joint[columns[i], columns[free]])
                savings = own + upper[free] - np.maximum(both, np.maximum(own, upper[free]))
                best = int(savings.argmax())
                saved = savings[best]
            free = np.delete(free, best) if saved else np.append(free, i)
        bounds[i + 1] = bounds[i] + own - saved
    return bounds


class Block:
    """One block of the index, with the scores of its lists."""

    def __init__(self, row: dict[str, pa.Scalar], corpus: Corpus, searched: pa.Array):
        self.ids = pc.fill_null(row["ids"].values, NO_ID).to_numpy()
        sizes, self.first, self.texts, counts = (np.frombuffer(row[c].as_buffer(), np.int32) for c in ("sizes", "first", "texts", "counts"))
        self.joint = np.frombuffer(row["joint"].as_buffer(), np.int64)
        self.joint = self.joint.reshape((math.isqrt(len(self.joint)),) * 2)
        self.impacts = corpus.impacts(counts.astype(np.int64), sizes.astype(np.int64)[self.texts])
        self.highest = np.maximum.reduceat(self.impacts, self.first[:-1]) if len(counts) else self.impacts
        self.codes = pc.fill_null(pc.index_in(searched, row["terms"].values), -1).to_numpy(zero_copy_only=False)

    def search(self, query: Query, columns: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that may be among the ``k`` best: all with ``least`` or more that are."""
        codes = self.codes[query.terms]
        there = np.flatnonzero(codes >= 0)
        upper = query.repeats[there] * query.weights[there] * self.highest[codes[there]]
        if upper.sum() < least:
            return upper[:0], upper[:0]
        by_bound = np.argsort(upper, kind="stable")
        there, upper = there[by_bound], upper[by_bound]
        codes, factors = codes[there], query.repeats[there] * query.weights[there]
        if least > 1:
            bounds = prefix_bounds(upper, query.repeats[there], columns[query.terms[there]], self.joint)
        else:
            bounds = np.append(0, np.cumsum(upper))
        # Documents that have none of the later terms can't score enough.
        enough = int(np.searchsorted(bounds, least)) - 1
        scores = np.zeros(len(self.ids), np.int64)
        for i in range(len(codes) - 1, enough - 1, -1):
            those = slice(self.first[codes[i]], self.first[codes[i] + 1])
            scores[self.texts[those]] += factors[i] * self.impacts[those]
        found = np.flatnonzero(scores)
        for i in range(enough - 1, -1, -1):
            if len(found) > k:
                least = max(least, int(np.partition(scores[found], -k)[-k]))
            found = found[scores[found] + bounds[i + 1] >= least]
            start, end = self.first[codes[i]], self.first[codes[i] + 1]
            at = np.minimum(start + np.searchsorted(self.texts[start:end], found), end - 1)
            has = self.texts[at] == found
            scores[found[has]] += factors[i] * self.impacts[at[has]]
        found = found[scores[found] >= least]
        return scores[found], self.ids[found]


def _search_together(index: Index, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each part of the index for a bounded number of queries (number, terms)."""
    asked = queries.select("number", F.explode("terms").alias("term")).groupBy("number", "term").count()
    rows = asked.join(index.counts.select("term", "documents"), "term").orderBy("number", "term").toArrow()
    terms, places = np.unique(rows["term"].to_numpy(), return_inverse=True)
    numbers, repeats = rows["number"].to_numpy(), rows["count"].to_numpy()
    weights = np.array([index.corpus.weight(n) for n in rows["documents"].to_pylist()], np.int64)
    edges = bounds_of(numbers)
    parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    asked = [Query(int(numbers[p.start]), places[p], repeats[p], weights[p]) for p in parts]
    searched, corpus = pa.array(terms, pa.string()), index.corpus
    columns = pc.fill_null(pc.index_in(searched, pa.array([*index.frequent], pa.string())), -1).to_numpy(zero_copy_only=False)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q.number: (np.empty(0, np.int64),) * 2 for q in asked}
        for batch in batches:
            for at in range(len(batch)):
                block = Block({c: batch[c][at] for c in batch.schema.names}, corpus, searched)
                for query in asked:
                    scores, ids = best[query.number]
                    new, new_ids = block.search(query, columns, int(scores[-1]) if len(scores) == k else 1, k)
                    if len(new):
                        scores, ids = np.append(scores, new), np.append(ids, new_ids)
                        order = np.lexsort((ids, -scores))[:k]
                        best[query.number] = scores[order], ids[order]
        for number, (scores, ids) in best.items():
            if len(scores):
                yield pa.RecordBatch.from_pydict({"number": [number] * len(scores), "score": scores, "doc_id": pa.array(ids, mask=ids == NO_ID)})

    return index.blocks.mapInArrow(search, "number long, score long, doc_id long")


def search(index: Index, queries: DataFrame, path: str, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents of each query (item_id, text), with rank and score, written to ``path``.

    Each row of the index counts as a document of its own.  Equal scores go by doc_id, a missing one
    first.  Queries that are equal in id and text count once; queries that share an id only are
    ranked apart.  Documents without any of the terms are left out, and so are queries without terms.
    """
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [[t for t in found if t] for found in term_lists(batch["text"]).to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "terms", pa.array(terms, pa.list_(pa.string())))

    asked = queries.select("item_id", "text").distinct().withColumn("number", F.xxhash64("item_id", "text"))
    kind = dict(queries.dtypes)["item_id"]
    asked.mapInArrow(split, f"item_id {kind}, terms array<string>, number long").write.parquet(f"{path}/queries")
    asked = queries.sparkSession.read.parquet(f"{path}/queries")
    size = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0)).alias("n")).first().n
    parts = 1 + size // QUERY_TERMS
    for part in range(parts):
        found = _search_together(index, asked.where(F.pmod("number", F.lit(parts)) == part), k)
        order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).write.mode("append").parquet(f"{path}/ranks")
    return queries.sparkSession.read.parquet(f"{path}/ranks").join(asked, "number").select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    with scratch_dir(spark, "lexical-index") as path:
        index = build_index(read_table(spark, base_dir, "documents"), path)
        return search(index, read_table(spark, base_dir, "benchmark"), fresh_work_dir(spark, "lexical-ranks"))
