"""Blocks of documents that put questions to shards of a large table and get answers back.

Columns of numbers go through the shuffles as bytes, many at a time; texts stay in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import text_bytes, utf8
from marketlake.session import fresh_work_dir

BLOCK_DOCS = 60_000


def split(shard: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The columns' bytes for each shard that has rows."""
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    starts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(shard)]
    columns = [c[order] for c in columns]
    for a, b in zip(starts, starts[1:], strict=False):
        if b > a:
            yield int(shard[a]), [c[a:b].tobytes() for c in columns]


def joined(blobs: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def shard_count(spark: SparkSession, factor: int = 4) -> int:
    return factor * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed(rows: Iterable[tuple[int, list[bytes]]], names: list[str]) -> pa.RecordBatch:
    rows = list(rows)
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                       *(pa.array([r[1][i] for r in rows], pa.binary()) for i in range(len(names)))], ["shard", *names])


def by_first(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Values of the other columns, as lists, for each value of the first; rows come sorted by it."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if rows and row[0] != key:
                yield (key, *map(list, zip(*rows, strict=True)))
                rows = []
            key = row[0]
            rows.append(row[1:])
    if rows:
        yield (key, *map(list, zip(*rows, strict=True)))


def store_blocks(docs: DataFrame, block_bytes: int, marked: Column | None = None) -> DataFrame:
    """The documents in blocks, written once and bucketed by block: later joins don't move texts.

    Columns: block, and the lists ids, marks (whether ``marked`` holds for a document) and texts.
    """
    spark = docs.sparkSession

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, ids, marks, texts, size = TaskContext.get().partitionId(), 0, [], [], [], 0
        for batch in batches:
            for doc_id, mark, text in zip(batch["doc_id"].to_pylist(), batch["mark"].to_pylist(), text_bytes(batch["text"]), strict=True):
                ids.append(doc_id)
                marks.append(mark)
                texts.append(text)
                size += len(text)
                if size >= block_bytes or len(ids) == BLOCK_DOCS:
                    yield _block(part << 32 | number, ids, marks, texts)
                    number, ids, marks, texts, size = number + 1, [], [], [], 0
        if ids:
            yield _block(part << 32 | number, ids, marks, texts)

    name = f"text_blocks_{uuid.uuid4().hex}"
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(*(() if marked is None else (marked,)), F.lit(False)).alias("mark"), utf8())
     .mapInArrow(pack, "block long, ids array<long>, marks array<boolean>, texts array<binary>")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").option("path", fresh_work_dir(spark, "text-blocks"))
     .saveAsTable(name))
    return spark.table(name)


def _block(number: int, ids: list, marks: list[bool], texts: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([marks], pa.list_(pa.bool_())),
                                       pa.array([texts], pa.list_(pa.binary()))], ["block", "ids", "marks", "texts"])


def questions_of(block: int, parts: Iterable[tuple[int, list[bytes]]], names: list[str]) -> pa.RecordBatch:
    batch = packed(parts, names)
    return batch.add_column(1, "block", pa.array([block] * batch.num_rows, pa.int64()))


def by_shard(rows: DataFrame) -> DataFrame:
    return rows.repartition("shard").sortWithinPartitions("shard")


def block_answers(rows: DataFrame, name: str) -> DataFrame:
    """The shards' answers for each block, in the order of the shards."""
    return rows.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "answer"))).alias(name))
