"""Keyed tables on Parquet that a batch changes without rewriting them.

Layout of a table folder::

    <table>/data/<id>/_bucket=<n>/part-*.parquet   rows written by one batch
    <table>/keys/<id>/part-*.parquet               key range and Bloom filter of each bucket of these rows
    <table>/commits/<batch>.json                   which rows make up the table after the batch

A row's bucket is a hash of its key.  A batch writes its own rows only, and joins a bucket's
earlier rows to them once they are no longer much more than the new ones, so a bucket has few
parts and untouched buckets are never written again.  A commit appears by one rename: readers see
the table before a batch or after it, never a mix.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import file_system

BUCKET = "_bucket"
# A part is joined to newer rows of its bucket unless it has more than so many times their number.
JOIN_UP_TO = 2
# Commits whose rows stay readable: the newest one and those before it that a reader may still use.
KEPT_COMMITS = 2
# Key filters are asked when the table has so many times the rows of the batch; else its keys are read.
ASK_FILTERS_FROM = 4
# Bits for each key, and how many of them a key sets: one unknown key in a hundred seems known.
FILTER_BITS, FILTER_HASHES = 10, 7

# Folders and commits that this process wrote; only these are ever removed.
_written: set[str] = set()


def commits(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches whose commits are kept, oldest first."""
    fs, folder = file_system(spark, f"{table}/commits")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))


def _commit(spark: SparkSession, table: str, batch: int) -> dict:
    fs, path = file_system(spark, f"{table}/commits/{batch}.json")
    stream = fs.open(path)
    try:
        found = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    found["buckets"] = {int(b): parts for b, parts in found["buckets"].items()}
    return found


def _publish(spark: SparkSession, table: str, batch: int, content: dict) -> None:
    fs, new = file_system(spark, f"{table}/commits/.{uuid.uuid4().hex}")
    _, path = file_system(spark, f"{table}/commits/{batch}.json")
    stream = fs.create(new, False)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    if fs.exists(path) or not fs.rename(new, path):
        raise RuntimeError(f"another run has committed batch {batch} of {table}")
    _written.add(f"{table}/commits/{batch}.json")


def _by_part(buckets: dict[int, list]) -> dict[str, list[int]]:
    """The buckets that each part still holds rows of, oldest part first."""
    found = defaultdict(list)
    for bucket, parts in buckets.items():
        for part, _, order in parts:
            found[order, part].append(bucket)
    return {part: found[order, part] for order, part in sorted(found)}


def _scan(spark: SparkSession, table: str, part: str, buckets: list[int], schema: T.StructType) -> DataFrame:
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(f"{table}/data/{part}")
    return rows.where(F.col(BUCKET).isin(buckets))


def _rows(spark: SparkSession, table: str, content: dict, buckets: dict[int, list], schema: T.StructType) -> DataFrame:
    """Rows of the given parts, with their bucket; of a replace table each key's newest row."""
    keys, found, newer = content["keys"], [], {}
    for part, own in reversed(_by_part(buckets).items()):
        rows = _scan(spark, table, part, own, schema)
        hidden = [_scan(spark, table, p, both, schema) for p, theirs in newer.items() if (both := sorted({*own} & {*theirs}))]
        if hidden and content["replaces"]:
            known = reduce(DataFrame.union, [r.select(BUCKET, *keys) for r in hidden]).toDF(*(f"_known{i}" for i in range(len(keys) + 1)))
            same = [F.col(k).eqNullSafe(F.col(f"_known{i}")) for i, k in enumerate([BUCKET, *keys])]
            rows = rows.join(known, reduce(Column.__and__, same), "left_anti")
        found.append(rows)
        newer[part] = own
    return reduce(DataFrame.unionByName, found)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows, in a form that lets Spark leave out joins with them."""
    return spark.range(1).where(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))


def read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table after its newest commit; empty before the first one."""
    before = commits(spark, table)
    content = _commit(spark, table, before[-1]) if before else {"buckets": {}}
    if not any(content["buckets"].values()):
        return _empty(spark, schema)
    return _rows(spark, table, content, content["buckets"], schema).select(*schema.fieldNames())


def _write(rows: DataFrame, table: str, content: dict, order: int) -> dict[int, list]:
    """Write rows that know their bucket; returns the new part of each bucket with its number of rows.

    With as many buckets as shuffle partitions, rows dealt out by their key are dealt out by bucket:
    those that come from an aggregate or a join by key are not moved again.
    """
    part = uuid.uuid4().hex
    _written.add(f"{table}/data/{part}")
    by_key = content["n_buckets"] == int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(*(content["keys"] if by_key else [BUCKET])).write.partitionBy(BUCKET).parquet(f"{table}/data/{part}")
    written = rows.sparkSession.read.schema(rows.schema).parquet(f"{table}/data/{part}")
    counts = written.groupBy(BUCKET).count().collect()  # a row for each bucket at most
    return {r[BUCKET]: [part, r["count"], order] for r in counts}


def _bits_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bits that each key sets in a filter of ``size`` bits."""
    hashes = hashes.astype(np.uint64)
    steps = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes[:, None] + np.arange(FILTER_HASHES, dtype=np.uint64) * steps[:, None]) % np.uint64(size)


def _key_columns(keys: Sequence[str]) -> list[Column]:
    return [F.xxhash64(*keys).alias("hash"), F.coalesce(F.col(keys[0]).cast("string"), F.lit("")).alias("key")]


def _filters(spark: SparkSession, table: str, part: str, buckets: list[int], keys: list[str], schema: T.StructType) -> DataFrame:
    """Key range and Bloom filter of each of a part's buckets, built when first asked for."""
    path = f"{table}/keys/{part}"
    fs, folder = file_system(spark, f"{path}/_SUCCESS")
    if not fs.exists(folder):
        def build(rows: pa.Table) -> pa.Table:
            bits = np.zeros(FILTER_BITS * len(rows) + 64, np.uint8)
            bits[_bits_of(rows["hash"].to_numpy(), len(bits))] = 1
            ends = pc.min_max(rows["key"])
            return pa.table({BUCKET: rows[BUCKET][:1], "low": [ends["min"].as_py()], "high": [ends["max"].as_py()],
                             "size": [len(bits)], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

        own = _scan(spark, table, part, buckets, schema).select(BUCKET, *_key_columns(keys))
        _written.add(path)
        own.groupBy(BUCKET).applyInArrow(build, f"{BUCKET} int, low string, high string, size long, bits binary").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).where(F.col(BUCKET).isin(buckets)).withColumn("part", F.lit(part))


def _may_be_stored(asked: DataFrame, filters: DataFrame) -> dict[str, list[int]]:
    """The parts, and their buckets, that can hold one of the keys."""
    def ask(keys: pa.Table, parts: pa.Table) -> pa.Table:
        found = []
        for part in parts.to_pylist():
            inside = keys.filter((pc.field("key") >= part["low"]) & (pc.field("key") <= part["high"]))
            bits = np.unpackbits(np.frombuffer(part["bits"], np.uint8))
            if bits[_bits_of(inside["hash"].to_numpy(), part["size"])].all(axis=1).any():
                found.append((part["part"], part[BUCKET]))
        return pa.table({"part": pa.array([p for p, _ in found], pa.string()), BUCKET: pa.array([b for _, b in found], pa.int32())})

    found = defaultdict(list)
    for row in asked.groupBy(BUCKET).cogroup(filters.groupBy(BUCKET)).applyInArrow(ask, f"part string, {BUCKET} int").collect():
        found[row.part].append(row[BUCKET])
    return found


def _parts_with(keys: DataFrame, table: str, content: dict, schema: T.StructType) -> dict[int, list]:
    """The parts of each bucket that can hold one of the keys, by their key ranges and Bloom filters."""
    names, buckets = content["keys"], content["buckets"]
    stored = sum(rows for parts in buckets.values() for _, rows, _ in parts)
    if not stored or stored < ASK_FILTERS_FROM * keys.count():
        return buckets
    filters = reduce(DataFrame.unionByName, [_filters(keys.sparkSession, table, p, b, names, schema) for p, b in _by_part(buckets).items()])
    found = _may_be_stored(keys.distinct().select(_bucket(names, content["n_buckets"]), *_key_columns(names)), filters)
    return {b: kept for b, parts in buckets.items() if (kept := [p for p in parts if b in found.get(p[0], [])])}


def stored_keys(keys: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Keys of the table among which all of the given ones that are stored can be found.

    Buckets whose key range and Bloom filter rule out every given key are not read.
    """
    spark = keys.sparkSession
    content = _commit(spark, table, commits(spark, table)[-1])
    parts = _by_part(_parts_with(keys, table, content, schema))
    found = [_scan(spark, table, p, sorted(b), schema).select(*content["keys"]) for p, b in parts.items()]
    return reduce(DataFrame.union, found) if found else _empty(spark, schema).select(*content["keys"])


def rows_near(keys: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Rows of the table among which all with one of the given keys are; none if nothing was committed yet."""
    spark = keys.sparkSession
    before = commits(spark, table)
    content = _commit(spark, table, before[-1]) if before else {}
    parts = _parts_with(keys, table, content, schema) if before else {}
    if not any(parts.values()):
        return _empty(spark, schema)
    return _rows(spark, table, content, parts, schema).select(*schema.fieldNames())


def rows_with(keys: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """The table's rows that have one of the given keys; none if nothing was committed yet."""
    return rows_near(keys, table, schema).join(keys, keys.columns, "left_semi")


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.hash(*keys), F.lit(buckets)).alias(BUCKET)


def apply(rows: DataFrame, table: str, keys: Sequence[str], schema: T.StructType, batch: int, replaces: bool,
          saved: int | None = None, buckets: int | None = None) -> int:
    """Add a batch with one row for each key and commit it; returns ``saved``, by default its number of rows.

    In a table that ``replaces``, new rows hide stored ones with their key; in others no key may be
    stored yet.  The first batch sets the number of buckets, by default that of shuffle partitions.
    A batch that is already committed changes nothing.
    """
    spark = rows.sparkSession
    before = commits(spark, table)
    if before:
        content = _commit(spark, table, before[-1])
        if batch <= before[-1]:
            return _commit(spark, table, batch)["saved"] if batch in before else 0
    else:
        content = {"keys": [*keys], "replaces": replaces, "buckets": {},
                   "n_buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))}
    new = _write(rows.select(*schema.fieldNames(), _bucket(content["keys"], content["n_buckets"])), table, content, 2 * batch)
    content["saved"] = sum(n for _, n, _ in new.values()) if saved is None else saved
    joined = {}
    for bucket, part in new.items():
        parts, size = content["buckets"].setdefault(bucket, []), part[1]
        at = len(parts)
        while at and parts[at - 1][1] <= JOIN_UP_TO * size:
            at -= 1
            size += parts[at][1]
        if at < len(parts):
            joined[bucket] = [*parts[at:], part]
            del parts[at:]
        else:
            parts.append(part)
    if joined:
        for bucket, part in _write(_rows(spark, table, content, joined, schema), table, content, 2 * batch + 1).items():
            content["buckets"][bucket].append(part)
    _publish(spark, table, batch, content)
    _remove_unused(spark, table)
    return content["saved"]


def unused(spark: SparkSession, table: str) -> list[str]:
    """Folders and commits that no kept commit needs.

    A batch removes those that its own process wrote; others are left to whoever runs the table.
    """
    ids = commits(spark, table)
    needed = {part for b in ids[-KEPT_COMMITS:] for part in _by_part(_commit(spark, table, b)["buckets"])}
    fs, _ = file_system(spark, table)
    folders = [file_system(spark, f"{table}/{kind}")[1] for kind in ("data", "keys")]
    return [f"{table}/{f.getName()}/{s.getPath().getName()}" for f in folders if fs.exists(f) for s in fs.listStatus(f)
            if s.getPath().getName() not in needed] + [f"{table}/commits/{b}.json" for b in ids[:-KEPT_COMMITS]]


def _remove_unused(spark: SparkSession, table: str) -> None:
    for path in unused(spark, table):
        if path in _written:
            fs, old = file_system(spark, path)
            fs.delete(old, True)
            _written.discard(path)
