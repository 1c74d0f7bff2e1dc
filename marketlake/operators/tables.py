"""Stored tables: skip and replace upserts, unkeyed appends, whole snapshots, change labels.

Tables with keys are laid out as :mod:`marketlake.operators.keyed` says.  The others are::

    <table>/batch=<id>/part-*.parquet   rows written by batch <id>
    <table>/batch=<id>/_SUCCESS         written by Spark when the batch's write committed

Unkeyed tables are the union of all committed batches; of snapshots the newest one counts.
Every write goes to the folder of its own batch id with overwrite, so replaying a batch
replaces its own output and changes nothing.  Rejected records of a batch are in
``<table>/_quarantine/batch=<id>/``.
"""

from __future__ import annotations

import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators import keyed
from marketlake.session import file_system


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches whose write committed: folders ``batch=<id>`` holding ``_SUCCESS``.

    A listing of the table folder on the driver (one entry per batch), no Spark job.
    """
    fs, root = file_system(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def next_batch(spark: SparkSession, table: str) -> int:
    """The id after the last committed batch, for a run that adds to the table."""
    return max([*committed_batches(spark, table), *keyed.commits(spark, table)], default=-1) + 1


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _read_batches(spark: SparkSession, table: str, batches: list[int], schema: T.StructType) -> DataFrame:
    if not batches:
        return _empty(spark, schema)
    paths = [f"{table}/batch={b}" for b in batches]
    return spark.read.schema(schema).parquet(*paths)


def read_table(spark: SparkSession, table: str, schema: T.StructType, mode: str,
               before: int | None = None) -> DataFrame:
    """Current content of a stored table (without keys, optionally as of batches ``< before``)."""
    if keyed.commits(spark, table):
        return keyed.read(spark, table, schema)
    batches = [b for b in committed_batches(spark, table) if before is None or b < before]
    if mode == "replace":
        batches = batches[-1:]
    return _read_batches(spark, table, batches, schema)


def first_per_key(df: DataFrame, keys, order_cols, last: bool = False) -> DataFrame:
    """One row per key: the first (or last) by ``order_cols``.

    Implemented as a ``min_by`` / ``max_by`` aggregate, which combines map-side, so a
    key holding a large share of the rows is reduced before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    row = F.struct(*[F.col(c) for c in rest]) if rest else F.lit(True)
    order = F.struct(*[F.col(c) for c in order_cols])
    out = df.groupBy(*keys).agg(pick(row, order).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def upsert_skip(spark: SparkSession, batch_df: DataFrame, table: str, keys, order_cols,
                batch: int, schema: T.StructType) -> int:
    """Insert rows with unseen keys; stored rows win, then the first batch row per key.

    Stored rows are never rewritten for it, and only keys that can be in the batch are read.
    Returns the number of rows inserted.
    """
    keys = list(keys)
    new = first_per_key(batch_df, keys, order_cols)
    if keyed.commits(spark, table):
        new = new.join(keyed.stored_keys(batch_df.select(*keys).distinct(), table, schema), keys, "left_anti")
    return keyed.apply(new, table, keys, schema, batch, replaces=False)


def upsert_replace(spark: SparkSession, batch_df: DataFrame, table: str, keys, order_cols,
                   batch: int, schema: T.StructType, stage: bool = True) -> int:
    """Store the last batch row per key in place of the stored row with that key.

    Whole rows are replaced, NULLs included.  The batch is written once to a staging
    folder (unless the caller already read it from files, ``stage=False``), so the
    returned count (every batch record) and the stored rows come from the same rows.
    """
    keys = list(keys)
    if stage:
        with staged(spark, batch_df, table) as rows:
            return upsert_replace(spark, rows, table, keys, order_cols, batch, schema, stage=False)
    last = first_per_key(batch_df, keys, order_cols, last=True)
    return keyed.apply(last, table, keys, schema, batch, replaces=True, saved=batch_df.count())


@contextmanager
def staged(spark: SparkSession, df: DataFrame, table: str) -> Iterator[DataFrame]:
    """``df`` written once below the table, for as long as the block runs."""
    path = f"{table}/_staged/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        fs, written = file_system(spark, path)
        fs.delete(written, True)


@contextmanager
def staged_batch(spark: SparkSession, conformed: DataFrame, table: str, batch: int) -> Iterator[DataFrame]:
    """Write a conformed batch once, keep its rejected records, give the accepted ones.

    The quarantine and the upsert read the same written rows, so nothing is computed twice.
    Rejected records go to ``<table>/_quarantine/batch=<id>``.
    """
    with staged(spark, conformed, table) as rows:
        rows.where(F.col("status") != "ok").write.mode("overwrite").parquet(f"{table}/_quarantine/batch={batch}")
        yield rows.where(F.col("status") == "ok").drop("status", "reason")


def write_conformed(spark: SparkSession, conformed: DataFrame, work: str, schema: T.StructType) -> DataFrame:
    """Write accepted records in schema order and rejected ones with their reason; return all of them."""
    conformed.write.parquet(f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    checked.where(F.col("status") == "ok").select(*schema.fieldNames()).write.parquet(f"{work}/accepted")
    checked.where(F.col("status") != "ok").write.parquet(f"{work}/quarantine")
    return checked


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """All rejected records of a table, with their reason."""
    return spark.read.parquet(f"{table}/_quarantine")


def write_snapshot(spark: SparkSession, df: DataFrame, table: str, batch: int) -> None:
    """Write a whole new snapshot of a replace-mode table and commit it."""
    df.write.mode("overwrite").parquet(f"{table}/batch={batch}")


def append_unkeyed(spark: SparkSession, batch_df: DataFrame, table: str, batch: int) -> int:
    """Store every row of the batch; the table has no key fields.

    Rows go to the batch's own folder with overwrite, so rerunning a batch id does not
    append it twice while a new batch id appends again.
    """
    warnings.warn(f"table {table} has no key fields; every row is stored", stacklevel=2)
    target = f"{table}/batch={batch}"
    batch_df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).count()


def classify_changes(batch_df: DataFrame, stored_keys: DataFrame, keys, order_cols,
                     seen_label: str, new_label: str) -> DataFrame:
    """Label each batch row ``new_label`` or ``seen_label``.

    A row is seen when its key is stored or occurs earlier in the batch.  The first
    arrival per key comes from an aggregate and is joined back, instead of a window
    partitioned by a possibly hot key.
    """
    keys = list(keys)
    order = F.struct(*[F.col(c) for c in order_cols])
    firsts = batch_df.groupBy(*keys).agg(F.min(order).alias("_first"))
    stored = stored_keys.select(*keys).distinct().withColumn("_stored", F.lit(True))
    labelled = (
        batch_df.withColumn("_order", order)
        .join(firsts, keys, "left")
        .join(stored, keys, "left")
    )
    seen = F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("_order") != F.col("_first"))
    return labelled.withColumn("action", F.when(seen, F.lit(seen_label)).otherwise(F.lit(new_label))).drop(
        "_order", "_first", "_stored"
    )
