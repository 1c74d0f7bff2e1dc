"""Keyed tables over many batches: results, what is written and read, and what stays on disk."""

from __future__ import annotations

import io
import os
import random
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from marketlake.operators import keyed, tables

SCHEMA = "k string, n int, v string"


def rows_of(spark, rows):
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], f"{SCHEMA}, pos int")


def stored(spark, table, schema):
    return sorted(map(tuple, keyed.read(spark, table, schema).collect()), key=str)


def files(table):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{table}/data") for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("mode", ["skip", "replace"])
def test_many_batches_equal_a_dictionary(spark, workdir, mode, monkeypatch):
    monkeypatch.setattr(keyed, "ASK_FILTERS_FROM", 0.5)
    schema = spark.createDataFrame([], SCHEMA).schema
    rng, table, want, sizes = random.Random(mode), f"{workdir}/t", {}, []
    upsert = tables.upsert_skip if mode == "skip" else tables.upsert_replace
    for batch in range(7):
        rows = [(f"k{rng.randint(0, 60)}", rng.choice([0, 1]), rng.choice([None, f"{batch}-{i}"])) for i in range(rng.choice([0, 3, 40]))]
        before = len(want)
        for k, n, v in rows:
            if mode == "replace" or (k, n) not in want:
                want[k, n] = v
        saved = upsert(spark, rows_of(spark, rows), table, ["k", "n"], ["pos"], batch, schema)
        assert saved == (len(rows) if mode == "replace" else len(want) - before)
        assert stored(spark, table, schema) == sorted([(*k, v) for k, v in want.items()], key=str)
        sizes.append(len(files(table)))
    assert upsert(spark, rows_of(spark, [("new", 1, "x")]), table, ["k", "n"], ["pos"], 6, schema) == saved
    assert stored(spark, table, schema) == sorted([(*k, v) for k, v in want.items()], key=str)
    assert not [p for p in keyed.unused(spark, table) if p in keyed._written]


def test_a_small_batch_writes_little_and_old_rows_go(spark, workdir):
    schema, table = spark.createDataFrame([], SCHEMA).schema, f"{workdir}/t"
    rows = spark.range(40_000).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(1).alias("n"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    keyed.apply(rows, table, ["k"], schema, 0, replaces=True)
    base = files(table)
    whole = sum(map(os.path.getsize, base))
    reader = keyed.read(spark, table, schema).where("v is null")
    for batch in range(1, 8):
        changed = rows.where(F.col("k").isin([f"k{batch * 50 + i}" for i in range(20)])).withColumn("v", F.lit(None).cast("string"))
        written = files(table)
        keyed.apply(changed, table, ["k"], schema, batch, replaces=True)
        assert sum(map(os.path.getsize, files(table) - written)) < whole / 10
        if batch == 1:
            assert reader.count() == 0 and keyed.read(spark, table, schema).where("v is null").count() == 20
    assert base <= files(table) and sum(map(os.path.getsize, files(table))) < 1.3 * whole
    assert keyed.read(spark, table, schema).where("v is null").count() == 140
    for batch in range(8, 12):  # whole batches again and again leave one copy in use and one for readers
        keyed.apply(rows, table, ["k"], schema, batch, replaces=True)
    assert sum(map(os.path.getsize, files(table))) < 3.2 * whole


def test_only_buckets_that_can_hold_a_key_are_read(spark, workdir):
    schema, table = spark.createDataFrame([], SCHEMA).schema, f"{workdir}/t"
    rows = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(1).alias("n"), F.lit("x").alias("v"))
    keyed.apply(rows, table, ["k"], schema, 0, replaces=False)
    one = keyed.stored_keys(spark.createDataFrame([("k17",)], "k string"), table, schema)
    assert "k17" in {r.k for r in one.collect()} and one.count() < 1500
    with redirect_stdout(io.StringIO()) as plan:
        one.explain()
    assert "PartitionFilters: [isnotnull(_bucket" in plan.getvalue() and "ReadSchema: struct<k:string>" in plan.getvalue()
    assert keyed.stored_keys(spark.createDataFrame([("l1",), ("a",)], "k string"), table, schema).count() == 0


def test_two_writers_of_one_batch(spark, workdir):
    schema, table = spark.createDataFrame([], SCHEMA).schema, f"{workdir}/t"
    keyed.apply(rows_of(spark, [("a", 1, "x")]), table, ["k"], schema, 0, replaces=True)
    with pytest.raises(RuntimeError):
        keyed._publish(spark, table, 0, {})


def test_no_join_with_a_table_that_has_no_rows_yet(spark, tmp_path, capsys):
    rows = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    new = rows.join(keyed.rows_with(rows.select("k"), f"{tmp_path}/none", rows.schema).select("k"), "k", "left_anti")
    new.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted(r.v for r in new.collect()) == [1, 2]
    assert keyed.read(spark, f"{tmp_path}/none", rows.schema).schema == rows.schema


def test_rows_gathered_by_key_are_written_without_another_shuffle(spark, tmp_path):
    """Each bucket has one file, whatever the number of tasks that hold its rows."""
    rows = spark.range(500).selectExpr("cast(id % 100 as string) k", "id v").groupBy("k").agg(F.max("v").alias("v"))
    for buckets in (None, 3):
        table = f"{tmp_path}/{buckets}"
        keyed.apply(rows, table, ["k"], rows.schema, 0, replaces=True, buckets=buckets)
        assert len(files(table)) == len({os.path.dirname(f) for f in files(table)})
        assert {(r.k, r.v) for r in keyed.read(spark, table, rows.schema).collect()} == {(str(i), 400 + i) for i in range(100)}
