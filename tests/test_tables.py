"""Skip, replace and unkeyed writes: who wins, what is counted, and replays."""

from __future__ import annotations

from pyspark.sql import types as T

from marketlake.operators import tables

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                       T.StructField("sector", T.StringType())])


def batch(spark, rows):
    return spark.createDataFrame([(k, v, s, i) for i, (k, v, s) in enumerate(rows)],
                                 "k string, v bigint, sector string, pos int")


def stored(spark, path, mode):
    return sorted((r["k"], r["v"], r["sector"]) for r in tables.read_table(spark, path, SCHEMA, mode).collect())


def test_skip_mode(spark, workdir):
    path = f"{workdir}/skip"
    assert tables.upsert_skip(spark, batch(spark, [("a", 1, "x")]), path, ["k"], ["pos"], 0, SCHEMA) == 1
    new = batch(spark, [("a", 2, "x"), ("b", 3, "x"), ("b", 4, "x")])
    assert tables.upsert_skip(spark, new, path, ["k"], ["pos"], 1, SCHEMA) == 1
    assert stored(spark, path, "skip") == [("a", 1, "x"), ("b", 3, "x")]
    assert tables.upsert_skip(spark, new, path, ["k"], ["pos"], 1, SCHEMA) == 1
    assert stored(spark, path, "skip") == [("a", 1, "x"), ("b", 3, "x")]
    assert tables.upsert_skip(spark, new, path, ["k"], ["pos"], 2, SCHEMA) == 0


def test_replace_mode(spark, workdir):
    path = f"{workdir}/replace"
    tables.upsert_replace(spark, batch(spark, [("a", 1, "x")]), path, ["k"], ["pos"], 0, SCHEMA)
    new = batch(spark, [("a", 2, None), ("b", 3, "x"), ("b", 4, "y")])
    assert tables.upsert_replace(spark, new, path, ["k"], ["pos"], 1, SCHEMA) == 3
    assert stored(spark, path, "replace") == [("a", 2, None), ("b", 4, "y")]
    assert tables.upsert_replace(spark, new, path, ["k"], ["pos"], 1, SCHEMA) == 3
    assert stored(spark, path, "replace") == [("a", 2, None), ("b", 4, "y")]


def test_unkeyed_append_is_replay_safe(spark, workdir):
    path = f"{workdir}/unkeyed"
    schema = T.StructType(SCHEMA.fields + [T.StructField("pos", T.IntegerType())])
    tables.append_unkeyed(spark, batch(spark, [("a", 1, "x")]), path, 0)
    new = batch(spark, [("a", 2, "x"), ("b", 3, "x"), ("b", 3, "x")])
    assert tables.append_unkeyed(spark, new, path, 1) == 3
    assert tables.append_unkeyed(spark, new, path, 1) == 3
    assert tables.read_table(spark, path, schema, "append").count() == 4
    tables.append_unkeyed(spark, new, path, 2)
    assert tables.read_table(spark, path, schema, "append").count() == 7


def test_classify_changes(spark):
    b = batch(spark, [("a", 2, "x"), ("b", 3, "x"), ("b", 4, "x")])
    s = batch(spark, [("a", 1, "x")])
    got = sorted((r["v"], r["action"]) for r in tables.classify_changes(b, s, ["k"], ["pos"], "skip", "insert").collect())
    assert got == [(2, "skip"), (3, "insert"), (4, "skip")]
