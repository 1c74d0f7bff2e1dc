"""The next document in id order, found without ordering the whole table in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 256


def with_next_text(docs: DataFrame) -> DataFrame:
    """Each document with the text of the next one by ascending doc_id: doc_id, text, next_text.

    The last document is followed by the first.  Rows that share an id are ordered by text;
    rows without an id come last.  Null texts become empty.

    Ids are cut into ranges of about equal size, more than there are shuffle partitions.  Each
    range is ordered by itself and also gets the first document of the range after it; only
    the cuts and one id for each range pass through the driver.
    """
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) or [])

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.fillna(np.inf).to_numpy(float), side="right"), dtype="int32")

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), range_of(F.col("doc_id").cast("double")).alias("range"))
    heads = sorted((r.range, r.head) for r in rows.groupBy("range").agg(F.min("doc_id").alias("head")).collect())
    heads = [(own, head, heads[i - 1][0]) for i, (own, head) in enumerate(heads)]
    heads = spark.createDataFrame(heads, f"range int, head {dict(docs.dtypes)['doc_id']}, before int")
    at_home = F.struct(F.col("range").alias("home"), F.lit(0).alias("late"))
    ahead = F.struct(F.col("before").alias("home"), F.lit(1).alias("late"))
    places = F.when(F.col("doc_id").eqNullSafe(F.col("head")), F.array(at_home, ahead)).otherwise(F.array(at_home))
    rows = rows.join(F.broadcast(heads), "range").select("doc_id", "text", F.explode(places).alias("place")).select("place.*", "doc_id", "text")

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row, done = None, []
        for batch in batches:
            for home, late, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_row and open_row[0] == home:
                    done.append((*open_row[1:], text))
                open_row = None if late else (home, doc_id, text)
                if len(done) == ROWS:
                    yield _batch(done, batch.schema)
                    done = []
        if done:
            yield _batch(done, batch.schema)

    return (rows.repartition("home").sortWithinPartitions("home", "late", F.col("doc_id").asc_nulls_last(), "text")
            .mapInArrow(follow, f"doc_id {dict(docs.dtypes)['doc_id']}, text string, next_text string"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    ids, texts, following = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, schema.field("doc_id").type), pa.array(texts), pa.array(following)],
                                      ["doc_id", "text", "next_text"])
