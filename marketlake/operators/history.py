"""Versioned profile history (slowly changing dimension, type 2).

Instead of replacing a symbol's profile, every change opens a new version with a
validity interval.  New records are merged into the stored history: the open version
is closed when a record differs from it and records that repeat it are absorbed.  Records
that arrive late take their place among the stored versions.  Re-applying a batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import materialize


def _struct(cols):
    return F.struct(*[F.col(c) for c in cols])


def _differs(a: F.Column, b: F.Column, fields) -> F.Column:
    """True when any field differs between two structs (NULL equals NULL)."""
    out = F.lit(False)
    for f in fields:
        out = out | ~a[f].eqNullSafe(b[f])
    return out


def _versions(seq: DataFrame, fields, values, order, bucket_unit: str) -> DataFrame:
    """Number the version starts of a record sequence and give each its validity interval.

    The sequence is cut into time buckets per ticker.  Comparisons with the previous
    record, version numbers and the next version's start run inside a bucket; across
    buckets they use small per-(ticker, bucket) tables, whose windows hold one row per
    bucket.  So no task ever holds all records of a ticker, however many runs it has.
    """
    time_col = order[0]
    key = ["ticker", "_bucket"]
    # The sequence feeds several branches below; it is written once and read back.
    seq = materialize(seq.withColumn("_bucket", F.date_trunc(bucket_unit, F.col(time_col))), "history-records")
    arrival = _struct(order)
    in_bucket = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])

    lasts = seq.groupBy(*key).agg(F.max_by(_struct(fields), arrival).alias("_last"))
    by_bucket = Window.partitionBy("ticker").orderBy("_bucket")
    prev_last = lasts.select(*key, F.lag("_last").over(by_bucket).alias("_prev_bucket_last"))

    state = _struct(fields)
    with_prev = seq.join(prev_last, key, "left").withColumn(
        "_prev", F.coalesce(F.lag(state).over(in_bucket), F.col("_prev_bucket_last"))
    )
    starts = with_prev.where(F.col("_prev").isNull() | _differs(state, F.col("_prev"), fields))

    per_bucket = starts.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(arrival).alias("_first")
    )
    bucket_order = Window.partitionBy("ticker").orderBy("_bucket")
    offsets = per_bucket.select(
        *key,
        (F.sum("_n").over(bucket_order.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.lead(F.col("_first")[time_col]).over(bucket_order).alias("_next_bucket_start"),
    )
    numbered = starts.join(offsets, key).withColumn("_rn", F.row_number().over(in_bucket))
    valid_to = F.coalesce(F.lead(time_col).over(in_bucket), F.col("_next_bucket_start"))
    return numbered.select(
        "ticker",
        (F.coalesce(F.col("_base_version"), F.lit(1)) + F.coalesce(F.col("_before"), F.lit(0))
         + F.col("_rn") - 1).cast("int").alias("version"),
        F.col(time_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *values,
    )


def merge_history(stored: DataFrame, records: DataFrame, fields, keep, at: str = "valid_from",
                  order=("run_started_at", "ticker_pos"), bucket_unit: str = "day") -> DataFrame:
    """New history table from the stored versions and newly arrived records.

    ``stored`` has ``ticker, version, valid_from, valid_to, is_current`` plus ``fields``
    and ``keep``; ``records`` has ``ticker``, the ``order`` columns (the first is the
    record's time) and the same value columns.  The stored versions of each ticker with new
    records take part in its sequence, so a record that arrives late gets its place in it.
    Records that a stored version already stands for change nothing.
    """
    fields, keep = list(fields), list(dict.fromkeys(keep))
    values = list(dict.fromkeys(fields + keep))
    time_col = order[0]
    touched = records.select("ticker").distinct()
    # Stored versions keep their order and come before new records of the same time.
    place = (F.col("version") - F.lit(1 << 40)).alias(order[1])
    before = stored.join(touched, "ticker", "left_semi").select("ticker", F.col("valid_from").alias(time_col), place, *values)
    known = before.select(F.col("ticker").alias("_ticker"), F.col(time_col).alias("_at"), _struct(fields).alias("_state"))
    fresh = records.join(known, (F.col("ticker") == F.col("_ticker")) & (F.col(time_col) == F.col("_at"))
                         & _struct(fields).eqNullSafe(F.col("_state")), "left_anti").select("ticker", *order, *values)
    sequence = before.unionByName(fresh).withColumn("_base_version", F.lit(1))
    numbered = _versions(sequence, fields, values, list(order), bucket_unit)
    return stored.join(touched, "ticker", "left_anti").select(*numbered.columns).unionByName(numbered)


def history_from_records(records: DataFrame, fields, keep, order=("run_started_at", "ticker_pos"),
                         bucket_unit: str = "day") -> DataFrame:
    """History built from records alone (an empty stored history)."""
    values = list(dict.fromkeys(list(fields) + list(keep)))
    empty = records.sparkSession.createDataFrame(
        [],
        "ticker string, version int, valid_from timestamp, valid_to timestamp, is_current boolean",
    )
    for c in values:
        empty = empty.withColumn(c, F.lit(None).cast(records.schema[c].dataType))
    return merge_history(empty, records, fields, keep, order=order, bucket_unit=bucket_unit)
