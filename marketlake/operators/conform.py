"""Schema conformance: fix column order and types, fill defaults, split off bad records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import TableSpec


def missing_required(spec: TableSpec) -> Column:
    """True when a required field is NULL, or a required text field is empty."""
    checks = [F.col(c).isNull() for c in spec.required]
    checks += [F.col(c) == "" for c in spec.non_empty]
    out = F.lit(False)
    for c in checks:
        out = out | F.coalesce(c, F.lit(False))
    return out


def conform(df: DataFrame, spec: TableSpec, defaults: dict[str, Column] | None = None,
            extra: tuple[str, ...] = ()) -> DataFrame:
    """Records in schema order and types plus ``status`` and ``reason``.

    ``defaults`` fill NULL fields; ``extra`` columns (arrival order, ids) are carried
    after the schema columns.  A value that can't be read as its field's type rejects the
    record, with the reason ``bad_value`` and the names of all such fields.
    """
    defaults = defaults or {}
    cols, unreadable = [], []
    for f in spec.schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        if f.name in df.columns and df.schema[f.name].dataType != f.dataType:
            unreadable.append(F.when(c.isNotNull() & c.try_cast(f.dataType).isNull(), F.lit(f.name)))
        if f.name in defaults:
            c = F.coalesce(c, defaults[f.name])
        cols.append(c.try_cast(f.dataType).alias(f.name))
    names = F.concat_ws(", ", *unreadable) if unreadable else F.lit("")
    typed = df.select(*cols, *extra, names.alias("_unreadable"))
    reason = F.when(F.col("_unreadable") != "", F.concat(F.lit("bad_value: "), F.col("_unreadable"))).when(
        missing_required(spec), "missing_required")
    return typed.withColumn("status", F.when(reason.isNotNull(), "rejected").otherwise("ok")).withColumn("reason", reason).drop("_unreadable")
