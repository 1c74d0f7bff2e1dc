"""Reading, Arrow batching and word rules shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper to lower case for A-Z only; every other byte stays.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def utf8(name: str = "text") -> Column:
    """The text's UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary").alias(name)


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]],
               schema: str, rows: int = 256) -> DataFrame:
    """Apply a function to small slices of Arrow batches, so that memory stays bounded.

    ``make`` runs once per task and returns the function; the function gets a batch of at
    most ``rows`` rows and returns the batch to emit, or None.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = apply(batch.slice(start, rows))
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


def spans_by_size(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Start and end of neighbouring rows whose texts have up to ``limit`` bytes; a longer text is alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield start, end
        start = end


def replace_column(batch: pa.RecordBatch, name: str, values: list | pa.Array) -> pa.RecordBatch:
    at = batch.schema.get_field_index(name)
    return batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string or binary column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def bounds_of(sorted_keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal values, and the length at the end."""
    if not len(sorted_keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1, [len(sorted_keys)]])
