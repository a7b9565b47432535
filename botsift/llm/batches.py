"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20  # text that Spark sends to a worker at once
SLICE_BYTES = 2 << 20  # text that one step holds as arrays; a longer single text makes a slice of its own


def limit_batches(spark: SparkSession) -> None:
    """Have this session send rows to Python in small batches.

    Ten thousand long texts, Spark's usual batch, take memory several times over: in the executor, where the batch is
    built, and in each worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that no slice of several rows holds more than `limit` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def utf8(column: pa.Array) -> list[bytes]:
    """A string column's values as bytes; null counts as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def crc32_column(values) -> pa.Array:
    return pa.array(values, pa.int64())
