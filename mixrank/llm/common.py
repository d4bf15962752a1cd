"""Helpers that several text operators share."""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mixrank.session import scratch_path, ship_code


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared checkpoint folder and read again.

    Cuts the lineage, survives lost executors, and gives later joins the true
    size of the table.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_code(df: DataFrame) -> DataFrame:
    """The same frame, once the workers can import this package."""
    ship_code(df.sparkSession)
    return df


Batches = Iterator[pa.RecordBatch]


def free_memory() -> None:
    """Give memory that Python, Arrow and the C library hold in reserve back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """The task function, which frees memory at its end: workers live on and share an executor with later stages."""
    @functools.wraps(run)
    def tidied(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            free_memory()

    return tidied


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Row ranges of a batch whose texts hold about `max_bytes` at most (one row at least)."""
    if not batch.num_rows:
        return
    ends = np.cumsum(byte_lengths(batch.column(column)))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of each text; null counts as empty."""
    return np.diff(text_bytes(texts)[1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (one more entry than texts).

    Null texts are empty.
    """
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


#: Tables of ids up to this size are sent to every executor; larger ones are shuffled.
BROADCAST_BYTES = 32 << 20


def small_side(df: DataFrame, row_bytes: int = 16) -> DataFrame:
    """A written table of fixed-width rows, marked for broadcast only if its counted size allows it."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
