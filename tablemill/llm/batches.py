"""Helpers for processing Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_CHUNK = 256


def utf8_bytes(column: str = "text") -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function in an Arrow UDF that converts rows to Python in small chunks."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _ROWS_PER_CHUNK):
            values = [
                column.slice(start, _ROWS_PER_CHUNK).to_pylist() for column in columns
            ]
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    apply.__name__ = getattr(func, "func", func).__name__
    return F.arrow_udf(apply, spark_type)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables that exceed `max_bytes` by at most one batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges whose total size exceeds `limit` by at most one item."""
    return pairwise(find_run_bounds((np.cumsum(sizes) - sizes) // limit).tolist())


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def pack_arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each range of `values` into one binary value, which is cheaper to shuffle than rows."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Unpack a column produced by `pack_arrays` into a single flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
