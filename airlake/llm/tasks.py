"""Helpers for running Python functions on executors over size-bounded Arrow arrays."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 * 1024 * 1024


class _PickledWithClasses:
    """Serializes a value and the classes it needs with cloudpickle; unpickles as the value."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledWithClasses(value))


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string, binary or list array into slices of about ``size`` bytes or list elements.

    Individual values are never split, so a slice can exceed ``size`` by at most its last value.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)[
        1
    ].tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a non-null column as an Arrow UDF, once per slice from `iter_slices`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, size))
            _release_memory()

    return arrow_udf(process_batches, return_type)(column)


def group_into_lists(
    values: np.ndarray | pa.Array, row_ids: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. Values must be sorted by row index (``row_ids``)."""
    offsets = np.searchsorted(row_ids, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data, along with the value offsets."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of `raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _release_memory() -> None:
    """Return freed memory to the OS, so workers that Spark reuses do not idle at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
