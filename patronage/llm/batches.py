"""Helpers for processing Arrow batches within a task using bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 4 * 2**20
# Fixed per-row overhead, which caps the row count of a slice even when rows are empty.
_ROW_BYTES = 128


def slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with roughly ``slice_size`` bytes or list elements in ``column``. Rows are never split."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        ends = np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES)
        if len(ends):
            split_points = (
                np.flatnonzero(
                    np.diff((ends - 1) * (ends[-1] // slice_size + 1) // ends[-1])
                )
                + 1
            )
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([0, *split_points, len(batch)])
            )


def compute_columns(
    df: DataFrame,
    source: Column,
    keep_cols: Sequence[str],
    fields_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``keep_cols`` followed by fields computed from slices of ``source``, replacing same-named columns."""
    new_schema = StructType.fromDDL(fields_ddl)
    new_names = {name.lower() for name in new_schema.names}
    passthrough = [name for name in keep_cols if name.lower() not in new_names]
    inputs = df.select(
        *(df[f"`{name}`"].alias(f"_{i}") for i, name in enumerate(passthrough)),
        source.alias("source"),
    )
    schema = StructType([*inputs.schema.fields[:-1], *new_schema.fields])
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "source", slice_size):
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch.column("source"))], names=names
            )

    return inputs.mapInArrow(process_batches, schema).toDF(
        *passthrough, *new_schema.names
    )


def texts_to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of ``data`` between consecutive offsets as a binary array, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that match on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float = 0
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys`` and return their values, or ``default`` for missing keys."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
