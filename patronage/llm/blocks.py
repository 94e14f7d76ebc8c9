"""Pack integer records into compact binary blocks so that one Spark row can hold many n-grams.

All blocks in a batch are encoded together with vectorized operations. The cost per record is therefore the same
whether a block holds thousands of records or, on a very large cluster, just a few.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from patronage.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    owners,
    find_run_offsets,
    texts_to_byte_buffer,
)

_RECORDS_PER_BATCH = 2**15
# The smallest values whose varint encodings need 2 to 10 bytes, at 7 payload bits per byte.
_VARINT_LENGTH_LIMITS = np.array([128**length for length in range(1, 10)], np.uint64)
_CONTINUATION_BIT = 0x80


def pack_blocks(
    group_ids: np.ndarray, keys: np.ndarray, *values: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Encode each group's records, in order, into one or more blocks. Return each block's group id and the blocks.

    A block stores its delta-encoded keys followed by each value column, all as varints (LEB128). It is most compact
    when keys are ascending and values are small and non-negative. Group ids must be non-negative.
    """
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    num_columns = 1 + len(values)
    block_groups = []
    blocks = []
    for rows in np.array_split(order, len(order) // _RECORDS_PER_BATCH + 1):
        offsets = find_run_offsets(group_ids[rows])
        batch_keys = keys[rows].astype(np.int64)
        deltas = np.diff(batch_keys, prepend=0)
        deltas[offsets[:-1]] = batch_keys[offsets[:-1]]
        numbers = np.empty(len(rows) * num_columns, np.int64)
        numbers[_compute_value_positions(offsets, num_columns)] = [
            deltas,
            *(column[rows] for column in values),
        ]
        data, varint_offsets = _encode_varints(numbers.view(np.uint64))
        block_groups.append(group_ids[rows[offsets[:-1]]])
        blocks.append(to_binary_array(data, varint_offsets[offsets * num_columns]))
    return np.concatenate(block_groups), pa.concat_arrays(blocks).cast(pa.binary())


def unpack_blocks(blocks: pa.Array, values: int) -> list[np.ndarray]:
    """Decode blocks into per-record arrays: block index, key and value columns (``values`` is their count)."""
    data, byte_offsets = texts_to_byte_buffer(blocks)
    end_positions = np.flatnonzero(data < _CONTINUATION_BIT)
    offsets = np.searchsorted(end_positions, byte_offsets) // (1 + values)
    deltas, *columns = _decode_varints(data, end_positions)[
        _compute_value_positions(offsets, 1 + values)
    ]
    block_indices = owners(offsets)
    prefix_sums = lengths_to_offsets(deltas)
    return [
        block_indices,
        prefix_sums[1:] - prefix_sums[offsets[:-1]][block_indices],
        *columns,
    ]


def merge_and_sort(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the columns of one or more parts and sort them by the first column."""
    columns = [np.concatenate(chunks) for chunks in zip(*parts)]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def summed(parts: Iterable[Sequence[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key across one or more ``(keys, counts)`` parts and return the distinct keys and totals."""
    keys, counts = merge_and_sort(parts)
    starts = find_run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(counts, starts)


def _compute_value_positions(offsets: np.ndarray, num_columns: int) -> np.ndarray:
    """Return the flat index of each (column, record) value in the concatenated column-major blocks."""
    sizes = np.diff(offsets)
    key_positions = np.arange(offsets[-1]) + np.repeat(
        offsets[:-1] * (num_columns - 1), sizes
    )
    return key_positions + np.arange(num_columns)[:, None] * np.repeat(sizes, sizes)


def _encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(
        np.searchsorted(_VARINT_LENGTH_LIMITS, numbers, "right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(numbers):
        data[positions] = numbers.astype(np.uint8) | _CONTINUATION_BIT
        has_more = numbers >= _CONTINUATION_BIT
        positions = positions[has_more] + 1
        numbers = numbers[has_more] >> np.uint64(7)
    data[offsets[1:] - 1] ^= _CONTINUATION_BIT
    return data, offsets


def _decode_varints(data: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
    """Decode varints by reading backwards from their last bytes, located at ``end_positions``."""
    numbers = data[end_positions].astype(np.int64)
    pending = np.flatnonzero(data[end_positions - 1] >= _CONTINUATION_BIT)
    positions = end_positions[pending] - 1
    while len(pending):
        numbers[pending] = numbers[pending] << 7 | data[positions] ^ _CONTINUATION_BIT
        positions -= 1
        has_more = data[positions] >= _CONTINUATION_BIT
        pending = pending[has_more]
        positions = positions[has_more]
    return numbers
