"""NumPy and Arrow helpers for executor-side processing."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_CACHE_LINE_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _SPLITMIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def nth_hash(seeds: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Return the value at zero-based ``index`` in each seed's SplitMix64 sequence."""
    return mix64(seeds + (index + 1).astype(np.uint64) * SPLITMIX_GAMMA)


def aligned_copy(values: np.ndarray, dtype: type) -> np.ndarray:
    """Return a cache-line-aligned copy, so reading a short row touches only one cache line."""
    num_bytes = values.size * np.dtype(dtype).itemsize
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    aligned = buffer[start : start + num_bytes].view(dtype).reshape(values.shape)
    aligned[...] = values
    return aligned


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def sum_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each run of values delimited by ``offsets``. Empty runs sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return offsets delimiting consecutive rows with equal values in the integer ``keys`` columns."""
    columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            combined = pa.concat_batches(buffer)
            last_group_start = group_offsets(combined, keys)[-2]
            buffer = [combined[last_group_start:]]
            buffered_rows = buffered_rows - last_group_start
            if last_group_start:
                yield combined[:last_group_start]
    if buffered_rows:
        yield pa.concat_batches(buffer)
