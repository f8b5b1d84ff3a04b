"""Task-local ragged arrays: flat ``values`` plus ``bounds``, where row i is ``values[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text or tokens that a task processes at a time. Larger rows are not split.
CHUNK_BYTES = 4 << 20


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to bounds (cumulative offsets starting at 0)."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each row with ``ufunc``, using ``fill_value`` for empty rows."""
    non_empty = bounds[1:] > bounds[:-1]
    result = np.full((len(non_empty), *values.shape[1:]), fill_value, values.dtype)
    result[non_empty] = ufunc.reduceat(values, bounds[:-1][non_empty])
    return result


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    hashes = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each row into a single binary value to avoid per-element serialization in Spark."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into ``(values, bounds)``. Nulls become empty rows."""
    column = to_binary_array(column)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(column) + 1, column.offset * 4
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary_array(column: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
    """Convert a string or binary column to a contiguous binary array, replacing nulls with empty values."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.cast(pa.binary()).fill_null(b"")


def chunk_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows, each covering roughly ``chunk_bytes`` bytes."""
    starts = lengths_to_bounds(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_bounds(starts // chunk_bytes).tolist())
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each hold roughly ``chunk_bytes`` bytes of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch[column], chunk_bytes)
    )


def iter_batch_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by an integer column, yielding ``(key, batches)`` pairs. The input must be sorted by that column."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_bounds(batch[column].to_numpy()))
    )
    return groupby(chunks, key=lambda chunk: chunk[column][0].as_py())


def bucket_order(buckets: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort entries by bucket, the order used by ``pack_by_bucket``."""
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack each column into one row per bucket, so Spark shuffles blocks instead of individual entries."""
    order = bucket_order(buckets)
    bounds = run_bounds(buckets[order])
    packed = {name: pack(values[order], bounds) for name, values in columns.items()}
    return {"bucket": pa.array(buckets[order[bounds[:-1]]], pa.int64()), **packed}
