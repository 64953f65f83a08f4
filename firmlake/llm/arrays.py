"""Conversions between Arrow batches and flat numpy arrays for vectorized, memory-bounded tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TARGET_BATCH_BYTES = 2 << 20


def slices(sizes: np.ndarray, target_size: int = TARGET_BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about ``target_size``, never splitting a row.

    Arrow's memory pool retains freed memory, so it is released before each slice.
    """
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(sizes)]):
        pa.default_memory_pool().release_unused()
        yield slice(start, end)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    text_col: str,
    target_bytes: int = TARGET_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split the input into batches of about ``target_bytes`` bytes of text."""
    for batch in batches:
        for row_slice in slices(byte_lengths(batch[text_col]), target_bytes):
            yield batch[row_slice]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def unpack(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack strings or binaries to (offsets, items), with bytes as ``dtype``. Nulls are empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, dtype)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // items.itemsize, items


def pack(offsets: np.ndarray, items: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from the items between consecutive offsets."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * items.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(byte_offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def extract_binary_slices(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Extract ranges of items as a binary array. Ranges must be ascending and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]), len(items))
    return pack(offsets, items).take(np.arange(0, len(offsets) - 1, 2))


def lists(offsets: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from the items between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def lists_to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to the rows of a matrix."""
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches presorted by an integer ``key``, streaming each group without buffering it."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield batch[start:end]

    return (
        group
        for _, group in groupby(split_by_key(), lambda batch: batch[key][0].as_py())
    )
