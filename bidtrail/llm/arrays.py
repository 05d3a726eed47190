"""Helpers for ragged arrays within a task, stored as one flat numpy array plus n + 1 offsets for n rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

BATCH_BYTES = 2 << 20


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the rows in an Arrow binary array without copying them. Offsets count elements of `data`, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(data))


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans. Spans that only touch at one of `boundaries` are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    stops = np.maximum.accumulate(stops[order])
    is_new_span = np.ones(len(starts) + 1, bool)
    is_new_span[1:-1] = starts[1:] + np.isin(starts[1:], boundaries) > stops[:-1]
    return starts[is_new_span[:-1]], stops[is_new_span[1:]]


def spans_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true inside the spans, which must be sorted and disjoint."""
    lengths = np.diff(np.column_stack((starts, stops)).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def row_slices(offsets: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, stop) row ranges, each with at most `target_size` elements excluding its last row."""
    return pairwise(run_offsets(offsets[:-1] // target_size).tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` of `column`, to bound a task's memory usage."""
    for batch in batches:
        for start, stop in row_slices(
            get_bytes_and_offsets(batch[column])[1], target_bytes
        ):
            yield batch.slice(start, stop - start)
