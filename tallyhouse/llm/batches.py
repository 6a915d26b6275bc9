"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``to_byte_buffers`` without copying. ``offsets`` are in elements of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, including the leading 0 and the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1`` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the group boundary offsets of a batch sorted by numeric ``keys``."""
    return np.append(
        find_run_starts(*(batch[key].to_numpy() for key in keys)), len(batch)
    )


def split_batches(
    batches: Batches, payload_col: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into at most ``target_bytes`` of ``payload_col`` each, excluding the last row."""
    for batch in batches:
        _, offsets = to_byte_buffers(batch[payload_col])
        for start, end in pairwise(
            [*find_run_starts(offsets[:-1] // target_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def split_batches_by_group(
    batches: Batches, keys: Sequence[str], payload_col: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches sorted by ``keys`` like ``split_batches``, but only at group boundaries.

    The caller must ensure that group sizes are bounded.
    """
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        _, offsets = to_byte_buffers(combined[payload_col])
        group_starts = find_group_offsets(combined, keys)[:-1]
        split_points = group_starts[
            find_run_starts(offsets[group_starts] // target_bytes)
        ]
        for start, end in pairwise(split_points):
            yield combined.slice(start, end - start)
        pending = [combined.take(np.arange(split_points[-1], len(combined)))]
    yield from pending
