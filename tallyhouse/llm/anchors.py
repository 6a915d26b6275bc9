"""Split texts into fragments within a task, so that identical byte windows share an anchor.

A window's anchor is its minimizer: the fixed-width substring with the lowest hash. It depends only
on the window's contents. Adjacent windows usually share an anchor, and each run of such windows
forms a fragment, so every window belongs to exactly one fragment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import find_run_starts

# Small enough for the working arrays to fit in the CPU cache.
WINDOWS_PER_BLOCK = 1 << 15
POSITION_MASK = np.uint64((1 << 24) - 1)
# The 64-bit golden ratio constant, an odd multiplier with good bit dispersion.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Parallel arrays. ``sites`` counts the positions where a fragment's anchor was selected."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    sites: np.ndarray


def extract_fragments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, width: int
) -> Iterator[Fragments]:
    """Yield the fragments of the texts concatenated in ``data``; ``start`` indexes into ``data``.

    Fragments are shorter than ``3 * window_size`` bytes. Texts shorter than a window yield none.
    """
    num_candidates = window_size - width + 1
    for base in range(0, len(data) - window_size + 1, WINDOWS_PER_BLOCK):
        hashes = _rolling_hashes(
            data[base : base + WINDOWS_PER_BLOCK + window_size - 1], width
        )
        packed = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(packed, num_candidates)

        boundaries = np.concatenate([offsets, offsets - window_size + 1]) - base
        starts = np.union1d(
            find_run_starts(minimizers),
            boundaries[(boundaries > 0) & (boundaries < len(minimizers))],
        )
        text_index = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + starts + window_size <= offsets[text_index + 1]
        anchors = hashes[minimizers[starts] & POSITION_MASK].view(np.int64)

        # Periodic text reselects the same anchor every few bytes, so merge those runs.
        first_runs = find_run_starts(
            anchors, text_index, in_bounds, starts // num_candidates
        )
        site_counts = np.diff(first_runs, append=len(starts))
        sizes = np.diff(starts[first_runs], append=len(minimizers)) + window_size - 1
        fragments = Fragments(
            text_index[first_runs],
            base + starts[first_runs],
            sizes,
            anchors[first_runs],
            site_counts,
        )
        yield Fragments(*(column[in_bounds[first_runs]] for column in fragments))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes by repeatedly combining half-width hashes."""
    current_width = min(width, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) - current_width + 1, "<u8", padded, strides=(1,))
    hashes = mix64(words & np.uint64((1 << 8 * current_width) - 1))
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return hashes * HASH_MULTIPLIER


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
