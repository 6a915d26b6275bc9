"""Task-local suffix array and Burrows-Wheeler transform (BWT) routines for one bounded shard.

A shard is an array of non-negative symbols holding concatenated texts, each terminated by 0.
Terminators sort before all other symbols, with ties broken by position, so no match spans two texts.
"""

import numpy as np

from tallyhouse.llm.batches import concat_ranges, find_run_starts

KEY_BITS = 63


def sort_suffixes(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by prefix doubling, either fully or by their first ``depth`` symbols.

    Returns the suffix array and the rank of the suffix at each position. Suffixes that are still
    tied at ``depth`` share the lowest rank in their group.
    """
    num_symbols = len(symbols)
    depth = depth or num_symbols
    index_bits = num_symbols.bit_length()
    keys, sorted_depth = _pack_prefixes(symbols, min(depth, 8), KEY_BITS - index_bits)
    suffix_array, keys = _stable_sort_with_indices(keys, index_bits)
    rank = np.empty(num_symbols, np.int64)

    terminators = np.flatnonzero(symbols == 0)
    suffix_lengths = np.repeat(
        terminators, np.diff(terminators, prepend=-1)
    ) - np.arange(num_symbols)
    is_group_start = suffix_lengths[suffix_array] < sorted_depth
    rows = np.arange(num_symbols)
    starts = suffix_array
    while True:
        is_group_start[1:] |= keys[1:] != keys[:-1]
        is_group_start[:1] = True
        rank[starts] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if sorted_depth >= depth or not len(tied):
            return suffix_array, rank

        rows, starts = rows[tied], starts[tied]
        step = min(sorted_depth, depth - sorted_depth)
        keys = np.cumsum(is_group_start[tied]) << index_bits | rank[starts + step]
        permutation, keys = _stable_sort_with_indices(keys, index_bits)
        suffix_array[rows] = starts = starts[permutation]
        is_group_start = np.zeros(len(rows), bool)
        sorted_depth = sorted_depth + step


def lcp_from_bwt(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from a BWT, capping values at ``max_lcp``.

    Uses the breadth-first interval expansion of Beller et al., "Computing the longest common
    prefix array based on the Burrows-Wheeler transform" (2013). Suffixes that share a prefix of
    ``n`` symbols form an interval. Extending it backwards by each symbol in its BWT range gives
    the intervals for ``n + 1`` symbols. If one ends at a boundary that no shorter prefix has set,
    the LCP there is ``n``, and only those intervals are extended further. Values are found in
    ascending order, so the search stops at ``max_lcp`` and all remaining entries keep that value.
    """
    num_symbols = len(bwt)
    index_bits = num_symbols.bit_length()
    sort_order, first_symbols = _stable_sort_with_indices(
        bwt.astype(np.int64), index_bits
    )
    lf_mapping = np.empty(num_symbols, np.int64)
    lf_mapping[sort_order] = np.arange(num_symbols)
    # Dense-rank the first symbols of the sorted suffixes, giving each terminator its own rank.
    symbol_rank = np.cumsum(
        (np.diff(first_symbols, prepend=0) > 0) | (first_symbols == 0)
    )

    lcp = np.full(num_symbols + 1, max_lcp, np.int32)
    lcp[0] = 0
    starts = np.array([0])
    sizes = np.array([num_symbols])
    for length in range(max_lcp):
        if not len(starts):
            break
        parent = np.repeat(np.arange(len(starts)), sizes)
        rows = np.sort(parent << index_bits | lf_mapping[concat_ranges(starts, sizes)])
        rows &= (1 << index_bits) - 1
        run_starts = find_run_starts(parent, symbol_rank[rows])
        starts = rows[run_starts]
        sizes = np.diff(run_starts, append=len(rows))
        new_boundaries = np.flatnonzero(lcp[starts + sizes] == max_lcp)
        starts = starts[new_boundaries]
        sizes = sizes[new_boundaries]
        lcp[starts + sizes] = length
    return lcp[:num_symbols]


def mark_repeat_starts(
    symbols: np.ndarray, is_duplicated: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the start positions of ``length``-symbol substrings that occur at least twice.

    ``is_duplicated`` flags the symbols of texts that represent several exact duplicates and so count
    twice. The mask is not meaningful fewer than ``length`` symbols before the end of such a text.
    """
    suffix_array, _ = sort_suffixes(symbols)
    lcp = lcp_from_bwt(symbols[suffix_array - 1], length)
    interval_starts = np.flatnonzero(lcp < length)
    occurrences = np.add.reduceat(1 + is_duplicated[suffix_array], interval_starts)
    is_repeat = np.empty(len(symbols), bool)
    is_repeat[suffix_array] = np.repeat(
        occurrences > 1, np.diff(interval_starts, append=len(symbols))
    )
    return is_repeat


def _pack_prefixes(
    symbols: np.ndarray, max_symbols: int, key_bits: int
) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into a ``key_bits`` key, zero-padded after its terminator."""
    symbol_bits = max(int(symbols.max(initial=0)).bit_length(), 1)
    prefix_length = max(min(key_bits // symbol_bits, max_symbols), 1)
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(len(symbols), np.int64)
    in_text = np.ones(len(symbols), bool)
    for offset in range(prefix_length):
        next_symbols = padded[offset : offset + len(symbols)]
        in_text &= next_symbols != 0
        keys <<= symbol_bits
        keys |= next_symbols * in_text
    return keys, prefix_length


def _stable_sort_with_indices(
    keys: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable ``argsort`` and the sorted keys.

    Uses a faster plain sort when a key and its index fit in one 64-bit integer.
    """
    if int(keys.max(initial=0)).bit_length() + index_bits > KEY_BITS:
        indices = np.argsort(keys, kind="stable")
        return indices, keys[indices]
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits
