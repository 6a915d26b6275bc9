"""Task-local helpers for building and comparing sets of word shingles."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.anchors import mix64
from tallyhouse.llm.batches import find_run_starts

NUM_PERMUTATIONS = 128
MINHASH_DTYPE = np.dtype("<u4")
# Multiplying by an odd number permutes the 64-bit hashes; each multiplier gives one MinHash value.
HASH_MULTIPLIERS = np.array(
    [[xxhash.xxh64_intdigest(b"", n) | 1] for n in range(NUM_PERMUTATIONS)], np.uint64
)
SHINGLE_BATCH_SIZE = 512
MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased word n-grams.

    A text with fewer than ``shingle_size`` words, including an empty one, yields a single shingle.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.utf8_trim_whitespace(texts)))
    encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    offsets = word_lists.offsets.to_numpy()
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()],
        np.repeat(offsets[1:], shingle_size - 1),
        0,
    )
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])

    shingle_sets = []
    for text_idx, (word_start, word_end) in enumerate(pairwise(offsets.tolist())):
        start = word_start + text_idx * (shingle_size - 1)
        text_hashes = np.sort(
            hashes[start : start + max(word_end - word_start - shingle_size + 1, 1)]
        )
        shingle_sets.append(text_hashes[find_run_starts(text_hashes)])
    return shingle_sets


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a set's MinHash signature. The match rate of two estimates Jaccard similarity."""
    batch_minima = [
        (HASH_MULTIPLIERS * shingles[start : start + SHINGLE_BATCH_SIZE]).min(axis=1)
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE)
    ]
    return np.min(batch_minima, axis=0).astype(MINHASH_DTYPE)


def pairwise_jaccard(
    sets: Sequence[np.ndarray], rows: slice, columns: slice
) -> np.ndarray:
    """Compute the exact Jaccard similarity between ``sets[rows]`` and ``sets[columns]``.

    Entries that compare a set with itself are not meaningful.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles)
    doc_freqs = np.diff(find_run_starts(all_shingles[order]), append=len(order))
    # Only shingles in two or more sets affect intersections; each becomes an incidence matrix column.
    set_idx = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    shingle_idx = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersections = np.zeros((len(sizes[rows]), len(sizes[columns])))
    block_size = max(MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(doc_freqs), block_size):
        cells = slice(*np.searchsorted(shingle_idx, [start, start + block_size]))
        incidence = np.zeros(
            (len(sets), min(block_size, len(doc_freqs) - start)), np.float32
        )
        incidence[set_idx[cells], shingle_idx[cells] - start] = 1
        intersections += incidence[rows] @ incidence[columns].T
    return intersections / (sizes[rows, None] + sizes[columns] - intersections)


def label_components(
    num_nodes: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component.

    ``is_adjacent(node, candidates)`` is never called for nodes already known to be connected.
    """
    labels = np.arange(num_nodes)
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_adjacent(frontier.pop(), unvisited)
            if is_neighbor.any():
                labels[unvisited[is_neighbor]] = root
                frontier += unvisited[is_neighbor].tolist()
                unvisited = unvisited[~is_neighbor]
    return labels
