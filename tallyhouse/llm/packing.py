"""Best-two-fit bin packing of token chunks (pieces) into training sequences.

Implements Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). Pieces of
equal length are interchangeable, so the algorithm needs only a length histogram, whose size depends
on the sequence capacity rather than the corpus size. It produces layouts, each a list of lengths
and the number of sequences that use it. Each piece is then assigned a slot by its rank among pieces
of the same length, so the result matches a single sequential pass over the whole corpus.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.tables import materialize
from tallyhouse.operators.grouping import union_by_name

SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


class SequenceLayout(NamedTuple):
    """Piece ``lengths``, longest first, and the number of ``sequences`` packed with them."""

    lengths: list[int]
    sequences: int


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to rows of ``doc_id, piece, length``.

    Existing columns with those two names are replaced; all others are preserved. Every row,
    including duplicates, gets its own slot, and sequences are filled contiguously from offset 0.
    Pieces of equal length are assigned in order of a hash of ``doc_id, piece``, with ties broken by
    those columns. Empty input produces no sequences. Raises ``ValueError`` if any length is null,
    less than 1 or greater than ``capacity``.
    """
    spark = pieces.sparkSession
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            "length",
            pmod(xxhash64("doc_id", "piece"), lit(num_salts)).cast("int").alias("salt"),
        )
    )
    bucket_counts = materialize(salted_pieces.groupBy("length", "salt").count())
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(bucket_counts.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = spark.createDataFrame(_build_slot_table(best_two_fit(histogram, capacity)))
    with_slots = _rank_within_length(salted_pieces, bucket_counts, num_salts).join(
        broadcast(slots), "length"
    )
    return with_slots.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces into ``sequence_id, ids, offsets, doc_ids``, one row per sequence."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.offset").alias("offsets"),
            col("parts.doc_id").alias("doc_ids"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[SequenceLayout]:
    """Yield sequence layouts for a histogram of piece lengths.

    Each sequence is filled greedily with the longest piece that fits. If it holds more than one
    piece, the shortest is replaced by the best-fitting pair of unpacked pieces when that uses more
    capacity. A layout repeats until one of its lengths runs low, so it is computed only once.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        greedy = selected = _greedy_fill(remaining, capacity)
        if len(greedy) > 1:
            *prefix, shortest = greedy
            available = remaining - np.bincount(prefix, minlength=capacity + 1)
            pair = _find_best_fit_pair(available, capacity - sum(prefix))
            if sum(pair) > shortest:
                selected = prefix + pair

        required, used = Counter(greedy) | Counter(selected), Counter(selected)
        num_sequences = 1 + min(
            (remaining[length] - required[length]) // count
            for length, count in used.items()
        )
        for length, count in used.items():
            remaining[length] -= count * num_sequences
        yield SequenceLayout(selected, int(num_sequences))


def _greedy_fill(remaining: np.ndarray, capacity: int) -> list[int]:
    lengths = []
    free_space = capacity
    max_length = capacity
    while len(
        candidates := np.flatnonzero(remaining[: min(free_space, max_length) + 1])
    ):
        length = int(candidates[-1])
        count = min(int(remaining[length]), free_space // length)
        lengths += [length] * count
        free_space = free_space - length * count
        max_length = length - 1
    return lengths


def _find_best_fit_pair(available: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths that best fill ``free_space``, the most uneven on ties."""
    lengths = np.repeat(np.arange(free_space), np.minimum(available[:free_space], 2))
    pair_indices = (
        np.minimum(
            np.searchsorted(lengths, free_space - lengths, "right"),
            np.arange(len(lengths)),
        )
        - 1
    )
    sums = np.where(pair_indices >= 0, lengths + lengths[pair_indices], 0)
    if not sums.any():
        return []
    best_index = np.flatnonzero(sums == sums.max())[-1]
    return [int(lengths[best_index]), int(lengths[pair_indices[best_index]])]


def _build_slot_table(layouts: Iterable[SequenceLayout]) -> pa.Table:
    """Build a lookup table of the rank range and start position for each length in each layout.

    Every layout nearly exhausts some length, so the table size is bounded by the capacity alone.
    """
    rows, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, count in Counter(layout.lengths).items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * layout.sequences,
            )
            slot = length, first_rank, next_rank[length], count, sequence_id, offset
            rows.append(dict(zip(SLOT_FIELDS, slot)))
            offset += length * count
        sequence_id += layout.sequences
    return pa.Table.from_pylist(
        rows, pa.schema((name, pa.int64()) for name in SLOT_FIELDS)
    )


def _rank_within_length(
    salted_pieces: DataFrame, bucket_counts: DataFrame, num_salts: int
) -> DataFrame:
    """Assign a zero-based rank to the rows of each length.

    The salt is used as the partition id, which spreads common lengths evenly across tasks. Each
    (length, salt) bucket starts with an offset row holding the row count of that length's preceding
    buckets.
    """
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_offsets = bucket_counts.select(
        "length", "salt", (running_count - col("count")).alias("step")
    )
    partitioned = union_by_name(
        salted_pieces.withColumn("step", lit(1)), bucket_offsets
    ).repartitionById(num_salts, "salt")
    is_piece = col("row").isNotNull()
    bucket_window = Window.partitionBy("salt", "length").orderBy(
        is_piece, "row.doc_id", "row.piece"
    )
    row_number = F.sum("step").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn("rank", row_number - 1).filter(is_piece)
