"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

An index of a large corpus does not fit in one task, so windows are partitioned by anchor. Identical
windows always have the same anchor (see ``anchors``):

1. Split each text into fragments, keeping only their location, anchor and digest.
2. Drop fragments whose anchor occurs only once, since they contain no repeats. Deduplicate the
   rest and flag those with copies, so a passage with a billion copies is indexed once.
3. Shuffle the distinct fragments into shards by anchor. Interval expansion on each shard's
   Burrows-Wheeler transform finds the windows that occur at least twice (see ``suffixes``).
4. Reprocess hot anchors, such as common phrases with too many distinct fragments for one shard,
   recursively with wider anchors. At the maximum width, the anchor is the window itself.

Fragments are treated as equal if both their 64-bit anchors and 64-bit digests match; all other
comparisons are byte by byte.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from tallyhouse.llm.anchors import extract_fragments
from tallyhouse.llm.arrays import extent, group_overlapping_spans
from tallyhouse.llm.batches import (
    Batches,
    sizes_to_offsets,
    split_batches,
    to_byte_buffers,
    split_batches_by_group,
)
from tallyhouse.llm.suffixes import mark_repeat_starts
from tallyhouse.llm.tables import doc_key, materialize
from tallyhouse.operators.joins import semi_join_filter, broadcast_if_small, skew_join

SHARD_BYTES = 1 << 18
MAX_BATCH_BYTES = 1 << 20
FRAGMENT_KEYS = ["anchor", "digest"]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_variants: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Text is processed as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within one document; matches never cross document boundaries. Returns
    ``doc_id, n_bytes, spans, kept`` for each row, where ``spans`` holds the maximal removed ranges
    as ``start, end`` and ``kept`` holds the remaining bytes, which may split a multi-byte character.
    Null text is treated as empty. Duplicate rows count as repeats of each other. Long text is never
    truncated, extra columns are ignored, and empty input returns no rows.

    ``max_variants`` is the maximum number of distinct fragments per anchor in a shard. It bounds
    task memory and does not affect the result.
    """
    data = coalesce(docs["text"].cast("binary"), lit(b"")).alias("data")
    texts = docs.select(doc_key(docs).alias("owner"), data, lit(False).alias("copied"))
    widths = sorted({-(-min_bytes // 4), min_bytes - min_bytes // 12, min_bytes})
    repeated_spans = _find_repeated_spans(texts, min_bytes, widths, max_variants)

    # Pad each span by one byte so that adjacent spans are merged too.
    padded = sort_array(collect_set(struct("start", (col("end") + 1).alias("end"))))

    def merge_and_unpad(group: Column) -> Column:
        return extent(group).withField("end", extent(group)["end"] - 1)

    merged_spans = transform(group_overlapping_spans(padded), merge_and_unpad).alias(
        "spans"
    )
    with_spans = texts.join(
        materialize(repeated_spans.groupBy("owner").agg(merged_spans)), "owner", "left"
    ).selectExpr(
        "owner.doc_id",
        "bigint(length(data)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        "data AS kept",
    )
    return with_spans.mapInArrow(_remove_spans, with_spans.schema)


def _find_repeated_spans(
    texts: DataFrame, window_size: int, widths: Sequence[int], max_variants: int
) -> DataFrame:
    """Return the repeated spans in ``owner, data, copied`` rows as ``owner, start, end``."""
    width, *remaining_widths = widths
    all_occurrences = materialize(_find_fragment_occurrences(texts, window_size, width))
    anchor_counts = all_occurrences.groupBy("anchor").agg(
        expr("sum(sites * IF(copied, 2, 1)) AS n")
    )
    candidates = materialize(
        skew_join(
            all_occurrences, anchor_counts.filter("n > 1"), ["anchor"], "left_semi"
        )
    )
    fragments = materialize(_distinct_fragments(candidates, texts))

    variant_counts = fragments.groupBy("anchor").count()
    hot_anchors = materialize(
        variant_counts.filter(col("count") > max_variants).select("anchor")
    )
    if not remaining_widths or hot_anchors.isEmpty():
        fragment_spans = _search_shards(fragments, window_size)
    else:
        regular_fragments = skew_join(
            fragments, broadcast_if_small(hot_anchors), ["anchor"], "left_anti"
        )
        hot_fragments = fragments.transform(semi_join_filter(hot_anchors)).select(
            struct(*FRAGMENT_KEYS).alias("owner"), "data", "copied"
        )
        hot_spans = _find_repeated_spans(
            hot_fragments, window_size, remaining_widths, max_variants
        )
        fragment_spans = _search_shards(regular_fragments, window_size).union(
            hot_spans.select("owner.*", "start", "end")
        )

    occurrences = candidates.selectExpr(*FRAGMENT_KEYS, "owner", "start AS base")
    return skew_join(
        occurrences, materialize(fragment_spans), FRAGMENT_KEYS
    ).selectExpr("owner", "base + start AS start", "base + end AS end")


def _find_fragment_occurrences(
    texts: DataFrame, window_size: int, width: int
) -> DataFrame:
    def fingerprint_fragments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", MAX_BATCH_BYTES):
            data, offsets = to_byte_buffers(batch["data"])
            blocks = list(extract_fragments(data, offsets, window_size, width))
            if not blocks:
                continue
            row_indices, starts, sizes, anchors, sites = map(
                np.concatenate, zip(*blocks)
            )
            content, extents = data.tobytes(), zip(
                starts.tolist(), (starts + sizes).tolist()
            )
            digests = [
                xxhash.xxh3_64_intdigest(content[start:end]) for start, end in extents
            ]
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "owner": batch["owner"].take(row_indices),
                    "start": (starts - offsets[row_indices]).astype(np.int32),
                    "size": sizes.astype(np.int32),
                    "sites": sites.astype(np.int32),
                    "copied": batch["copied"].take(row_indices),
                }
            )

    owner_ddl = f"owner {texts.schema['owner'].dataType.simpleString()}"
    schema = f"anchor long, digest long, {owner_ddl}, start int, size int, sites int, copied boolean"
    return texts.mapInArrow(fingerprint_fragments, schema)


def _distinct_fragments(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate fragments and fetch the bytes of each from one of its occurrences."""
    representatives = occurrences.groupBy(*FRAGMENT_KEYS).agg(
        expr("min(struct(owner, start, size)) AS place"),
        expr("count(*) > 1 OR any(copied) AS copied"),
    )
    request = struct(*FRAGMENT_KEYS, "copied", "place.start", "place.size")
    requests_by_owner = representatives.groupBy("place.owner").agg(
        collect_list(request).alias("requests")
    )
    sources = (
        texts.drop("copied").join(requests_by_owner, "owner").dropDuplicates(["owner"])
    )
    return sources.select("data", inline("requests")).selectExpr(
        *FRAGMENT_KEYS, "copied", "substring(data, start + 1, size) AS data"
    )


def _search_shards(fragments: DataFrame, window_size: int) -> DataFrame:
    """Return the ``start, end`` spans of each fragment that are covered by repeated windows."""

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard in split_batches_by_group(batches, ["anchor"], "data", SHARD_BYTES):
            data, offsets = to_byte_buffers(shard["data"])
            symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
            sizes = np.diff(offsets) + 1
            offsets = sizes_to_offsets(sizes)
            has_copies = np.repeat(
                shard["copied"].to_numpy(zero_copy_only=False), sizes
            )
            in_bounds = np.arange(len(symbols)) < np.repeat(
                offsets[1:] - window_size, sizes
            )
            is_repeat_start = (
                mark_repeat_starts(symbols, has_copies, window_size) & in_bounds
            )

            starts, ends = (
                np.flatnonzero(np.diff(is_repeat_start, prepend=False)).reshape(-1, 2).T
            )
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    **{name: shard[name].take(row_indices) for name in FRAGMENT_KEYS},
                    "start": (starts - offsets[row_indices]).astype(np.int32),
                    "end": (ends - offsets[row_indices] + window_size - 1).astype(
                        np.int32
                    ),
                }
            )

    shards = fragments.repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(
        search_partition, "anchor long, digest long, start int, end int"
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "kept", MAX_BATCH_BYTES):
        deduplicated = []
        for data, spans in zip(batch["kept"].to_pylist(), batch["spans"].to_pylist()):
            keep_starts = [0, *(span["end"] for span in spans)]
            keep_ends = [*(span["start"] for span in spans), len(data)]
            deduplicated.append(
                b"".join(data[start:end] for start, end in zip(keep_starts, keep_ends))
            )
        yield batch.drop_columns("kept").append_column(
            "kept", pa.array(deduplicated, pa.binary())
        )
