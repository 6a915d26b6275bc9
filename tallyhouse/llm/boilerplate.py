"""Extract the main text of web pages by removing boilerplate repeated across a host.

Pages are tokenized into a stream of words and block markers. All occurrences of an n-gram are
adjacent in the stream's suffix array, so the distinct pages of a host that contain it can be
counted. Articles are also copied and quoted, so a second page alone does not make an n-gram
boilerplate. A block covered by repeated n-grams is removed if they occur on most pages, or if its
layout slot (tag path) holds mostly repeated text, as with a menu or ad that has many variants.

Each suffix array covers one shard of pages, but all decisions use counts aggregated across shards:

1. A host's pages are deduplicated by their dominant text, across all shards. A page that is
   recrawled with a different ad or timestamp therefore counts once.
2. Each shard emits its n-grams with their page counts, which are summed per host. N-grams from
   different shards are treated as equal if their 64-bit hashes match.
3. The totals identify the repeated words in each block, which are summed per host and slot.

Repetition cannot detect user comments, one-off ads, or anything on a single-page host. These are
removed from the remaining blocks when the page's markup identifies them. Of the candidate article
zones, whether marked as an article or not, the one with the most non-template text is kept.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    sort_array,
    xxhash64,
)

from tallyhouse.llm.anchors import mix64
from tallyhouse.llm.batches import (
    Batches,
    from_byte_buffers,
    sizes_to_offsets,
    split_batches,
    concat_ranges,
    to_byte_buffers,
    find_run_starts,
    split_batches_by_group,
)
from tallyhouse.llm.markup import Block, Zone, extract_text_blocks
from tallyhouse.llm.suffixes import sort_suffixes
from tallyhouse.llm.tables import hint_shuffle_join, materialize, sanitized_text
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.joins import broadcast_if_small, skew_join

MAX_BATCH_BYTES = 1 << 20
# Approximate n-gram limit per aggregation bucket. The minimum bucket count keeps all tasks busy.
NGRAMS_PER_BUCKET = 1 << 21
MIN_BUCKETS = 1024
# The hashes are larger than the text, so buckets are shuffled in several passes to limit disk use.
NUM_PASSES = 3
# With one flag per page, broadcasting this many shards takes tens of megabytes.
MAX_BROADCAST_SHARDS = 100_000
# Fraction of a page's words that makes up its dominant text.
DOMINANT_TEXT_SHARE = 0.8
# Per-word weight of each zone when selecting the article zone.
ZONE_WEIGHTS = {Zone.UNMARKED: 1, Zone.FRAMED: 1, Zone.MAIN: 1.5, Zone.ARTICLE: 2}
HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:]*)"


@dataclass(frozen=True)
class FrequencyThreshold:
    """Minimum fraction and number of distinct pages on which an n-gram must occur."""

    share: float
    pages: int


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the main text from ``page_id, url, html`` rows.

    Attributes:
        run_tokens: N-gram length in tokens. A block's start and end markers count as tokens.
        slot_share: A slot is boilerplate if this fraction of its words also occurs on another page.
        anywhere: Frequency threshold at which an n-gram is boilerplate in any other slot.
        in_article: Stricter threshold, and the only one applied inside a marked article.
        use_markup: Whether to use tags and class names in addition to repetition.
        shard_pages: Maximum number of pages per suffix array. Bounds task memory and does not
            affect the result.
        shard_bytes: The equivalent limit on bytes of HTML.
    """

    run_tokens: int = 5
    slot_share: float = 0.7
    anywhere: FrequencyThreshold = FrequencyThreshold(share=0.5, pages=3)
    in_article: FrequencyThreshold = FrequencyThreshold(share=0.8, pages=10)
    use_markup: bool = True
    shard_pages: int = 400
    shard_bytes: int = 8 << 20

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id, url, text, n_template_blocks, n_marked_blocks`` for each input row.

        ``text`` has one line per retained block. The counts are the blocks removed as template and
        the additional blocks removed based on markup. Null or empty HTML yields empty text, and
        pages without a host are grouped under one host. Pages with the same dominant text,
        including duplicate rows, count once, so copies never make an article look like a template.
        Pages are never truncated. Extra columns are ignored, and empty input returns no rows.
        """
        host = xxhash64(
            lower(regexp_extract(sanitized_text(pages, "url"), HOST_PATTERN, 1))
        ).alias("host")
        input_df = pages.select(
            "page_id", "url", host, sanitized_text(pages, "html").alias("html")
        )
        keys_ddl = "keys array<struct<host long, content binary, variant binary>>"
        parsed_df = input_df.mapInArrow(
            self._parse, f"pages binary, n_tokens long, {keys_ddl}"
        )
        shards_df = materialize(
            parsed_df.withColumn("shard", monotonically_increasing_id())
        )

        page_stats_df = materialize(_count_distinct_pages(shards_df))
        contents_df = shards_df.select("shard", "pages")
        slots_ddl = "slots array<struct<slot long, repeated long, words long>>"
        coverage_df = materialize(
            _join_to_shards(
                contents_df,
                page_stats_df,
                self._repeated_runs(shards_df, page_stats_df),
            ).mapInArrow(
                self._cover,
                f"shard long, if_stock binary, otherwise binary, {slots_ddl}",
            )
        )
        flagged_df = _join_to_shards(
            contents_df, coverage_df.drop("slots"), self._stock_slots(coverage_df)
        )
        page_ddl = input_df.select("page_id", "url").schema.toDDL()
        counts_ddl = "n_template_blocks long, n_marked_blocks long"
        return flagged_df.mapInArrow(
            self._clean, f"{page_ddl}, text string, {counts_ddl}"
        )

    def _repeated_runs(
        self, shards_df: DataFrame, page_stats_df: DataFrame
    ) -> DataFrame:
        """Collect the ``repeats`` produced by ``_aggregate_ngram_counts`` for each ``shard``."""
        n_tokens = shards_df.agg(F.sum("n_tokens")).first()[0] or 0
        n_buckets = max(n_tokens // NGRAMS_PER_BUCKET, MIN_BUCKETS)
        counted_df = broadcast_if_small(
            page_stats_df.select("shard", "counted"), MAX_BROADCAST_SHARDS
        )
        contents_df = shards_df.select("shard", "pages").join(counted_df, "shard")

        def run_pass(pass_index: int) -> DataFrame:
            partial_counts_df = contents_df.mapInArrow(
                partial(self._report_runs, n_buckets, pass_index),
                "bucket long, shard long, first long, digests binary, counts binary",
            )
            partitioned_df = partial_counts_df.repartition(
                "bucket"
            ).sortWithinPartitions("bucket")
            return materialize(
                partitioned_df.mapInArrow(
                    _aggregate_ngram_counts, "shard long, repeats binary"
                )
            )

        repeats_df = union_by_name(*map(run_pass, range(NUM_PASSES)))
        return repeats_df.groupBy("shard").agg(collect_list("repeats").alias("repeats"))

    def _stock_slots(self, coverage_df: DataFrame) -> DataFrame:
        """Collect each shard's boilerplate (``stock``) slots, which are mostly repeated host-wide."""
        slots_df = coverage_df.select("shard", inline("slots"))
        is_boilerplate = F.sum("repeated") >= self.slot_share * F.sum("words")
        boilerplate_df = (
            slots_df.groupBy("slot")
            .agg(is_boilerplate.alias("is_stock"))
            .filter("is_stock")
        )
        matched_df = skew_join(slots_df, boilerplate_df, ["slot"], "left_semi")
        return matched_df.groupBy("shard").agg(collect_list("slot").alias("stock"))

    def _parse(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", self.shard_bytes):
            for start in range(0, len(batch), self.shard_pages):
                yield _serialize_shard(
                    batch.slice(start, self.shard_pages).sort_by("host")
                )

    def _report_runs(
        self, n_buckets: int, pass_index: int, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        """Emit n-gram counts per shard and bucket in this pass, starting at n-gram id ``first``."""
        for row, shard in _deserialize_shards(batches):
            ngrams = _build_ngram_index(
                shard, _flatten_flags(row["counted"]), self.run_tokens
            )
            bucket_ids = ((ngrams.digests >> 32) * n_buckets >> 32).astype(np.int64)
            starts = find_run_starts(bucket_ids)
            offsets = np.append(starts, len(bucket_ids))
            partial_counts = {
                "bucket": bucket_ids[starts],
                "shard": pa.repeat(row["shard"][0], len(starts)),
                "first": starts,
                "digests": from_byte_buffers(ngrams.digests, offsets),
                "counts": from_byte_buffers(ngrams.counts, offsets),
            }
            yield pa.record_batch(partial_counts).filter(
                bucket_ids[starts] % NUM_PASSES == pass_index
            )

    def _cover(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for row, shard in _deserialize_shards(batches):
            yield self._cover_shard(row, shard)

    def _cover_shard(self, row: pa.RecordBatch, shard: "_Shard") -> pa.RecordBatch:
        """Flag blocks covered by repeated n-grams: fully inside an article, over half elsewhere.

        The boilerplate slots are not known yet, so each block gets a flag for both cases.
        """
        is_counted = _flatten_flags(row["counted"])
        host_page_counts = row["voters"].flatten().to_numpy()
        ngrams = _build_ngram_index(shard, is_counted, self.run_tokens)
        ngram_ids, totals = _decode_repeats(row["repeats"].flatten())
        pages_per_ngram = np.ones(len(ngrams.digests), np.int64)
        pages_per_ngram[ngram_ids] = totals
        support = np.zeros(len(ngrams.page_at), np.int64)
        support[ngrams.places] = pages_per_ngram[ngrams.numbers]

        def count_covered_words(threshold: FrequencyThreshold) -> np.ndarray:
            min_support = np.maximum(
                threshold.pages, np.ceil(threshold.share * host_page_counts)
            )
            is_frequent = (support >= min_support[ngrams.page_at]) & (
                host_page_counts > 1
            )[ngrams.page_at]
            is_covered = is_frequent.copy()
            for shift in range(1, self.run_tokens):
                is_covered[shift:] |= is_frequent[:-shift]
            prefix_sums = sizes_to_offsets(is_covered)
            return (
                prefix_sums[ngrams.first_word + ngrams.n_words]
                - prefix_sums[ngrams.first_word]
            )

        in_article = self._zones(shard) >= Zone.FRAMED
        is_article_template = count_covered_words(self.in_article) == ngrams.n_words

        def encode_mask(n_covered: np.ndarray) -> list[bytes]:
            return [
                np.where(
                    in_article, is_article_template, 2 * n_covered > ngrams.n_words
                ).tobytes()
            ]

        n_repeated = count_covered_words(FrequencyThreshold(share=0, pages=2))
        slots, slot_indices = np.unique(shard.slots, return_inverse=True)
        sums = (
            np.bincount(slot_indices, n * is_counted[shard.page_of])
            for n in (n_repeated, ngrams.n_words)
        )
        slot_repeats, slot_words = (values.astype(np.int64) for values in sums)
        return pa.record_batch(
            {
                "shard": row["shard"],
                "if_stock": encode_mask(n_repeated),
                "otherwise": encode_mask(count_covered_words(self.anywhere)),
                "slots": _to_single_list_array(
                    slot=slots, repeated=slot_repeats, words=slot_words
                ),
            }
        )

    def _clean(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for row, shard in _deserialize_shards(batches):
            in_boilerplate_slot = np.isin(
                shard.slots, row["stock"].flatten().to_numpy()
            )
            masks = [
                to_byte_buffers(row[name])[0].view(bool)
                for name in ("if_stock", "otherwise")
            ]
            yield self._clean_shard(
                shard, np.where(in_boilerplate_slot, *masks), host_wide=masks[1]
            )

    def _clean_shard(
        self, shard: "_Shard", is_template: np.ndarray, host_wide: np.ndarray
    ) -> pa.RecordBatch:
        pages, blocks, page_indices, _ = shard
        zones = self._zones(shard)
        n_words = pc.count_substring(blocks, " ").to_numpy() + 1

        def score_zones(is_removed: np.ndarray) -> np.ndarray:
            """Return the weighted count of remaining words per page and zone."""
            word_counts = np.zeros((len(pages), len(Zone)))
            np.add.at(word_counts, (page_indices, zones), n_words * ~is_removed)
            return word_counts * [ZONE_WEIGHTS.get(zone, 0) for zone in Zone]

        # A page sharing most of its text with only a few others is a near-duplicate, not template.
        remaining, baseline = (
            score_zones(mask).sum(axis=1) for mask in (is_template, host_wide)
        )
        is_template = np.where(
            (remaining < (1 - DOMINANT_TEXT_SHARE) * baseline)[page_indices],
            host_wide,
            is_template,
        )
        article_zones = score_zones(is_template).argmax(axis=1)
        keep_mask = ~is_template & (zones == article_zones[page_indices])

        def count_per_page(mask: np.ndarray) -> np.ndarray:
            return np.bincount(page_indices[mask], minlength=len(pages))

        main_blocks = pa.ListArray.from_arrays(
            sizes_to_offsets(count_per_page(keep_mask)), blocks.filter(keep_mask)
        )
        return pa.record_batch(
            {
                "page_id": pages["page_id"],
                "url": pages["url"],
                "text": pc.binary_join(main_blocks, "\n"),
                "n_template_blocks": count_per_page(is_template),
                "n_marked_blocks": count_per_page(~is_template & ~keep_mask),
            }
        )

    def _zones(self, shard: "_Shard") -> np.ndarray:
        zones = shard.pages["zones"].flatten().to_numpy()
        return zones if self.use_markup else np.full_like(zones, Zone.UNMARKED)


class _Shard(NamedTuple):
    """Parsed pages and their blocks. A block's slot is a hash of its host and tag path."""

    pages: pa.RecordBatch
    blocks: pa.Array
    page_of: np.ndarray
    slots: np.ndarray


class _NgramIndex(NamedTuple):
    """The distinct n-grams of a shard, sorted by bucket, with their page ``counts``.

    The n-gram with id ``numbers[i]`` starts at position ``places[i]`` in the token stream. The
    remaining fields describe that stream.
    """

    digests: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    numbers: np.ndarray
    page_at: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray


def _count_distinct_pages(shards_df: DataFrame) -> DataFrame:
    """Deduplicate each host's pages and return per-page arrays for each ``shard``.

    ``counted`` flags the canonical page of each duplicate group. ``voters`` is the number of
    distinct non-empty dominant texts on the page's host.
    """
    pages_df = shards_df.select("shard", posexplode("keys")).selectExpr(
        "col.host", "col.content", "struct(col.variant, shard, pos) AS page"
    )
    canonical_df = pages_df.groupBy("host", "content").agg(
        F.min("page").alias("original")
    )
    has_text = col("content") != lit(xxhash.xxh3_128_digest(b""))
    host_counts_df = canonical_df.groupBy("host").agg(
        count_if(has_text).alias("voters")
    )
    joined_df = skew_join(
        skew_join(pages_df, canonical_df, ["host", "content"]), host_counts_df, ["host"]
    )
    page_stats = expr("struct(page.pos, page = original AS counted, voters)")
    grouped_df = joined_df.groupBy("page.shard").agg(
        sort_array(collect_list(page_stats)).alias("facts")
    )
    return grouped_df.select("shard", "facts.counted", "facts.voters")


def _join_to_shards(shards_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    for other_df in other_dfs:
        shards_df = shards_df.join(hint_shuffle_join(other_df), "shard", "left")
    return shards_df


def _serialize_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Parse pages and serialize them into one shard row, which stays compressed across shuffles."""
    parsed_pages = [extract_text_blocks(html) for html in batch["html"].to_pylist()]
    texts = ["\n".join(block.text for block in page) for page in parsed_pages]
    paths = [[block.path for block in page] for page in parsed_pages]
    zones = [[block.zone for block in page] for page in parsed_pages]
    pages = pa.record_batch(
        {
            **{name: batch[name] for name in ("page_id", "url", "host")},
            "text": texts,
            "paths": pa.array(paths, pa.list_(pa.int64())),
            "zones": pa.array(zones, pa.list_(pa.int8())),
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5), use_threads=False)
    with pa.ipc.new_stream(sink, pages.schema, options=options) as writer:
        writer.write_batch(pages)
    return pa.record_batch(
        {
            "pages": [sink.getvalue().to_pybytes()],
            "n_tokens": [
                sum(text.count(" ") for text in texts) + 3 * sum(map(len, parsed_pages))
            ],
            "keys": _to_single_list_array(
                host=batch["host"],
                content=[
                    xxhash.xxh3_128_digest(_get_dominant_text(page).encode())
                    for page in parsed_pages
                ],
                variant=[
                    xxhash.xxh3_64_digest(
                        text.encode() + np.array(page_paths, "<i8").tobytes()
                    )
                    for text, page_paths in zip(texts, paths)
                ],
            ),
        }
    )


def _get_dominant_text(blocks: list[Block]) -> str:
    """Join a page's longest blocks until they exceed ``DOMINANT_TEXT_SHARE`` of its words."""
    texts = sorted((block.text for block in blocks), key=len, reverse=True)
    prefix_sums = list(accumulate((text.count(" ") + 1 for text in texts), initial=0))
    return "\n".join(
        texts[: bisect_right(prefix_sums, DOMINANT_TEXT_SHARE * prefix_sums[-1])]
    )


def _deserialize_shards(batches: Batches) -> Iterator[tuple[pa.RecordBatch, _Shard]]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        pages = pa.ipc.open_stream(row["pages"][0].as_py()).read_next_batch()
        lines = pc.split_pattern(pages["text"], "\n").flatten()
        page_indices = np.repeat(
            np.arange(len(pages)), pc.list_value_length(pages["zones"])
        )
        slots = (
            pages["host"].to_numpy()[page_indices] ^ pages["paths"].flatten().to_numpy()
        )
        yield row, _Shard(
            pages, lines.filter(pc.not_equal(lines, "")), page_indices, slots
        )


def _to_single_list_array(**fields) -> pa.Array:
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays([0, len(structs)], structs)


def _flatten_flags(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy(zero_copy_only=False)


def _build_ngram_index(
    shard: _Shard, is_counted: np.ndarray, ngram_size: int
) -> _NgramIndex:
    """Index each host's n-grams and count the deduplicated pages that contain each one."""
    tokens, token_hashes, word_starts, n_words = _build_token_stream(shard)
    is_page_end = tokens == 0
    n_prior_pages = np.cumsum(is_page_end) - is_page_end
    token_pages = np.unique(shard.page_of)[n_prior_pages]
    fits_in_page = (
        np.arange(len(tokens)) + ngram_size
        <= np.flatnonzero(is_page_end)[n_prior_pages]
    )
    suffix_array, ranks = sort_suffixes(tokens, ngram_size)
    positions = suffix_array[fits_in_page[suffix_array]]
    ranks = ranks[positions]
    page_indices = token_pages[positions]
    hosts = shard.pages["host"].to_numpy().view(np.uint64)[page_indices]

    # Equal n-grams stay in stream order, so occurrences on the same host or page are adjacent.
    host_starts = find_run_starts(ranks, hosts)
    page_starts = find_run_starts(ranks, page_indices)
    group_ids = np.repeat(
        np.arange(len(host_starts)), np.diff(host_starts, append=len(positions))
    )
    counts = np.bincount(
        group_ids[page_starts], is_counted[page_indices[page_starts]], len(host_starts)
    ).astype(np.uint32)

    digests = hosts[host_starts]
    ngram_starts = positions[host_starts]
    stream_hashes = token_hashes[tokens]
    for offset in range(ngram_size):
        digests = mix64(digests + stream_hashes[ngram_starts + offset])
    # The upper 32 bits determine the bucket. Pack the index below them, as sort beats ``argsort``.
    sort_keys = digests >> 32 << 32 | np.arange(len(digests), dtype=np.uint64)
    sort_order = (np.sort(sort_keys) & 0xFFFFFFFF).view(np.int64)
    ngram_ids = np.empty_like(sort_order)
    ngram_ids[sort_order] = np.arange(len(sort_order))
    stream_fields = token_pages, word_starts, n_words
    return _NgramIndex(
        digests[sort_order],
        counts[sort_order],
        positions,
        ngram_ids[group_ids],
        *stream_fields,
    )


def _aggregate_ngram_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum page counts across shards; ``repeats`` has the id and total of each multi-page n-gram."""
    for batch in split_batches_by_group(
        batches, ["bucket"], "digests", MAX_BATCH_BYTES
    ):
        digests, offsets = to_byte_buffers(batch["digests"])
        digests = digests.view(np.uint64)
        offsets = offsets // 8
        group_ids = pa.array(digests).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            group_ids, to_byte_buffers(batch["counts"])[0].view(np.uint32)
        )[group_ids]
        ngram_ids = concat_ranges(batch["first"].to_numpy(), np.diff(offsets))
        is_repeated = totals > 1
        sizes = np.diff(sizes_to_offsets(is_repeated)[offsets])
        repeats = _encode_repeats(
            ngram_ids[is_repeated],
            totals[is_repeated],
            sizes_to_offsets(sizes[sizes > 0]),
        )
        yield pa.record_batch(
            {"shard": batch["shard"].filter(sizes > 0), "repeats": repeats}
        )


def _encode_repeats(
    ngram_ids: np.ndarray, totals: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Pack ids with their totals, delta-encoding the ids in each segment for better compression."""
    deltas = np.diff(ngram_ids, prepend=0)
    deltas[offsets[:-1]] = ngram_ids[offsets[:-1]]
    return from_byte_buffers(
        np.column_stack([deltas, totals]).astype(np.uint32).ravel(), 2 * offsets
    )


def _decode_repeats(repeats: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffers(repeats)
    deltas, totals = data.view(np.uint32).reshape(-1, 2).T
    prefix_sums = sizes_to_offsets(deltas)
    offsets = offsets // 8
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        totals,
    )


def _build_token_stream(
    shard: _Shard,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode each block as its words between two slot markers, with a 0 after each page.

    Returns the tokens, a hash per token id that is consistent across shards, and each block's first
    word position and word count.
    """
    block_words = pc.split_pattern(shard.blocks, " ")
    words = block_words.flatten().dictionary_encode()
    n_words = pc.list_value_length(block_words).to_numpy()
    slots, slot_indices = np.unique(shard.slots, return_inverse=True)
    start_markers = len(words.dictionary) + 1 + 2 * slot_indices
    is_last_block = np.diff(shard.page_of, append=-1) != 0

    offsets = sizes_to_offsets(n_words + 2 + is_last_block)
    word_starts = offsets[:-1] + 1
    tokens = np.zeros(offsets[-1], np.int64)
    tokens[word_starts - 1] = start_markers
    tokens[concat_ranges(word_starts, n_words)] = words.indices.to_numpy() + 1
    tokens[word_starts + n_words] = start_markers + 1

    marker_seeds = mix64(slots.view(np.uint64))[:, None] + np.arange(2, dtype=np.uint64)
    hashes = [
        np.zeros(1, np.uint64),
        _hash_words(words.dictionary),
        mix64(marker_seeds.ravel()),
    ]
    return tokens, np.concatenate(hashes), word_starts, n_words


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash words by tabulation hashing: sum a well-mixed value for each (position, byte) pair."""
    data, offsets = to_byte_buffers(words)
    indexed_bytes = (
        concat_ranges(np.ones(len(words), np.int64), np.diff(offsets)) << 8 | data
    )
    return np.add.reduceat(
        mix64(mix64(mix64(indexed_bytes.view(np.uint64)))), offsets[:-1]
    )
