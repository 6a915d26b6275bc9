"""Near-duplicate detection and removal using a Jaccard self-join on word shingles.

Documents with identical shingle sets are deduplicated first. Chosen Path search then groups the
sets into candidate groups (``family``). Exact similarities are computed within each group, so no
match relies on an estimate. Comparisons run in tiles (pairs of blocks) of bounded size, and each
tile returns one row per matched set: its match count and one set it is connected to.

A group too large for one tile is split into a core, whose members need no pairwise comparison, and
a fringe, whose blocks are compared with all blocks. When match counts are needed, the core contains
the sets within half the maximum distance of the group's centroid (its majority shingles). Jaccard
distance is a metric, so these sets all match each other. When only cluster membership is needed and
that leaves a large fringe, the core is instead the largest connected component found by randomly
partitioning the group twice and comparing within each block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Batches,
    find_group_offsets,
    split_batches,
    split_batches_by_group,
)
from tallyhouse.llm.chosen_path import SKETCH_BITS, SearchPlan, find_candidate_links
from tallyhouse.llm.shingles import (
    label_components,
    pairwise_jaccard,
    minhash_signature,
    build_shingle_sets,
)
from tallyhouse.llm.tables import (
    hint_shuffle_join,
    doc_key,
    materialize,
    sanitized_text,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.grouping import union_by_name, top_n_per_group
from tallyhouse.operators.joins import broadcast_if_small, skew_join

MAX_BATCH_BYTES = 1 << 20
# Number of members sampled to compute a group's centroid. Affects performance only, not results.
CONSENSUS_SAMPLE_SIZE = 15
# Up to this many fringe blocks, comparing with all blocks is cheaper than finding a better core.
NARROW_FRINGE = 8
TILE_KEYS = ["family", "left_block", "right_block"]

# Adds an ``in_core`` column to the members of large candidate groups.
Marker = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents by the Jaccard similarity of their lowercased word shingle sets.

    A text shorter than one shingle matches only texts with the same words. Null, empty and blank
    texts are duplicates of each other, as are repeated rows. The threshold is inclusive, and texts
    are never truncated. Extra columns are ignored, and empty input produces empty output.

    Attributes:
        threshold: Minimum Jaccard similarity for a match.
        words: Number of words per shingle.
        recall: Minimum probability of finding a pair at the threshold; higher for closer pairs.
        bucket_size: Maximum number of sets in a bucket searched by brute force rather than split.
        block_size: Approximate maximum number of sets per block of a candidate group.
        block_shingles: Approximate maximum number of shingles per block of a candidate group.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    bucket_size: int = 2048
    block_size: int = 1024
    block_shingles: int = 500_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, class_id, n_links, n_copies`` for each input row.

        A class is a connected component of the match graph, identified by its smallest ``doc_id``.
        ``n_links`` counts the other rows that meet the similarity threshold, and ``n_copies``
        counts those with an identical shingle set.
        """
        signatures, distinct_sets, matches = self._join(docs, self._core_around_centre)
        set_stats = distinct_sets.join(matches, "id", "left").selectExpr(
            "fingerprint",
            "coalesce(leader, id).doc.doc_id AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "copies - 1 AS n_copies",
        )
        doc_fingerprints = signatures.select("id.doc.doc_id", "fingerprint")
        return skew_join(doc_fingerprints, set_stats, ["fingerprint"]).drop(
            "fingerprint"
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the full row with the smallest id in each class."""
        _, distinct_sets, matches = self._join(docs, self._core_of_one_class)
        canonical_ids = distinct_sets.select("id").join(
            matches.filter("id != leader"), "id", "left_anti"
        )
        keyed_docs = docs.select(_doc_id_sort_key(docs), struct("*").alias("row"))
        canonical_docs = keyed_docs.join(
            hint_shuffle_join(canonical_ids), "id", "left_semi"
        )
        return canonical_docs.dropDuplicates(["id"]).select("row.*")

    def _join(
        self, docs: DataFrame, mark_core: Marker
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return document signatures, distinct sets, and ``id, leader, links`` for matched sets."""
        plan = SearchPlan.of(self.threshold, self.recall)
        texts = docs.select(_doc_id_sort_key(docs), sanitized_text(docs).alias("text"))
        id_field = f"id {texts.schema['id'].dataType.simpleString()}"
        schema = (
            f"{id_field}, fingerprint binary, shingles long, samples binary, bits long"
        )
        signatures = materialize(texts.mapInArrow(self._describe, schema))
        signature_aggs = [
            first(name).alias(name) for name in ("shingles", "samples", "bits")
        ]
        by_fingerprint = signatures.groupBy("fingerprint")
        distinct_sets = materialize(
            by_fingerprint.agg(
                F.min("id").alias("id"), count("*").alias("copies"), *signature_aggs
            )
        )

        candidate_groups = connected_components(
            find_candidate_links(distinct_sets, plan, self.bucket_size)
        )
        verified_edges = self._verified(
            self._members(candidate_groups, distinct_sets, texts), mark_core
        )
        match_counts = verified_edges.groupBy("node").agg(F.sum("links").alias("links"))
        matches = connected_components(verified_edges).join(match_counts, "node")
        return (
            signatures,
            distinct_sets,
            matches.selectExpr("node AS id", "component AS leader", "links"),
        )

    def _describe(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], self.words)
            signatures = np.stack(
                [minhash_signature(shingles) for shingles in shingle_sets]
            )
            sketch_bits = np.packbits(signatures[:, :SKETCH_BITS] >> 31, axis=1)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "shingles": [len(shingles) for shingles in shingle_sets],
                    "samples": [signature.tobytes() for signature in signatures],
                    "bits": sketch_bits.view(np.int64).ravel(),
                }
            )

    def _blocks(self, counted: Column) -> Column:
        """Return the number of blocks needed for the group members where ``counted`` is true."""
        blocks_by_shingles = F.sum(when(counted, col("shingles"))) / self.block_shingles
        return ceil(greatest(count_if(counted) / self.block_size, blocks_by_shingles))

    def _members(
        self, candidate_groups: DataFrame, distinct_sets: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return each group's sets with their text and a ``large`` flag for multi-block groups."""
        assignments = candidate_groups.selectExpr(
            "node AS id", "xxhash64(component) AS family"
        )
        members = materialize(
            assignments.join(distinct_sets.select("id", "copies", "shingles"), "id")
        )
        size_flags = members.groupBy("family").agg(
            (self._blocks(lit(True)) > 1).alias("large")
        )
        flagged_members = hint_shuffle_join(skew_join(members, size_flags, ["family"]))
        return materialize(texts.join(flagged_members, "id").dropDuplicates(["id"]))

    def _verified(self, members: DataFrame, mark_core: Marker) -> DataFrame:
        """Return ``node, neighbour, links`` edges spanning each class, with partial match counts."""
        small_groups = members.filter("NOT large")
        large_groups = members.filter("large")
        single_block_pairs = small_groups.withColumns(
            {"block": lit(0), "other": lit(0)}
        )
        if large_groups.isEmpty():
            return self._compared(single_block_pairs)

        flagged_members = mark_core(large_groups)
        in_core = col("in_core")
        group_layouts = flagged_members.groupBy("family").agg(
            self._blocks(~in_core).alias("fringe"),
            self._blocks(in_core).alias("core"),
            F.sum(when(in_core, col("copies"))).alias("core_copies"),
            F.min(when(in_core, col("id"))).alias("hub"),
        )
        with_layout = skew_join(
            flagged_members, broadcast_if_small(materialize(group_layouts)), ["family"]
        )
        # Fringe blocks are numbered first. Core blocks are compared only with fringe blocks.
        fringe_block_pairs = with_layout.filter("fringe > 0").selectExpr(
            "*",
            "IF(in_core, fringe + pmod(xxhash64(id), core), pmod(xxhash64(id), fringe)) AS block",
            "explode(sequence(0, IF(in_core, fringe, fringe + core) - 1)) AS other",
        )
        core_edges = with_layout.filter(in_core).selectExpr(
            "id", "hub", "core_copies - copies AS n"
        )
        return self._compared(
            union_by_name(single_block_pairs, fringe_block_pairs)
        ).union(materialize(core_edges))

    def _compared(self, meetings: DataFrame) -> DataFrame:
        schema = meetings.selectExpr(
            "id AS node", "id AS neighbour", "copies AS links"
        ).schema
        return materialize(_as_tiles(meetings).mapInArrow(self._verify, schema))

    def _core_of_one_class(self, large_groups: DataFrame) -> DataFrame:
        flagged_members = self._core_around_centre(large_groups)
        fringe_sizes = flagged_members.groupBy("family").agg(
            self._blocks(~col("in_core")).alias("blocks")
        )
        all_fringes_small = (
            fringe_sizes.filter(col("blocks") > NARROW_FRINGE).count() == 0
        )
        return (
            flagged_members if all_fringes_small else self._connected_core(large_groups)
        )

    def _connected_core(self, large_groups: DataFrame) -> DataFrame:
        block_counts = materialize(
            large_groups.groupBy("family").agg(self._blocks(lit(True)).alias("blocks"))
        )
        block_ids_sql = "array(pmod(xxhash64(id, 1), blocks), blocks + pmod(xxhash64(id, 2), blocks))"
        with_block_counts = skew_join(
            large_groups, broadcast_if_small(block_counts), ["family"]
        )
        tiles = with_block_counts.withColumn("block", explode(expr(block_ids_sql)))
        components = connected_components(
            self._compared(tiles.withColumn("other", col("block")))
        )
        with_component = materialize(
            large_groups.select("id", "family").join(components, expr("id = node"))
        )
        largest_components = with_component.groupBy("family").agg(
            F.max(struct("size", "component")).alias("best")
        )
        core = skew_join(with_component, largest_components, ["family"]).filter(
            "component = best.component"
        )
        flagged_members = large_groups.join(
            hint_shuffle_join(core.selectExpr("id", "true AS in_core")), "id", "left"
        )
        return materialize(flagged_members.fillna({"in_core": False}))

    def _core_around_centre(self, large_groups: DataFrame) -> DataFrame:
        hashed_members = large_groups.select(
            "family", "text", xxhash64("id").alias("lot")
        )
        sample = top_n_per_group(
            hashed_members, ["family"], ["lot"], CONSENSUS_SAMPLE_SIZE, "rank"
        )
        sorted_sample = sample.repartition("family").sortWithinPartitions("family")
        centroids = materialize(
            sorted_sample.mapInArrow(self._centres, "family long, centre binary")
        )
        schema = large_groups.withColumn("in_core", lit(True)).schema
        return materialize(
            skew_join(large_groups, centroids, ["family"]).mapInArrow(
                self._mark_core, schema
            )
        )

    def _centres(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_group(
            batches, ["family"], "text", MAX_BATCH_BYTES
        ):
            shingle_sets, offsets = build_shingle_sets(
                batch["text"], self.words
            ), find_group_offsets(batch, ["family"])
            centroids = [
                _majority_shingles(shingle_sets[start:end]).tobytes()
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                {"family": batch["family"].take(offsets[:-1]), "centre": centroids}
            )

    def _mark_core(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            centroids = (
                np.frombuffer(centroid, np.uint64)
                for centroid in batch["centre"].to_pylist()
            )
            in_core = [
                pairwise_jaccard(pair, slice(1), slice(1, 2)).item()
                >= (1 + self.threshold) / 2
                for pair in zip(
                    build_shingle_sets(batch["text"], self.words), centroids
                )
            ]
            yield batch.drop_columns("centre").append_column(
                "in_core", pa.array(in_core)
            )

    def _verify(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_group(
            batches, TILE_KEYS, "text", MAX_BATCH_BYTES
        ):
            shingle_sets = [
                shingles
                for chunk in split_batches([batch], "text", MAX_BATCH_BYTES)
                for shingles in build_shingle_sets(chunk["text"], self.words)
            ]
            copies = batch["copies"].to_numpy()
            on_right = batch["on_right"].to_numpy(zero_copy_only=False)
            is_same_block = (
                batch["left_block"].to_numpy() == batch["right_block"].to_numpy()
            )
            match_counts = np.zeros(len(batch), np.int64)
            roots = np.arange(len(batch))
            for start, end in pairwise(find_group_offsets(batch, TILE_KEYS)):
                split_index = (
                    None
                    if is_same_block[start]
                    else np.count_nonzero(~on_right[start:end])
                )
                adjacency = self._similar(shingle_sets[start:end], split_index)
                match_counts[start:end] = [
                    copies[start:end][neighbours].sum() for neighbours in adjacency
                ]
                roots[start:end] = start + _find_component_roots(adjacency)

            ids = batch["id"]
            matched_indices = np.flatnonzero(match_counts)
            edges = {
                "node": ids.take(matched_indices),
                "neighbour": ids.take(roots[matched_indices]),
            }
            yield pa.record_batch({**edges, "links": match_counts[matched_indices]})

    def _similar(
        self, shingle_sets: list[np.ndarray], split_index: int | None
    ) -> np.ndarray:
        """Return the match adjacency matrix, comparing only across ``split_index`` if given."""
        left = slice(None, split_index)
        right = slice(split_index, None)
        adjacency = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
        adjacency[left, right] = (
            pairwise_jaccard(shingle_sets, left, right) >= self.threshold
        )
        np.fill_diagonal(adjacency, False)
        return adjacency | adjacency.T


def _doc_id_sort_key(docs: DataFrame) -> Column:
    """Build a sort key that orders documents by ``doc_id``, nulls last."""
    is_null_id = docs["doc_id"].isNull().alias("unnamed")
    return struct(is_null_id, doc_key(docs).alias("doc")).alias("id")


def _as_tiles(meetings: DataFrame) -> DataFrame:
    """Repartition and sort rows to co-locate the members of each ``block``, ``other`` pair."""
    tiles = meetings.selectExpr(
        "family",
        "least(block, other) AS left_block",
        "greatest(block, other) AS right_block",
        "block > other AS on_right",
        "id",
        "copies",
        "text",
    )
    return tiles.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "on_right", "id"
    )


def _majority_shingles(shingle_sets: list[np.ndarray]) -> np.ndarray:
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    return label_components(
        len(adjacency), lambda node, candidates: adjacency[node, candidates]
    )
