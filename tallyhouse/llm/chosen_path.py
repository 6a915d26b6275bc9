"""Candidate generation for the Chosen Path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each run
starts with all sets in one bucket. A bucket is split on a few MinHash samples: sets with the same
sample land in the same child bucket, which happens for a pair with probability equal to its
similarity. Small buckets are searched by brute force. Large buckets are split again, unless their
members are too similar for a split to separate them. The number of runs is derived from the target
recall, and all runs share the same Spark jobs.

Each bucket emits a spanning forest of its similar sets instead of all pairs, so the output stays
linear in the number of sets regardless of the size of a near-duplicate cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Batches,
    find_group_offsets,
    to_byte_buffers,
    split_batches_by_group,
)
from tallyhouse.llm.shingles import MINHASH_DTYPE, NUM_PERMUTATIONS, label_components
from tallyhouse.llm.tables import materialize
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.joins import broadcast_if_small, skew_join

SKETCH_BITS = 64
# A bucket that is still large after this many splits is emitted as one near-duplicate cluster.
MAX_DEPTH = 24
MAX_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SearchPlan:
    """Search parameters that reach the target recall for pairs at the similarity threshold.

    Attributes:
        branches: Samples drawn per split; enough for a pair's expected shared paths to grow.
        runs: Number of independent repetitions.
        min_agreement: Minimum matching samples for two sets in a small bucket to be candidates.
    """

    branches: int
    runs: int
    min_agreement: int

    @classmethod
    def of(cls, threshold: float, recall: float) -> "SearchPlan":
        """Derive a plan from the similarity threshold and target recall.

        At most half of the false negative budget goes to the agreement test, and the rest to the
        path search.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        branches = math.ceil(1.5 / threshold)
        agreement_pmf = [
            math.comb(NUM_PERMUTATIONS, n)
            * threshold**n
            * (1 - threshold) ** (NUM_PERMUTATIONS - n)
            for n in range(NUM_PERMUTATIONS + 1)
        ]
        min_agreement = sum(
            cdf <= (1 - recall) / 2 for cdf in accumulate(agreement_pmf)
        )
        miss_probs = [
            _extinction_probability(n / NUM_PERMUTATIONS, branches)
            for n in range(NUM_PERMUTATIONS + 1)
        ]
        for runs in range(1, NUM_PERMUTATIONS):
            hit_probs = [
                prob * (1 - miss_prob**runs)
                for prob, miss_prob in zip(agreement_pmf, miss_probs)
            ]
            if sum(hit_probs[min_agreement:]) >= recall:
                return cls(branches, runs, min_agreement)
        raise ValueError(
            f"a recall of {recall} is out of reach at a threshold of {threshold}"
        )


def find_candidate_links(
    sets_df: DataFrame, plan: SearchPlan, bucket_size: int
) -> DataFrame:
    """Return ``node, neighbour`` edges between similar sets, given ``id, samples, bits`` rows."""
    members_df = sets_df.withColumn("path", explode(sequence(lit(1), lit(plan.runs))))
    small_bucket_dfs, cluster_edge_dfs = [], []
    for depth in count(1):
        children_df = members_df.select("id", explode(_next_paths(plan)).alias("path"))
        sizes_df = children_df.groupBy("path").count().filter("count > 1")
        non_singleton_df = skew_join(children_df, sizes_df, ["path"])
        level_df = materialize(
            non_singleton_df.join(sets_df.select("id", "samples", "bits"), "id")
        )
        small_bucket_dfs.append(level_df.filter(col("count") <= bucket_size))
        large_buckets_df = level_df.filter(col("count") > bucket_size)
        if large_buckets_df.isEmpty():
            break

        is_cluster = (
            _estimate_mean_similarity() * NUM_PERMUTATIONS >= plan.min_agreement
        )
        bucket_flags_df = large_buckets_df.groupBy("path").agg(
            F.min("id").alias("neighbour"),
            (is_cluster | (depth == MAX_DEPTH)).alias("whole"),
        )
        flagged_df = skew_join(
            large_buckets_df, broadcast_if_small(materialize(bucket_flags_df)), ["path"]
        )
        cluster_edge_dfs.append(
            flagged_df.filter("whole").selectExpr("id AS node", "neighbour")
        )
        members_df = flagged_df.filter("NOT whole")
        if members_df.isEmpty():
            break
    return union_by_name(
        _brute_force_links(union_by_name(*small_bucket_dfs), plan.min_agreement),
        *cluster_edge_dfs,
    )


def _extinction_probability(similarity: float, branches: int) -> float:
    """Return the probability that a pair is separated on every path within ``MAX_DEPTH`` splits."""
    miss_prob = 0.0
    for _ in range(MAX_DEPTH):
        miss_prob = (1 - similarity * (1 - miss_prob)) ** branches
    return miss_prob


def _next_paths(plan: SearchPlan) -> Column:
    """Return a set's child bucket keys. The current path determines which samples are used."""

    def extend_path(branch: int) -> Column:
        sample_index = pmod(F.hash("path", lit(branch)), lit(NUM_PERMUTATIONS))
        sample = substring(
            "samples", sample_index * MINHASH_DTYPE.itemsize + 1, MINHASH_DTYPE.itemsize
        )
        return xxhash64("path", lit(branch), sample)

    return array(*map(extend_path, range(plan.branches)))


def _estimate_mean_similarity() -> Column:
    """Estimate a bucket's mean pairwise similarity from the bias of each sketch bit."""
    squared_biases = [
        f"pow(2 * sum(getbit(bits, {n})) / count(*) - 1, 2)" for n in range(SKETCH_BITS)
    ]
    return (
        expr(f"aggregate(array({', '.join(squared_biases)}), 0D, (a, b) -> a + b)")
        / SKETCH_BITS
    )


def _brute_force_links(members_df: DataFrame, min_agreement: int) -> DataFrame:
    def find_roots(sketches: np.ndarray) -> np.ndarray:
        def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
            matches = (sketches[other_indices] == sketches[index]).view(np.uint64)
            return np.bitwise_count(matches).sum(axis=1) >= min_agreement

        return label_components(len(sketches), is_similar)

    def search_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_group(
            batches, ["path"], "samples", MAX_BATCH_BYTES
        ):
            # One byte per sample is enough here: a collision can only add candidates.
            sketches = (
                to_byte_buffers(batch["samples"])[0][:: MINHASH_DTYPE.itemsize]
                .copy()
                .reshape(-1, NUM_PERMUTATIONS)
            )
            bucket_ranges = pairwise(find_group_offsets(batch, ["path"]))
            roots = np.concatenate(
                [
                    start + find_roots(sketches[start:end])
                    for start, end in bucket_ranges
                ]
            )
            non_roots = np.flatnonzero(roots != np.arange(len(batch)))
            ids = batch["id"]
            yield pa.record_batch(
                {"node": ids.take(non_roots), "neighbour": ids.take(roots[non_roots])}
            )

    partitioned_df = members_df.select("path", "id", "samples").repartition("path")
    schema = members_df.selectExpr("id AS node", "id AS neighbour").schema
    return partitioned_df.sortWithinPartitions("path", "id").mapInArrow(
        search_buckets, schema
    )
