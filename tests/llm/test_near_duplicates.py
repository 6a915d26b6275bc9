"""Tests for the Jaccard similarity join against an all-pairs comparison of synthetic documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.chosen_path import SearchPlan
from tallyhouse.llm.near_duplicates import JaccardJoin
from tallyhouse.llm.shingles import (
    pairwise_jaccard,
    minhash_signature,
    build_shingle_sets,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support.tables import bag


def get_shingles(text):
    words = tuple((text or "").lower().split())
    return {words[n : n + 5] for n in range(max(len(words) - 4, 1))}


def are_similar(left, right):
    intersection_size = len(left & right)
    return 5 * intersection_size >= 4 * (len(left) + len(right) - intersection_size)


def reference_near_duplicates(rows):
    shingle_sets = [get_shingles(row[1]) for row in rows]
    neighbors = [
        [n for n, right in enumerate(shingle_sets) if are_similar(left, right)]
        for left in shingle_sets
    ]
    result = Counter()
    for i, row in enumerate(rows):
        component = [i]
        for node in component:
            component += set(neighbors[node]) - set(component)
        class_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        result[
            row[0],
            class_id,
            len(neighbors[i]) - 1,
            shingle_sets.count(shingle_sets[i]) - 1,
        ] += 1
    return result


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


@pytest.fixture(scope="module")
def rows():
    cluster = [
        apply_random_edits(generate_text("family", 200), n, n % 5) for n in range(60)
    ]
    chain = [make_numbered_words("link", 9 * n, 9 * n + 104) for n in range(8)]
    at_threshold = [
        make_numbered_words(f"pair{n}-", 0, end) for n in range(40) for end in (84, 104)
    ]
    below_threshold = [
        make_numbered_words(f"miss{n}-", 0, end) for n in range(10) for end in (83, 104)
    ]
    shared_prefix = [
        generate_text("stock", 25) + " " + generate_text(n) for n in range(60)
    ]
    short_texts = ["Two words", "two  WORDS", "two other words"]
    texts = (
        cluster + chain + at_threshold + below_threshold + shared_prefix + short_texts
    )
    random.Random(1).shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows() + [(None, cluster[1])]


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(bucket_size=12, block_size=16)]
)
def test_clusters_and_link_counts_match_brute_force(spark, rows, join):
    assert bag(
        join.classes(create_documents_df(spark, rows, clashing=True))
    ) == reference_near_duplicates(rows)


def test_deduplication_keeps_one_row_with_smallest_id_per_cluster(spark):
    text = generate_text("kept", 200)
    edge_cases = make_edge_case_rows()
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (4, generate_text("other")),
        *edge_cases,
    ]
    deduplicated_df = JaccardJoin(block_size=1).keep_one_per_class(
        create_documents_df(spark, rows, clashing=True)
    )
    expected = [rows[1], rows[3], edge_cases[0], *edge_cases[3:8], *edge_cases[9:]]
    assert bag(deduplicated_df) == bag(
        create_documents_df(spark, expected, clashing=True)
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the input row count of each round of tiled comparisons."""
    row_counts = []

    def as_tiles_spy(candidates_df, original_as_tiles=near_duplicates._as_tiles):
        row_counts.append(candidates_df.count())
        return original_as_tiles(candidates_df)

    monkeypatch.setattr(near_duplicates, "_as_tiles", as_tiles_spy)
    return row_counts


@pytest.mark.parametrize("words, edits", [(400, 1), (200, 2)])
def test_counts_links_in_large_cluster_without_pairwise_comparison(
    spark, compared, words, edits
):
    rows = [
        (n, apply_random_edits(generate_text("close", words), n, edits))
        for n in range(300)
    ]
    clusters_df = JaccardJoin(bucket_size=12, block_size=16).classes(
        create_documents_df(spark, rows)
    )
    assert bag(clusters_df, "class_id", "n_links") == {(0, 299): 300}
    assert compared == [0]


def test_deduplicates_sparse_cluster_without_comparing_connected_documents(
    spark, compared
):
    rows = [
        (n, apply_random_edits(generate_text("loose", 240), n, 3)) for n in range(1200)
    ]
    rows += [
        (2000 + n, apply_random_edits(generate_text("loose", 240), f"far {n}", 6))
        for n in range(20)
    ]
    deduplicated_df = JaccardJoin(block_size=60).keep_one_per_class(
        create_documents_df(spark, rows)
    )
    shingle_sets = build_shingle_sets(pa.array([text for _, text in rows]), 5)
    reachable = (
        pairwise_jaccard(shingle_sets, slice(None), slice(None)) >= 0.8
    ) | np.eye(len(rows), dtype=bool)
    for _ in range(len(rows).bit_length()):
        reachable = np.linalg.matrix_power(reachable.astype(np.float32), 2) > 0
    assert bag(deduplicated_df, "doc_id") == {
        rows[min_index][:1]: 1 for min_index in reachable.argmax(axis=1)
    }
    assert sum(compared) < 4 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(create_documents_df(spark, [])).count() == 0


def test_minhash_collision_rate_approximates_jaccard_similarity():
    texts = [
        make_numbered_words(f"w{n}-", 0, end) for n in range(200) for end in (84, 104)
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    signatures = np.array([minhash_signature(shingles) for shingles in shingle_sets])
    assert pairwise_jaccard(shingle_sets[:2], slice(1), slice(1, 2)).tolist() == [[0.8]]
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.01)


def test_higher_recall_requires_more_runs():
    assert SearchPlan.of(0.8, 0.8).runs < SearchPlan.of(0.8, 0.9999).runs
    with pytest.raises(ValueError):
        SearchPlan.of(0.8, 1)
