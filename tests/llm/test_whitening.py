"""Tests for embedding whitening against a NumPy reference on synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.whitening import MAX_DIMENSIONS, whiten
from tests.llm.corpus import table
from tests.support.spark import configured
from tests.support.tables import to_tuples

CONFLICTING_COLUMNS = "vector digest copies weight whitened width pos col".split()
EMBEDDING_FIELDS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
} | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def create_embeddings_df(spark, vectors):
    return table(spark, EMBEDDING_FIELDS, list(enumerate(vectors)))


def generate_correlated_vectors(count, width=6):
    rng = np.random.default_rng(1)
    return rng.normal(size=(count, width)) @ rng.normal(size=(width, width))


def reference_whitening(train_vectors, vectors):
    """Whiten vectors using SVD, which avoids forming the covariance matrix."""
    mean = train_vectors.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(train_vectors - mean, full_matrices=False)
    axes *= np.sign(axes[range(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    variances = singular_values**2 / len(train_vectors)
    return (vectors - mean) @ axes.T / np.sqrt(variances), variances / variances.sum()


def collect_sorted_by_id(result):
    return [whitened for _, whitened in sorted(to_tuples(result.rows()))]


@pytest.mark.parametrize("count_copies", [True, False])
def test_duplicate_vector_is_weighted_by_count_or_counted_once(spark, count_copies):
    distinct = generate_correlated_vectors(400)
    vectors = np.vstack([distinct, np.tile(distinct[0], (200, 1))])
    result = whiten(create_embeddings_df(spark, vectors.tolist()), 4, count_copies)
    expected, explained = reference_whitening(
        vectors if count_copies else distinct, vectors
    )
    np.testing.assert_allclose(collect_sorted_by_id(result), expected[:, :4], atol=1e-9)
    np.testing.assert_allclose(result.model.explained, explained[:4])
    assert result.distinct.count() == 400
    assert result.identity_error() < 1e-9


def test_merging_partitions_is_numerically_stable_with_large_mean(
    spark, many_partitions
):
    vectors = generate_correlated_vectors(300, 3) + 1e8
    partition_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with configured(spark, partition_conf):
        actual = collect_sorted_by_id(
            whiten(create_embeddings_df(spark, vectors.tolist()))
        )
    np.testing.assert_allclose(
        actual, reference_whitening(vectors, vectors)[0], atol=1e-5
    )


def test_handles_edge_case_rows(spark):
    vectors = [[2.0, 1.0], [-0.0, 3.0], [0.0, 3.0], [5.0], []]
    rows = [
        *enumerate([*vectors, *INVALID_VECTORS, [1e300, 0.0]]),
        (0, vectors[0]),
        (None, vectors[0]),
    ]
    result = whiten(table(spark, EMBEDDING_FIELDS, rows), count_copies=False)
    actual = to_tuples(result.rows().orderBy("vec_id"))

    train_vectors = np.array([[2.0, 1], [0, 3], [5, 0], [0, 0]])
    assert [vec_id for vec_id, _ in actual] == [None, 0, 0, 1, 2, 3, 4]
    expected, _ = reference_whitening(
        train_vectors, train_vectors[[0, 0, 0, 1, 1, 2, 3]]
    )
    np.testing.assert_allclose(
        [whitened for _, whitened in actual], expected, atol=1e-12
    )


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        ([[]], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[n / 3, n / 7, 0.1] for n in range(9)], 1),
    ],
    ids=["no rows", "no entries", "one point", "a line"],
)
def test_drops_zero_variance_components(spark, vectors, components):
    result = whiten(create_embeddings_df(spark, vectors), 4)
    assert [len(whitened) for whitened in collect_sorted_by_id(result)] == [
        components
    ] * len(vectors)
    assert result.identity_error() < 1e-9


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="can be whitened"):
        whiten(create_embeddings_df(spark, [[0.0] * (MAX_DIMENSIONS + 1)]))


def test_query_matches_exact_arithmetic(spark, sample_dir, tmp_path):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    embeddings += embeddings[:50]
    create_embeddings_df(spark, embeddings + INVALID_VECTORS).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    actual = actual.sort_values(["vec_id", "component"])

    quantized = np.floor(256 * np.array(embeddings)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    whitened, explained = reference_whitening(distinct, quantized)
    deviation = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert actual.component.tolist() == [1, 2, 3, 4] * len(quantized)
    assert actual.deviation.tolist() == np.repeat(deviation, 4).tolist()
    assert set(actual.n) == {len(distinct)}
    assert actual.identity_error.max() < 1e-9
    np.testing.assert_allclose(actual.whitened, whitened[:, :4].ravel(), atol=1e-8)
    np.testing.assert_allclose(actual.explained, np.tile(explained[:4], len(quantized)))


@pytest.mark.parametrize(
    "vectors", [[], [[1e30, 0.0], [0.0, 1.0]]], ids=["empty", "overflowing"]
)
def test_query_handles_empty_input_and_overflow(spark, tmp_path, vectors):
    create_embeddings_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = to_tuples(queries.whitened_embeddings(spark, str(tmp_path)), "deviation")
    assert actual == [(None,)] * len(vectors)
