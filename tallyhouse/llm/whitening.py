"""PCA whitening for embeddings: decorrelate the principal components and scale to unit variance.

Vectors are deduplicated first. Each distinct vector contributes to the covariance once, weighted by
its duplicate count or by one, is whitened once, and is joined back to its rows on a 128-bit hash.
A vector shared by a third of the corpus therefore costs no more than any other.

Each task centres its vectors on their local mean before multiplying, and the partial results are
tree-aggregated with the formula of Chan, Golub and LeVeque (1979). This takes a single pass and
avoids catastrophic cancellation when the mean is large and the variance small. Only a few
width-by-width matrices are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    floor,
    forall,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from tallyhouse.llm.arrays import expand_struct
from tallyhouse.llm.batches import Batches
from tallyhouse.llm.tables import materialize
from tallyhouse.operators.joins import skew_join

# Larger values would overflow the sums of squares.
MAX_ABS_VALUE = 1e140
# A covariance matrix with this many dimensions takes 128 MB.
MAX_DIMENSIONS = 4096
MAX_MATRIX_CELLS = 1 << 22
FAN_IN = 16


@dataclass(frozen=True, eq=False)
class Moments:
    """The total ``weight``, weighted ``mean`` and ``scatter`` matrix of a set of vectors."""

    weight: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, weights: np.ndarray) -> "Moments":
        """Compute the weighted moments of the rows of a matrix."""
        mean = weights @ vectors / (weights.sum() or 1)
        centred = (vectors - mean) * np.sqrt(weights)[:, None]
        return cls(float(weights.sum()), mean, centred.T @ centred)

    @classmethod
    def from_bytes(cls, data: bytes, width: int) -> "Moments":
        """Deserialize the output of ``to_bytes``."""
        (weight,), mean, scatter = np.split(np.frombuffer(data), [1, 1 + width])
        return cls(float(weight), mean, scatter.reshape(width, width))

    def to_bytes(self) -> bytes:
        """Serialize the weight, mean and scatter matrix into one flat buffer."""
        return np.concatenate(
            [[self.weight], self.mean, self.scatter.ravel()]
        ).tobytes()

    @property
    def covariance(self) -> np.ndarray:
        """The scatter matrix divided by the total weight."""
        return self.scatter / (self.weight or 1)

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of vectors."""
        weight = self.weight + other.weight
        mean_diff = other.mean - self.mean
        fraction = other.weight / (weight or 1)
        correction = np.outer(mean_diff, mean_diff) * (self.weight * fraction)
        return Moments(
            weight,
            self.mean + fraction * mean_diff,
            self.scatter + other.scatter + correction,
        )


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted transform. The columns of ``axes`` are unit eigenvectors, by descending variance."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, moments: Moments, components: int | None = None) -> "Whitening":
        """Fit up to ``components`` principal axes, dropping any whose variance is rounding error.

        Signs are normalized so that each axis's largest-magnitude element is positive.
        """
        covariance = moments.covariance
        mean = moments.mean
        variances, axes = np.linalg.eigh(covariance)
        tolerance = len(mean) * np.finfo(float).eps
        noise_floor = (
            tolerance * variances.max(initial=0)
            + (tolerance * np.linalg.norm(mean)) ** 2
        )
        top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
        return cls(
            mean,
            axes[:, top_indices] * signs,
            variances[top_indices],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vector: Column | str) -> Column:
        """Whiten a vector column. Vectors must have no nulls and not exceed the fitted width."""
        mean = self.mean
        projection = self.axes / np.sqrt(self.variances)

        @arrow_udf(ArrayType(DoubleType()))
        def whitened(vectors: pa.Array) -> pa.Array:
            result = np.empty((len(vectors), projection.shape[1]))
            for row_slice, matrix in _iter_matrix_batches(vectors, len(mean)):
                result[row_slice] = (matrix - mean) @ projection
            offsets = np.arange(len(vectors) + 1) * projection.shape[1]
            return pa.ListArray.from_arrays(offsets, result.ravel())

        return whitened(vector)


@dataclass(frozen=True)
class WhiteningResult:
    """The output of ``whiten``.

    Attributes:
        model: The fitted transform, which can also be applied to new vectors.
        distinct: One row of ``digest, vector, copies, weight, whitened`` per distinct vector.
        members: One row of ``vec_id, digest`` per valid input row.
    """

    model: Whitening
    distinct: DataFrame
    members: DataFrame

    def rows(self, *extra_columns: Column) -> DataFrame:
        """Return ``vec_id, whitened`` per valid row, plus any expressions over ``distinct``."""
        results = self.distinct.select("digest", "whitened", *extra_columns)
        return skew_join(self.members, results, ["digest"]).drop("digest")

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the whitened covariance and identity."""
        width = len(self.model.variances)
        moments = compute_moments(
            self.distinct.selectExpr("whitened AS vector", "weight"), width
        )
        return float(np.abs(moments.covariance - np.eye(width)).max(initial=0))


def whiten(
    embeddings: DataFrame, components: int | None = None, count_copies: bool = True
) -> WhiteningResult:
    """Fit a whitening transform to rows of ``vec_id, embedding`` and apply it to them.

    With ``count_copies``, all rows are weighted equally in the fit. Without it, all distinct
    vectors are, so that duplicate content does not bias the principal axes.

    A row is dropped if its vector is null or has an element that is null, non-finite or above
    ``MAX_ABS_VALUE`` in magnitude. Shorter vectors, including empty ones, are zero-padded. Null ids
    and duplicate rows are preserved, and extra columns are ignored.
    Axes of equal variance form an arbitrary orthogonal basis. If the data's rank is below
    ``components``, the whitened vectors are shorter; empty input yields no axes and no rows.
    """
    is_valid = forall("vector", lambda x: F.abs(x.cast("double")) <= MAX_ABS_VALUE)
    input_df = embeddings.select("vec_id", col("embedding").alias("vector"))
    valid_df = input_df.select(expand_struct(struct("*"))).filter(is_valid)
    digest = array(*(xxhash64(lit(seed), "vector") for seed in range(2))).alias(
        "digest"
    )

    vector_counts = valid_df.groupBy("vector").agg(F.count("*").alias("copies"))
    materialized = materialize(vector_counts.withColumn("width", size("vector")))
    width = materialized.agg(F.max("width")).first()[0] or 0
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"a vector has {width} entries, but at most {MAX_DIMENSIONS} can be whitened"
        )

    weight = (col("copies") if count_copies else lit(1)).cast("double").alias("weight")
    distinct = materialized.select(digest, "vector", "copies", weight)
    model = Whitening.fit(compute_moments(distinct, width), components)
    whitened = distinct.withColumn("whitened", model.apply("vector"))
    return WhiteningResult(model, whitened, valid_df.select("vec_id", digest))


def compute_moments(vectors: DataFrame, width: int) -> Moments:
    """Compute the moments of materialized ``vector, weight`` rows by tree aggregation."""
    empty_moments = Moments.of(np.zeros((0, width)), np.zeros(0))

    def reduce_to_batch(partials: Iterator[Moments]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"moments": [reduce(Moments.merged, partials, empty_moments).to_bytes()]}
        )

    def aggregate_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return reduce_to_batch(
            Moments.of(matrix, batch["weight"].to_numpy()[row_slice])
            for batch in batches
            for row_slice, matrix in _iter_matrix_batches(batch["vector"], width)
        )

    def merge_partials(batches: Batches) -> Iterator[pa.RecordBatch]:
        return reduce_to_batch(
            deserialize(value.as_py())
            for batch in batches
            for value in batch["moments"]
        )

    deserialize = partial(Moments.from_bytes, width=width)
    partials_df = vectors.select("vector", "weight").mapInArrow(
        aggregate_partition, "moments binary"
    )
    num_partitions = partials_df.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            merge_partials, partials_df.schema
        )
    return reduce(
        Moments.merged,
        (deserialize(data) for (data,) in partials_df.collect()),
        empty_moments,
    )


def quantise_embedding(embedding: Column | str, scale: int = 256) -> Column:
    """Quantise each element to ``floor(scale * x)``, so that near-duplicate vectors become equal.

    Non-finite elements become null.
    """

    def quantise_element(element: Column) -> Column:
        value = element.cast("double")
        return when(F.abs(value) < math.inf, floor(scale * value))

    return transform(embedding, quantise_element)


def scaled_deviation(distinct_vectors: DataFrame, count: int) -> Column:
    """Compute ``|count * x - S|^2`` for each of ``count`` integer vectors whose sum is S.

    This is the exact squared distance from the mean, scaled by ``count^2``; null on long overflow.
    """
    elements = distinct_vectors.select(posexplode("vector").alias("dimension", "entry"))
    by_dimension = elements.groupBy("dimension").agg(try_sum("entry"))
    sums = lit([total for _, total in sorted(by_dimension.collect())]).cast(
        "array<long>"
    )

    def scaled_diff(element: Column, total: Column) -> Column:
        return try_subtract(try_multiply(coalesce(element, lit(0)), lit(count)), total)

    def add_square(acc: Column, value: Column) -> Column:
        return try_add(acc, try_multiply(value, value))

    return aggregate(
        zip_with("vector", sums, scaled_diff), lit(0).cast("long"), add_square
    )


def _iter_matrix_batches(
    vectors: pa.Array, width: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(row_slice, matrix)`` batches of bounded size, zero-padding vectors to ``width``."""
    batch_size = MAX_MATRIX_CELLS // max(width, 1)
    for start in range(0, len(vectors), batch_size):
        batch = vectors.slice(start, batch_size)
        matrix = np.zeros((len(batch), width))
        mask = np.arange(width) < pc.list_value_length(batch).to_numpy()[:, None]
        matrix[mask] = batch.flatten().to_numpy()
        yield slice(start, start + batch_size), matrix
