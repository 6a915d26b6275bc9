"""Learn a document quality score from pairwise preferences.

In the Bradley-Terry model, one document is preferred to another with probability
``sigmoid(strength - other strength)``. Strength is linear in the text features, so the weights are
fitted by logistic regression on the pairs' feature differences. Preferences only determine a
ranking; the acceptance threshold is set at a quantile of the corpus's strengths.

All features are bounded to prevent extrapolation. Each metric yields two features: its position
within the typical range for winners, and its distance outside that range. The maximum distance is
also a feature. Its weight is learned from all types of losers, so it also penalizes types of
low-quality text that are absent from the training pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm import sketches
from tallyhouse.llm.arrays import expand_struct
from tallyhouse.llm.logistic import fit_logistic
from tallyhouse.llm.measures import RATIOS, ratio, compute_text_counts
from tallyhouse.llm.tables import materialize, sanitized_text
from tallyhouse.operators.joins import semi_join_filter

PASS_SCORE = 0.7
L2_PENALTY_PER_PAIR = 0.01
# Quantiles of the winners' values that define each metric's typical range.
CLIP_QUANTILES = (0.02, 0.98)
# Padding added to each range's width, and the cap on out-of-range distance, in range widths.
LEAST_WIDTH, FARTHEST = 0.1, 4


def build_preference_pairs(
    labels: DataFrame, max_labels: int = 10_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Pair documents of ``quality`` 1 with documents of quality 0 as ``winner, loser`` rows.

    At most ``max_labels`` rows are sampled by ``doc_id`` hash. Each majority-class document is
    paired with ``pairs_per_doc`` documents of the other class. Rows with nulls are ignored.
    """
    valid = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    sample = valid.orderBy(xxhash64("doc_id"), "quality").limit(max_labels)
    classes = sample.selectExpr(
        "sort_array(collect_set(doc_id) FILTER (WHERE quality = 1)) AS good",
        "sort_array(collect_set(doc_id) FILTER (WHERE quality = 0)) AS bad",
    )
    pairs = classes.filter("size(good) > 0 AND size(bad) > 0").selectExpr(
        f"""inline(transform(
            sequence(0, {pairs_per_doc} * greatest(size(good), size(bad)) - 1),
            n -> named_struct(
                'winner', good[int(n / {pairs_per_doc}) % size(good)],
                'loser', bad[(int(n / {pairs_per_doc}) + n % {pairs_per_doc}) % size(bad)])))"""
    )
    return pairs.distinct()


def score_quality(
    docs: DataFrame,
    preferences: DataFrame,
    reject_fraction: float | None = None,
    max_pairs: int = 40_000,
) -> DataFrame:
    """Score all documents with a model fitted on ``preferences``, rows of ``winner, loser`` IDs.

    Returns ``doc_id, strength, score, accepted`` for each row. Scores range from 0 to 1 and reach
    ``PASS_SCORE`` at the ``reject_fraction`` quantile of all strengths. The default is the quantile
    that best separates winners from losers. Tied documents are accepted or rejected together.

    The weights are fitted on at most ``max_pairs`` pairs. Features come only from the text, which
    is never truncated; null, empty or blank text scores 0. Pairs with unknown IDs are ignored. If
    there are no pairs, all non-blank documents tie and are accepted. Duplicate rows get identical
    scores. Extra columns are ignored, and empty input returns no rows.
    """
    text_counts = docs.select(
        "doc_id", expand_struct(compute_text_counts(sanitized_text(docs)))
    )
    metric_cols = _metric_columns()
    doc_metrics = materialize(
        text_counts.select("doc_id", "n_words", array(*metric_cols).alias("x"))
    )

    metrics, winners, losers = _compared(
        doc_metrics, preferences, max_pairs, len(metric_cols)
    )
    clip_bounds = np.zeros((2, len(metric_cols)))
    if len(winners):
        clip_bounds = np.quantile(metrics[np.unique(winners)], CLIP_QUANTILES, axis=0)
    x = _build_feature_matrix(metrics, *clip_bounds)
    l2_penalty = L2_PENALTY_PER_PAIR * max(len(winners), 1)
    weights = fit_logistic(x[winners] - x[losers], np.ones(len(winners)), l2_penalty)
    median = float(np.median(x @ weights)) if len(x) else 0.0

    @arrow_udf("double")
    def predict_strength(rows: pa.Array) -> pa.Array:
        matrix = rows.flatten().to_numpy().reshape(-1, clip_bounds.shape[1])
        return pa.array(
            (_build_feature_matrix(matrix, *clip_bounds) * weights).sum(axis=1) - median
        )

    strengths = doc_metrics.select(
        "doc_id", "n_words", predict_strength("x").alias("strength")
    )
    thresholds, cdf = _quantile_cuts(
        strengths, max(float(np.std(x @ weights)) if len(x) else 0.0, 1.0)
    )
    if reject_fraction is None:
        winner_strengths, loser_strengths = (
            np.sort(x[np.unique(indices)] @ weights - median)
            for indices in (winners, losers)
        )
        errors = (
            np.searchsorted(winner_strengths, thresholds)
            + len(loser_strengths)
            - np.searchsorted(loser_strengths, thresholds)
        )
    else:
        errors = np.abs(cdf - reject_fraction)
    best_indices = np.flatnonzero(errors == errors.min())
    threshold = float(thresholds[best_indices[(len(best_indices) - 1) // 2]])

    odds_against = exp(threshold - col("strength")) * (1 - PASS_SCORE) / PASS_SCORE
    score = when(col("n_words") > 0, 1 / (1 + odds_against)).otherwise(0.0)
    scored = strengths.withColumn("score", score).drop("n_words")
    return scored.withColumn("accepted", col("score") >= PASS_SCORE)


def _metric_columns() -> list[Column]:
    ratios = [*map(ratio, RATIOS), try_divide("n_stutters", "n_words")]
    return [*(sqrt(coalesce(value, lit(0.0))) for value in ratios), log1p("n_words")]


def _build_feature_matrix(
    metrics: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    clipped = np.clip(metrics, low, high)
    width = high - low + LEAST_WIDTH
    distance = np.minimum(np.abs(metrics - clipped) / width, FARTHEST)
    return np.column_stack(
        [(clipped - low) / width, distance / FARTHEST, distance.max(axis=1)]
    )


def _compared(
    doc_metrics: DataFrame, preferences: DataFrame, max_pairs: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the paired documents' metric matrix and each pair's winner and loser row indices."""
    pairs = preferences.select("winner", "loser")
    sample = materialize(pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs))
    doc_ids = sample.select(explode(array("winner", "loser")).alias("doc_id"))
    rows = (
        doc_metrics.transform(semi_join_filter(doc_ids))
        .groupBy("doc_id")
        .agg(F.min("x"))
        .collect()
    )
    row_index = {doc_id: i for i, (doc_id, _) in enumerate(sorted(rows))}
    x = np.array([metrics for _, metrics in sorted(rows)]).reshape(-1, width)
    index_pairs = sorted(
        (row_index[a], row_index[b])
        for a, b in sample.collect()
        if a in row_index and b in row_index
    )
    winners, losers = np.array(index_pairs, int).reshape(-1, 2).T
    return x, winners, losers


def _quantile_cuts(strengths: DataFrame, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate strength thresholds and the fraction of the corpus below each."""
    sketch = sketches.build_sketch(strengths, [], exp(col("strength") / scale))
    buckets, counts = np.array(sorted(sketch.collect()) or [(0, 1)]).T
    midpoints = (buckets[:-1] + buckets[1:] - 1) / 2
    edges = np.concatenate([buckets[:1] - 2, midpoints, buckets[-1:] + 1])
    cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    return edges * math.log(sketches.BUCKET_GROWTH_FACTOR) * scale, cdf
