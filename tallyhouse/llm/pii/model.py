"""Candidate span classifier: boosted trees, probability calibration and decision thresholds."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, xxhash64

from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.pii.boosting import Tree, fit_boosted_trees
from tallyhouse.llm.pii.candidates import GENERATORS, find_candidates, extract_features
from tallyhouse.llm.pii.examples import generate_labelled_examples
from tallyhouse.llm.tables import sanitized_text

# One in this many texts is held out from tree training and used for calibration.
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """Predicts a candidate's PII probability as ``sigmoid(slope * sum of trees + intercept)``.

    ``thresholds`` holds the minimum probability for redaction, one per generator.
    """

    trees: tuple[Tree, ...]
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    def chance_sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the probability from a feature array."""
        margin = " + ".join(tree.sql(features_col) for tree in self.trees)
        return f"1 / (1 + exp({-self.slope!r}D * ({margin}) + {-self.intercept!r}D))"


def train(
    labelled: DataFrame, precision: float = 0.95, max_candidates: int = 100_000
) -> SpanModel:
    """Fit a model on ``text, spans`` rows, where ``spans`` holds ground-truth ``start, end`` pairs.

    A candidate is labelled positive if it exactly matches a ground-truth span. At most
    ``max_candidates`` candidates, sampled by text hash, are collected to the driver. Each threshold
    is the lowest probability, starting at 0.5, at which the generator reaches ``precision`` on the
    calibration set.
    """
    candidate = explode(find_candidates(sanitized_text(labelled))).alias("c")
    candidates = labelled.select(xxhash64("text").alias("lot"), "spans", candidate)
    is_positive = expr(
        "coalesce(exists(spans, s -> s.start = c.start AND s.end = c.end), false)"
    )
    examples = candidates.filter("NOT c.certain").select(
        "lot",
        "c.start",
        "c.generator",
        is_positive.alias("right"),
        extract_features(col("c")).alias("x"),
    )
    sample = (
        examples.orderBy("lot", "start", "generator").limit(max_candidates).collect()
    )
    text_hashes, generator_ids, labels, features = (
        np.array([row[name] for row in sample])
        for name in ("lot", "generator", "right", "x")
    )
    is_holdout = text_hashes % CALIBRATION_FOLDS == 0
    if len(set(zip(is_holdout, labels))) < 4:
        raise ValueError("the labelled texts give too few right and wrong candidates")

    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    margin = sum(tree.margin(features[is_holdout]) for tree in trees)
    labels, generator_ids = labels[is_holdout], generator_ids[is_holdout]
    slope, intercept = _fit_platt_scaling(margin, labels)
    probs = sigmoid(slope * margin + intercept)
    thresholds = (
        _threshold_for_precision(
            probs[generator_ids == index], labels[generator_ids == index], precision
        )
        for index in range(len(GENERATORS))
    )
    return SpanModel(trees, slope, intercept, tuple(thresholds))


def default_model(spark: SparkSession) -> SpanModel:
    """Train a model on the synthetic ``examples``, for use on unlabelled corpora."""
    return train(generate_labelled_examples(spark))


def _fit_platt_scaling(margin: np.ndarray, labels: np.ndarray) -> list[float]:
    """Calibrate margins to probabilities, smoothing the targets to allow for a finite sample."""
    num_positives = np.count_nonzero(labels)
    num_negatives = np.count_nonzero(~labels)
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    return fit_logistic(
        np.column_stack([margin, np.ones(len(margin))]), targets, 1e-3
    ).tolist()


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.linspace(0.5, 1, 100, endpoint=False):
        predicted_positive = probs >= threshold
        if np.count_nonzero(labels[predicted_positive]) >= precision * np.count_nonzero(
            predicted_positive
        ):
            return float(threshold)
    return 1.0
