"""Gradient-boosted trees with logistic loss that can be compiled to a SQL expression.

The trees are trained on a bounded sample, and inference on the corpus runs natively in Spark.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.logistic import sigmoid

L2_REGULARIZATION = 1.0
MIN_GAIN = 0.5
MAX_THRESHOLDS_PER_FEATURE = 32


@dataclass(frozen=True)
class Leaf:
    """Leaf node that adds a constant to the margin."""

    value: float

    def margin(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, features_col: str) -> str:
        return f"{self.value!r}D"


@dataclass(frozen=True)
class Split:
    """Split node that routes rows to ``low`` if the feature is at most ``cut``, else ``high``."""

    feature: int
    cut: float
    low: "Tree"
    high: "Tree"

    def margin(self, features: np.ndarray) -> np.ndarray:
        is_low = features[:, self.feature] <= self.cut
        return np.where(is_low, self.low.margin(features), self.high.margin(features))

    def sql(self, features_col: str) -> str:
        is_low = f"{features_col}[{self.feature}] <= {self.cut!r}D"
        return (
            f"IF({is_low}, {self.low.sql(features_col)}, {self.high.sql(features_col)})"
        )


Tree = Leaf | Split


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> tuple[Tree, ...]:
    """Fit each tree to the residuals of the previous trees, using a Newton step for leaf values."""
    thresholds = [_candidate_thresholds(column) for column in features.T]
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, features.T)
        ],
        axis=1,
    )
    flat_bins = bins + np.arange(len(thresholds)) * (MAX_THRESHOLDS_PER_FEATURE + 1)

    def build_tree(
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> Tree:
        def cumulative_histogram(values: np.ndarray) -> np.ndarray:
            num_bins = len(thresholds) * (MAX_THRESHOLDS_PER_FEATURE + 1)
            sums = np.bincount(
                flat_bins[rows].ravel(),
                np.repeat(values[rows], len(thresholds)),
                num_bins,
            )
            return sums.reshape(len(thresholds), -1).cumsum(axis=1)

        total_residual = residuals[rows].sum()
        total_hessian = hessians[rows].sum()
        leaf = Leaf(
            float(learning_rate * total_residual / (total_hessian + L2_REGULARIZATION))
        )
        if not remaining_depth:
            return leaf
        low_residual = cumulative_histogram(residuals)
        low_hessian = cumulative_histogram(hessians)
        gain = (
            _structure_score(low_residual, low_hessian)
            + _structure_score(
                total_residual - low_residual, total_hessian - low_hessian
            )
            - _structure_score(total_residual, total_hessian)
        )
        if gain.max() < MIN_GAIN:
            return leaf
        feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        is_low = bins[rows, feature] <= split_bin
        low, high = (
            build_tree(rows[mask], residuals, hessians, remaining_depth - 1)
            for mask in (is_low, ~is_low)
        )
        return Split(int(feature), float(thresholds[feature][split_bin]), low, high)

    trees, margin = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(margin)
        trees.append(
            build_tree(
                np.arange(len(labels)), labels - probs, probs * (1 - probs), max_depth
            )
        )
        margin += trees[-1].margin(features)
    return tuple(trees)


def _structure_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + L2_REGULARIZATION)


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    return midpoints[:: len(midpoints) // MAX_THRESHOLDS_PER_FEATURE + 1]
