"""Outlier scores for daily member activity, based on historical cash flow and loss covariance."""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, sqrt

from tallyhouse.functions.clock import in_date_range
from tallyhouse.functions.labels import CASH_KINDS
from tallyhouse.functions.money import signed_log

MEASURES = [*CASH_KINDS, "house_win", "gap"]
FEATURE_COLUMNS = [f"log_{name}" for name in MEASURES]
# Below this ratio of smallest to largest eigenvalue, the matrix is numerically singular.
SINGULAR_RATIO = 1e-12


def compute_outlier_scores(member_days: DataFrame, start_date: date) -> DataFrame:
    """Score days from ``start_date`` onward by their Mahalanobis distance from earlier days.

    The score is null if there are no earlier days or their covariance matrix is singular.
    """
    features_df = member_days.withColumns(
        dict(zip(FEATURE_COLUMNS, map(signed_log, MEASURES)))
    )
    score = _fit_mahalanobis_distance(
        features_df.filter(in_date_range("activity_date", end=start_date))
    )
    scoring_df = features_df.filter(in_date_range("activity_date", start_date))
    return scoring_df.select(
        "activity_date", "member_id", *MEASURES, score.alias("score")
    )


def _fit_mahalanobis_distance(training_df: DataFrame) -> Column:
    """Fit mean and covariance in one aggregation and return the distance as a column expression."""
    feature_pairs = combinations_with_replacement(FEATURE_COLUMNS, 2)
    moments = training_df.agg(
        count("*").alias("size"),
        array(*map(avg, FEATURE_COLUMNS)).alias("means"),
        array(*(covar_pop(*pair) for pair in feature_pairs)).alias("covariances"),
    ).first()
    null_score = lit(None).cast("double")
    if not moments.size:
        return null_score
    covariance = np.zeros((len(FEATURE_COLUMNS), len(FEATURE_COLUMNS)))
    covariance[np.triu_indices_from(covariance)] = moments.covariances
    # Decompose the correlation matrix so that small-scale features aren't mistaken for constants.
    stddevs = np.sqrt(covariance.diagonal())
    if not stddevs.all():
        return null_score
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(stddevs, stddevs), UPLO="U"
    )
    if eigenvalues[0] <= SINGULAR_RATIO * eigenvalues[-1]:
        return null_score

    deviations = [
        col(name) - mean for name, mean in zip(FEATURE_COLUMNS, moments.means)
    ]
    whitening_matrix = ((eigenvectors / np.sqrt(eigenvalues)).T / stddevs).tolist()
    whitened = (
        sum(weight * deviation for weight, deviation in zip(row, deviations))
        for row in whitening_matrix
    )
    return sqrt(sum(component**2 for component in whitened))
