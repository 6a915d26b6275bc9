"""Predict which non-negative wallets will soon go negative, to prioritize them for re-reading.

The model is trained on the rebuild: features describe a wallet at capture time, and the label is
whether it closed below zero. Features only use days before each wallet's ``as_of_date``.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    isnotnull,
    lit,
    log1p,
    sqrt,
    when,
)

from tallyhouse.functions.money import coalesce_zero, signed_log, total
from tallyhouse.operators.catalog import Catalog
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.schemas import WALLET_KEY_COLUMNS
from tallyhouse.session import materialize

LOOKBACK_DAYS = 21


def score_negative_wallet_risk(
    rebuilt: DataFrame,
    snapshot: DataFrame,
    deltas: DataFrame,
    catalog: Catalog,
    snapshot_date: date,
) -> DataFrame:
    """Score the ``risk`` of each wallet that is not negative in ``snapshot`` on ``snapshot_date``."""
    # Exclude wallets seeded for new members, which have no history to train on.
    training_df = rebuilt.filter("balance >= 0 AND NOT seeded").selectExpr(
        *WALLET_KEY_COLUMNS,
        "balance",
        "to_date(captured_at) AS as_of_date",
        "double(closing < 0) AS label"
    )
    scoring_df = snapshot.filter("closing IS NULL OR closing >= 0").select(
        *WALLET_KEY_COLUMNS,
        coalesce_zero("closing").alias("balance"),
        lit(snapshot_date).alias("as_of_date")
    )
    combined_df = union_by_name(training_df, scoring_df).withColumn(
        "is_example", isnotnull("label")
    )
    features_df = _with_features(
        materialize(_with_recent_activity(combined_df, deltas)), catalog
    )
    risk = _fit_risk_model(features_df.filter("is_example"))
    return features_df.filter("NOT is_example").select(
        *WALLET_KEY_COLUMNS, risk.alias("risk")
    )


def with_actual_outcome(risk_scores: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``went_negative``: whether the wallet closed below zero in any of ``snapshots``."""
    negative_wallets = (
        snapshots.filter("closing < 0").groupBy(*WALLET_KEY_COLUMNS).count()
    )
    went_negative = isnotnull("count").alias("went_negative")
    return risk_scores.join(negative_wallets, WALLET_KEY_COLUMNS, "left").select(
        *WALLET_KEY_COLUMNS, went_negative, "risk"
    )


def _with_recent_activity(wallets: DataFrame, deltas: DataFrame) -> DataFrame:
    """Aggregate each wallet's daily ``deltas`` over the lookback window."""
    age_days = datediff("as_of_date", "activity_date")
    is_recent = age_days.between(1, LOOKBACK_DAYS)
    return (
        wallets.join(deltas, WALLET_KEY_COLUMNS, "left")
        .groupBy(*wallets.columns)
        .agg(
            count_if(is_recent).alias("active_days"),
            coalesce_zero(F.max(when(is_recent, 1 / age_days))).alias("recency"),
            total(F.abs("game_change"), is_recent).alias("swing"),
        )
    )


def _with_features(wallets: DataFrame, catalog: Catalog) -> DataFrame:
    """Add a feature array built from the balance and from wallet, member and product activity."""
    member_keys = ["is_example", "member_id"]
    product_keys = ["is_example", "product_id"]
    member_stats = wallets.groupBy(*member_keys).agg(
        F.sum("active_days").alias("member_days")
    )
    active_ratio = (count_if(col("active_days") > 0) + 1) / (count("*") + 1)
    product_stats = (
        wallets.join(catalog.key_of_product, "product_id", "left_semi")
        .groupBy(*product_keys)
        .agg(active_ratio.alias("popularity"))
    )
    features = [
        signed_log("balance"),
        col("balance") > 0,
        col("active_days") > 0,
        log1p("active_days"),
        col("recency"),
        signed_log("swing"),
        log1p("member_days"),
        sqrt(coalesce_zero("popularity")),
        isnotnull("audit_exempt"),
    ]
    feature_array = array(*(feature.cast("double") for feature in features))
    return (
        wallets.join(member_stats, member_keys)
        .join(catalog.as_lookup(product_stats), product_keys, "left")
        .join(catalog.exempt_products, "product_id", "left")
        .withColumn("features", feature_array)
    )


def _fit_risk_model(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    # Most wallets are empty and inactive, so collapse identical examples into one weighted row.
    weighted_df = materialize(training_df.groupBy("features", "label").count())
    num_examples, num_overdrawn = weighted_df.agg(
        coalesce_zero(F.sum("count")), coalesce_zero(F.sum(expr("count * label")))
    ).first()
    if num_overdrawn in (0, num_examples):
        return lit((num_overdrawn + 1) / (num_examples + 2))
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=50, tol=1e-4
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )
    terms = (
        weight * col("features")[index]
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
