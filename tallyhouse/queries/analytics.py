"""Queries for provider aggregates, approximate bet statistics and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    estimates,
    outliers,
    providers,
    risk,
    sampling,
    segments,
)
from tallyhouse.functions.clock import DAY
from tallyhouse.inputs import Inputs
from tallyhouse.operators.deltas import daily_wallet_deltas
from tallyhouse.operators.revenue import member_totals
from tallyhouse.plans.daily import load_wallet_movements
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.plans.report import load_member_amounts
from tallyhouse.queries.period import REBUILD_CUTOFF, REPORT_DATE, run_first_week


def product_liability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the member funds held by each provider on each day of the first week."""
    return providers.compute_product_liability(
        run_first_week(spark, data_dir).snapshots()
    )


def provider_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stakes, house profit and player counts by month and provider, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return providers.provider_settlement(inputs["bets"], inputs.catalog)


def open_stake_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open stakes by hour and product to identify low-activity windows for a capture."""
    inputs = Inputs(spark, data_dir)
    return providers.compute_open_stake_exposure(
        inputs["bets"], inputs.catalog, inputs.settings.rebuild_start, REBUILD_CUTOFF
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per wallet product, by day and trailing week."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_active_players(inputs["bets"], inputs.catalog)


def approx_bet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of stakes and winnings as baselines for detecting suspicious payouts."""
    return estimates.estimate_bet_quantiles(Inputs(spark, data_dir)["bets"])


def approx_heavy_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: players who account for a large share of all bets."""
    return estimates.find_heavy_hitters(Inputs(spark, data_dir)["bets"])


def wallet_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1% of carried-over wallets for recapture, stratified by product and balance sign."""
    return sampling.draw_stratified_sample(
        Inputs(spark, data_dir)["carried_balances"], seed=1
    )


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into five segments by cash flow and losses."""
    return segments.assign_member_segments(
        member_totals(load_member_amounts(Inputs(spark, data_dir)))
    )


def gap_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily outlier scores per member since the rebuild, with earlier days as baseline."""
    daily_totals = member_totals(
        load_member_amounts(Inputs(spark, data_dir)), "activity_date"
    )
    return outliers.compute_outlier_scores(daily_totals, REBUILD_CUTOFF)


def negative_wallet_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each non-negative carried-over wallet's risk of going negative within the week.

    The result includes the actual outcome for comparison.
    """
    week_run = run_first_week(spark, data_dir)
    inputs = week_run.inputs
    rebuild = Rebuild.of(inputs, REBUILD_CUTOFF).pinned()
    lookback_start = inputs.settings.first_rebuilt_day - risk.LOOKBACK_DAYS * DAY
    movements = load_wallet_movements(inputs, lookback_start, REPORT_DATE)
    risk_scores = risk.score_negative_wallet_risk(
        rebuild.closings(),
        week_run.previous,
        daily_wallet_deltas(movements),
        inputs.catalog,
        REPORT_DATE,
    )
    return risk.with_actual_outcome(risk_scores, week_run.snapshots())
