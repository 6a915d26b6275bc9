"""Queries that rebuild wallet balances from the capture and roll them forward daily."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.clock import DAY
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.daily import (
    import_carried_balances,
    run_backfill,
    run_catch_up,
    run_daily,
)
from tallyhouse.jobs.readings import merge_readings
from tallyhouse.jobs.rebuild import run_rebuild
from tallyhouse.jobs.upkeep import build_balance_history, merge_balance_day
from tallyhouse.operators import deltas
from tallyhouse.plans.daily import load_wallet_movements
from tallyhouse.queries.period import (
    FIRST_DAILY_RUN,
    FIRST_SNAPSHOT_DATE,
    LAST_SNAPSHOT_DATE,
    REBUILD_CUTOFF,
    run_standard_rebuild,
)
from tallyhouse.schemas import WALLET_KEY_COLUMNS
from tallyhouse.store import Store


def capture_bet_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's balance change from bets open at capture time or placed since."""
    bets = run_standard_rebuild(spark, data_dir).bets()
    return deltas.capture_bet_deltas(bets).drop("counted_twice")


def transfer_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's inflow and outflow between its capture time and the cutoff."""
    return deltas.transfer_deltas(run_standard_rebuild(spark, data_dir).transfers())


def void_bet_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each wallet's stakes on drawn or cancelled sports bets that were open at capture time."""
    return run_standard_rebuild(spark, data_dir).refunds()


def rebuild_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rebuild job and return the stored snapshot."""
    return run_rebuild(Inputs(spark, data_dir), Store.scratch(spark), REBUILD_CUTOFF)


def rebuild_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each wallet's rebuilt balance into its individual terms."""
    term_columns = [
        "straddle_change",
        "later_change",
        "counted_twice",
        "inflow",
        "outflow",
        "refund",
    ]
    return (
        run_standard_rebuild(spark, data_dir)
        .pinned()
        .terms()
        .select(*WALLET_KEY_COLUMNS, "balance", *term_columns)
    )


def rebuild_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild with refunds carried forward and no double counting, and report the difference."""
    return run_standard_rebuild(spark, data_dir).pinned().corrected()


def rebuild_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild balances from the daily revenue summary, both by payout date and by bet date."""
    return run_standard_rebuild(spark, data_dir).from_summary()


def daily_wallet_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game results and transfers into one delta per wallet and day."""
    movements = load_wallet_movements(Inputs(spark, data_dir))
    return deltas.daily_wallet_deltas(movements).drop("change_by_bet")


def roll_forward_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the carried-over snapshot and return the newly stored snapshot."""
    return run_daily(Inputs(spark, data_dir), Store.scratch(spark), FIRST_SNAPSHOT_DATE)


def absorb_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, then upsert wallets that have a newer reading or were not yet tracked."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    inputs.check("wallet_snapshot")
    run_daily(inputs, store, FIRST_SNAPSHOT_DATE)
    return merge_readings(inputs, store, FIRST_SNAPSHOT_DATE, inputs["wallet_snapshot"])


def rerun_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on data available that morning, then catch up a day later on all data."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    import_carried_balances(inputs, store)
    run_daily(inputs.as_known_at(FIRST_DAILY_RUN), store, FIRST_SNAPSHOT_DATE)
    return run_catch_up(inputs, store, FIRST_SNAPSHOT_DATE + DAY)


def backfill_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a week of daily snapshots in a single pass and return them."""
    inputs = Inputs(spark, data_dir)
    return run_backfill(
        inputs, Store.scratch(spark), FIRST_SNAPSHOT_DATE, LAST_SNAPSHOT_DATE
    )


def balance_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a week of balance history as validity periods, merging the last day incrementally."""
    store = Store.scratch(spark)
    snapshots = run_backfill(
        Inputs(spark, data_dir), store, FIRST_SNAPSHOT_DATE, LAST_SNAPSHOT_DATE
    )
    is_last_day = col("snapshot_date") == LAST_SNAPSHOT_DATE
    build_balance_history(store, snapshots.filter(~is_last_day))
    merge_balance_day(store, snapshots.filter(is_last_day), LAST_SNAPSHOT_DATE)
    return store.balance_history.read()
