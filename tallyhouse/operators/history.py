"""Compact dense daily snapshots into periods of unchanged balance (SCD Type 2)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, lit, struct, when

from tallyhouse.operators.sizing import repartition_if_large
from tallyhouse.schemas import BALANCE_PERIODS, WALLET_KEY_COLUMNS


def build_balance_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per wallet and run of consecutive equal closing balances.

    ``valid_to`` is exclusive, and null while the period is open.
    """
    # A wallet has one row per day, so the window size is bounded by the number of days.
    wallet_window = Window.partitionBy(*WALLET_KEY_COLUMNS).orderBy("valid_from")
    is_unchanged = (
        lag(struct("closing")).over(wallet_window).eqNullSafe(struct("closing"))
    )
    daily_balances = snapshots.selectExpr(
        *WALLET_KEY_COLUMNS, "snapshot_date AS valid_from", "closing"
    )
    period_starts = (
        repartition_if_large(daily_balances, WALLET_KEY_COLUMNS)
        .withColumn("unchanged", is_unchanged)
        .filter("NOT unchanged")
    )
    periods = period_starts.withColumn(
        "valid_to", lead("valid_from").over(wallet_window)
    )
    return periods.select(*BALANCE_PERIODS.names)


def update_balance_periods(
    periods: DataFrame, snapshot: DataFrame, day: date
) -> DataFrame:
    """Merge the snapshot for ``day`` into the ``periods`` that are open or end on that day.

    The snapshot is compared with the period covering the previous day, so the merge is idempotent,
    and a restated snapshot corrects or reverts the changes made by its first version.
    """
    prior_periods = periods.filter(col("valid_from") < day).select(
        *WALLET_KEY_COLUMNS, "valid_from", "closing"
    )
    current_balances = snapshot.select(
        *WALLET_KEY_COLUMNS, lit(day).alias("day"), col("closing").alias("balance")
    )
    has_changed = expr(
        "day IS NOT NULL AND (valid_from IS NULL OR NOT closing <=> balance)"
    )
    wallets = prior_periods.join(
        current_balances, WALLET_KEY_COLUMNS, "full"
    ).withColumn("change", when(has_changed, col("day")))
    stack_expr = "stack(2, valid_from, change, closing, change, NULL, balance)"
    stacked_periods = wallets.selectExpr(
        *WALLET_KEY_COLUMNS, f"{stack_expr} AS (valid_from, valid_to, closing)"
    )
    return stacked_periods.filter("valid_from IS NOT NULL")
