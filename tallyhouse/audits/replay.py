"""Replay wallet events in order to locate where a balance became incorrect.

The events come from a plan: those since the capture for a rebuild, or those since the previous
snapshot for the daily job. Each includes its wallet's ``captured_at`` and starting ``balance``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, max_by, struct, to_date, when

from tallyhouse.functions.money import cast_to_total, coalesce_zero, total
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import (
    running_sum,
    running_row_number,
    store_and_accumulate,
)
from tallyhouse.operators.sizing import repartition_if_large
from tallyhouse.schemas import WALLET_KEY_COLUMNS
from tallyhouse.session import materialize


def with_bet_effect(bets: DataFrame) -> DataFrame:
    """Add each bet's ``effect`` on the wallet balance.

    For a bet placed at or before the capture time, the stake is added back because it was already
    deducted from the captured balance.
    """
    returned_stake = when(expr("bet_time <= captured_at"), col("stake"))
    effect = cast_to_total(coalesce_zero("net_amount") + coalesce_zero(returned_stake))
    return bets.withColumn("effect", effect)


def with_transfer_effect(transfers: DataFrame) -> DataFrame:
    """Add each transfer's ``effect`` on the wallet balance."""
    return transfers.withColumn("effect", cast_to_total(coalesce_zero("wallet_change")))


def replay_bets(bets: DataFrame) -> DataFrame:
    """Number each wallet's bets in payout order and add a running total of their effect."""
    events = with_bet_effect(bets).select(
        *WALLET_KEY_COLUMNS, "bet_id", "payout_time", "effect"
    )
    return _replay(events, ["payout_time", "bet_id", "effect"])


def replay_transfers(transfers: DataFrame) -> DataFrame:
    """Number each wallet's transfers in time order and add a running total of their effect."""
    events = with_transfer_effect(transfers).select(
        *WALLET_KEY_COLUMNS, "entry_id", "added_at", "direction", "effect"
    )
    return _replay(events, ["added_at", "entry_id"])


def build_wallet_timeline(
    bets: DataFrame, transfers: DataFrame, keys: Sequence[str] = WALLET_KEY_COLUMNS
) -> DataFrame:
    """Combine bets and transfers in time order, bets first on ties, with a running balance."""

    def to_events(
        df: DataFrame, kind: str, id_column: str, time_column: str
    ) -> DataFrame:
        event_exprs = (
            f"'{kind}' AS kind",
            f"{id_column} AS event_id",
            f"{time_column} AS event_time",
        )
        return df.selectExpr(*keys, *event_exprs, "effect", "balance")

    bet_events = to_events(with_bet_effect(bets), "bet", "bet_id", "payout_time")
    transfer_events = to_events(
        with_transfer_effect(transfers), "transfer", "entry_id", "added_at"
    )
    timeline = _replay(
        bet_events.union(transfer_events),
        ["event_time", "kind", "event_id", "effect"],
        keys,
    )
    implied_balance = cast_to_total(expr("balance + running_change"))
    return timeline.withColumn("implied_balance", implied_balance).drop("balance")


def replay_days(
    snapshots: DataFrame, bets: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Build a timeline per wallet and day, starting from the next-day snapshot's opening balance.

    ``day_difference`` is the snapshot's closing balance minus the day's last implied balance.
    """
    keys = ["activity_date", *WALLET_KEY_COLUMNS]
    activity_date = "snapshot_date - 1 AS activity_date"
    daily_balances = snapshots.selectExpr(
        activity_date, *WALLET_KEY_COLUMNS, "captured_at", "opening", "closing"
    )
    daily_balances = daily_balances.withColumnRenamed("opening", "balance")
    bets = bets.withColumn("activity_date", to_date("payout_time"))
    transfers = transfers.withColumn("activity_date", to_date("added_at"))
    # Most wallets are inactive on most days, so filter the snapshots once for all three joins.
    active_keys = bets.select(*keys).union(transfers.select(*keys)).distinct()
    daily_balances = materialize(
        repartition_if_large(daily_balances, keys).join(active_keys, keys, "left_semi")
    )

    timeline = build_wallet_timeline(
        skew_join(bets, daily_balances, keys),
        skew_join(transfers, daily_balances, keys),
        keys,
    )
    daily_totals = (
        timeline.groupBy(*keys)
        .agg(total("effect").alias("replayed"))
        .join(daily_balances, keys)
    )
    difference = cast_to_total(expr("closing - balance - replayed")).alias(
        "day_difference"
    )
    return skew_join(timeline, daily_totals.select(*keys, difference), keys)


def find_first_overdraft(timeline: DataFrame) -> DataFrame:
    """Return each wallet's first overdraft event and the top-up needed to avoid any overdraft."""
    is_overdrawn = expr("implied_balance < 0")
    event = struct("step_no", "kind", "event_id", "event_time", "implied_balance")
    overdraft_stats = timeline.groupBy(*WALLET_KEY_COLUMNS).agg(
        F.min(when(is_overdrawn, event)).alias("earliest"),
        count_if(is_overdrawn).alias("negative_steps"),
        (-F.min("implied_balance")).alias("shortfall"),
        (max_by("implied_balance", "step_no") >= 0).alias("recovered"),
    )
    return overdraft_stats.filter("negative_steps > 0").select(
        *WALLET_KEY_COLUMNS, "earliest.*", "negative_steps", "shortfall", "recovered"
    )


def _replay(
    events: DataFrame, order_by: Sequence[str], keys: Sequence[str] = WALLET_KEY_COLUMNS
) -> DataFrame:
    running_totals = {
        "step_no": running_row_number(),
        "running_change": running_sum(col("effect")),
    }
    replayed = store_and_accumulate(events, keys, order_by, **running_totals)
    non_key_columns = [name for name in events.columns if name not in keys]
    running_change = cast_to_total(col("running_change")).alias("running_change")
    return replayed.select(*keys, "step_no", *non_key_columns, running_change)
