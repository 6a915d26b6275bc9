"""Compute a member's betting turnover between a deposit and the withdrawal that followed it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tallyhouse.functions.money import cast_to_total, coalesce_zero
from tallyhouse.operators.activity import with_member_name
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.ordered import (
    accumulate,
    previous_non_null,
    running_sum,
    store_and_accumulate,
)

# Tie-break order for events with the same timestamp. A deposit still precedes the withdrawal, and
# a bet counts as paid since the deposit but not as paid before the withdrawal.
DEPOSIT, WITHDRAWAL, BET = range(3)
EVENT_ORDER = ["added_at", "event", "entry_id"]


def withdrawal_turnover(
    cash: DataFrame, bets: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each withdrawal with the latest prior deposit and totals of the bets paid in between.

    Joining withdrawals to bets would produce a per-member cross product, which is costly for
    high-volume members. Instead, each cash entry gets the running totals of the bets before it,
    and the turnover is the difference between the totals at the withdrawal and at the deposit.
    """
    total_columns = ["bet_count", "stake_total", "net_total"]
    deposit = when(
        col("event") == DEPOSIT, struct("entry_id", "amount", *total_columns)
    )
    entries = store_and_accumulate(
        _with_cumulative_bet_totals(cash, bets, members),
        ["member_id"],
        EVENT_ORDER,
        deposit=previous_non_null(deposit),
    )
    bet_count, stake_total, net_total = (
        col(name) - coalesce_zero(f"deposit.{name}") for name in total_columns
    )
    return entries.filter(col("event") == WITHDRAWAL).select(
        "entry_id",
        "member_id",
        "added_at",
        "amount",
        col("deposit.entry_id").alias("deposit_entry_id"),
        col("deposit.amount").alias("deposit_amount"),
        bet_count.alias("bet_count"),
        cast_to_total(stake_total).alias("stake_total"),
        cast_to_total(net_total).alias("net_total"),
    )


def _with_cumulative_bet_totals(
    cash: DataFrame, bets: DataFrame, members: DataFrame
) -> DataFrame:
    """Deduplicate deposits and withdrawals and add totals of the bets paid strictly before each."""
    event_type = (
        when(col("kind") == "deposit", DEPOSIT).otherwise(WITHDRAWAL).alias("event")
    )
    entries = cash.filter("kind != 'bonus'").select(
        "entry_id", "member_id", "added_at", "amount", event_type
    )
    # Add member names to the few cash entries to avoid a join on the much larger bets table.
    cash_events = with_member_name(entries.distinct(), members)
    bet_events = bets.filter(
        "player_name IS NOT NULL AND payout_time IS NOT NULL"
    ).selectExpr(
        "player_name AS member_name",
        "payout_time AS added_at",
        f"{BET} AS event",
        "stake",
        "net_amount",
    )
    is_bet = col("event") == BET
    events = accumulate(
        union_by_name(cash_events, bet_events),
        ["member_name"],
        EVENT_ORDER,
        bet_count=running_sum(is_bet.cast("int")),
        stake_total=running_sum(coalesce_zero("stake")),
        net_total=running_sum(coalesce_zero("net_amount")),
    )
    return events.filter(~is_bet).drop("member_name", "stake", "net_amount")
