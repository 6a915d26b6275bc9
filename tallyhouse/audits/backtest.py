"""Backtest of the balance calculation against wallets with multiple readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tallyhouse.functions.money import cast_to_total, coalesce_zero
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.joins import semi_join_filter
from tallyhouse.operators.ordered import Sequences, previous_non_null, running_sum
from tallyhouse.schemas import WALLET_KEY_COLUMNS
from tallyhouse.session import materialize

# Tie-break order for equal timestamps: a reading has stakes deducted but excludes payments.
STAKE, READING, PAYMENT = range(3)


def backtest_readings(
    readings: DataFrame, bets: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Roll each wallet's balance forward from one reading to the next and report the error.

    ``bets`` and ``transfers`` must include the wallet key. They are unioned with the readings into
    one ordered event stream, so the change between two readings is the difference of two running
    sums. This avoids joining each event to every reading of its wallet.
    """
    readings = materialize(readings.drop("updated_at"))
    filter_reread_wallets = semi_join_filter(
        readings.groupBy(*WALLET_KEY_COLUMNS)
        .count()
        .filter("count > 1")
        .select(*WALLET_KEY_COLUMNS)
    )
    events = union_by_name(
        filter_reread_wallets(readings).selectExpr(
            "*", "captured_at AS moment", f"{READING} AS turn"
        ),
        filter_reread_wallets(transfers).selectExpr(
            *WALLET_KEY_COLUMNS,
            "added_at AS moment",
            f"{PAYMENT} AS turn",
            "wallet_change AS moved",
        ),
        filter_reread_wallets(bets).selectExpr(
            *WALLET_KEY_COLUMNS,
            f"""stack(2,
                bet_time, {STAKE}, CAST(-stake AS decimal(28, 4)),
                payout_time, {PAYMENT}, CAST(nvl(stake, 0) + nvl(net_amount, 0) AS decimal(28, 4))
            ) AS (moment, turn, played)""",
        ),
    )

    running_sums = {
        f"{name}_so_far": running_sum(coalesce_zero(name))
        for name in ("moved", "played")
    }
    reading_state = when(
        col("turn") == READING, struct("wallet_id", "balance", *running_sums)
    )
    running_totals = (
        Sequences.split(
            events.filter("moment IS NOT NULL"),
            WALLET_KEY_COLUMNS,
            ["moment", "turn", "wallet_id"],
        )
        .accumulate(**running_sums)
        .accumulate(previous=previous_non_null(reading_state))
        .to_frame()
    )
    transfer_change, bet_change = (
        cast_to_total(col(name) - col(f"previous.{name}")) for name in running_sums
    )
    return running_totals.filter(f"turn = {READING} AND previous IS NOT NULL").select(
        "wallet_id",
        *WALLET_KEY_COLUMNS,
        "captured_at",
        "balance",
        col("previous.wallet_id").alias("previous_wallet_id"),
        transfer_change.alias("transfer_change"),
        bet_change.alias("bet_change"),
        cast_to_total(
            expr("balance - previous.balance") - transfer_change - bet_change
        ).alias("error"),
    )
