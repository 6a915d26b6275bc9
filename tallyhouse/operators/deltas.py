"""Compute wallet balance deltas: since capture for a rebuild, and daily after that."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.operators.catalog import Catalog
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.joins import skew_join
from tallyhouse.schemas import WALLET_KEY_COLUMNS


def is_open_at_capture() -> Column:
    """Match bets whose stake was debited but whose payout was still pending at capture time."""
    return expr("captured_at BETWEEN bet_time AND payout_time")


def is_placed_since_capture() -> Column:
    """Match bets not reflected in the captured balance.

    A bet placed exactly at capture time also matches ``is_open_at_capture``.
    """
    return expr("bet_time >= captured_at")


def gross_payout() -> Column:
    """Return the amount credited at payout: the stake plus the net profit or loss."""
    return coalesce_zero("stake") + coalesce_zero("net_amount")


def capture_bet_deltas(bets: DataFrame) -> DataFrame:
    """Aggregate attributed bets per wallet, split into those open at capture and placed since.

    ``counted_twice`` is the net amount of bets placed exactly at capture time, which
    ``later_change`` would exclude if it counted only strictly later bets.
    """
    is_open = is_open_at_capture()
    is_later = is_placed_since_capture()
    straddle_change, later_change, counted_twice = _bet_aggregates(lit(True))
    return (
        bets.filter(is_open | is_later)
        .groupBy(*WALLET_KEY_COLUMNS)
        .agg(
            count_if(is_open).alias("straddle_count"),
            straddle_change,
            count_if(is_later).alias("later_count"),
            later_change,
            counted_twice,
        )
    )


def transfer_deltas(transfers: DataFrame) -> DataFrame:
    """Sum transfers per wallet. Direction comes from the label, not the sign of the amount."""
    return transfers.groupBy(*WALLET_KEY_COLUMNS).agg(
        count("*").alias("transfer_count"), *_transfer_aggregates()
    )


def void_bet_refunds(voided_bets: DataFrame, wallets: DataFrame) -> DataFrame:
    """Sum the refunded stakes per wallet for void bets that were open at capture time.

    These bets appear only in the provider feed, so the captured balance is missing their stakes and
    no settled bet offsets that. ``voided_bets`` must already have the wallet key columns.
    """
    return (
        skew_join(
            voided_bets,
            wallets.select(*WALLET_KEY_COLUMNS, "captured_at"),
            WALLET_KEY_COLUMNS,
        )
        .filter(_is_voided_after_capture())
        .groupBy(*WALLET_KEY_COLUMNS)
        .agg(count("*").alias("bet_count"), total("stake").alias("refund"))
    )


def aggregate_rebuild_terms(
    wallets: DataFrame,
    bets: DataFrame,
    transfers: DataFrame,
    voided_bets: DataFrame | None = None,
) -> DataFrame:
    """Compute the bet, transfer and refund totals per wallet with one join and one aggregation.

    Combines the sums of ``capture_bet_deltas``, ``transfer_deltas`` and ``void_bet_refunds``. All
    events must already have the wallet key columns.
    """
    sources = {"bet": bets, "transfer": transfers} | (
        {} if voided_bets is None else {"void": voided_bets}
    )
    events = union_by_name(
        *(df.withColumn("kind", lit(kind)) for kind, df in sources.items())
    )
    is_bet = col("kind") == "bet"
    is_void = col("kind") == "void"
    affects_balance = (
        when(is_bet, is_open_at_capture() | is_placed_since_capture())
        .when(is_void, _is_voided_after_capture())
        .otherwise(expr("added_at >= captured_at"))
    )
    return (
        skew_join(
            events,
            wallets.select(*WALLET_KEY_COLUMNS, "captured_at"),
            WALLET_KEY_COLUMNS,
        )
        .filter(affects_balance)
        .groupBy(*WALLET_KEY_COLUMNS)
        .agg(
            *_bet_aggregates(is_bet),
            *_transfer_aggregates(),
            total("stake", is_void).alias("refund"),
        )
    )


def daily_movements(
    summary: DataFrame, transfers: DataFrame, catalog: Catalog
) -> DataFrame:
    """Union summary rows and transfers as dated wallet movements, one per input row.

    ``kind`` is ``game`` or ``transfer``. ``change_by_bet`` is the change with bets attributed to
    the day they were placed. No rows are dropped: an unknown member or product is null.
    """
    game_movements = summary.join(
        catalog.wallet_of_game, "game_type", "left"
    ).selectExpr(
        "summary_date AS activity_date",
        *WALLET_KEY_COLUMNS,
        "'game' AS kind",
        "CAST(NULL AS string) AS direction",
        "-house_revenue AS wallet_change",
        "-house_revenue_by_bet AS change_by_bet",
    )
    transfer_movements = transfers.selectExpr(
        "to_date(added_at) AS activity_date",
        *WALLET_KEY_COLUMNS,
        "'transfer' AS kind",
        "direction",
        "wallet_change",
        "wallet_change AS change_by_bet",
    )
    return game_movements.unionByName(transfer_movements)


def daily_wallet_deltas(movements: DataFrame) -> DataFrame:
    """Aggregate movements into one delta per day and wallet, including untracked wallets."""
    keys = ["activity_date", *WALLET_KEY_COLUMNS]
    return (
        movements.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(
            total("wallet_change", expr("kind = 'game'")).alias("game_change"),
            *_flow_aggregates(),
            total("wallet_change").alias("change_total"),
            total("change_by_bet").alias("change_by_bet"),
        )
    )


def _is_voided_after_capture() -> Column:
    return expr("bet_time <= captured_at AND captured_at < payout_time")


def _bet_aggregates(is_bet: Column) -> list[Column]:
    return [
        total(gross_payout(), is_bet & is_open_at_capture()).alias("straddle_change"),
        total("net_amount", is_bet & is_placed_since_capture()).alias("later_change"),
        total("net_amount", is_bet & expr("bet_time = captured_at")).alias(
            "counted_twice"
        ),
    ]


def _transfer_aggregates() -> list[Column]:
    return [*_flow_aggregates(), total("wallet_change").alias("net_transfer")]


def _flow_aggregates() -> list[Column]:
    return [
        total("wallet_change", expr("direction = 'in'")).alias("inflow"),
        total("wallet_change", expr("direction = 'out'")).alias("outflow"),
    ]
