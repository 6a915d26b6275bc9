"""Map bets, transfers and void bets to their members and wallets.

The member and wallet tables grow with the data, so they never get a broadcast hint. Events are
always on the side of an inner or left join that AQE can split when one player causes skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from tallyhouse.functions.clock import instant, shift_hours
from tallyhouse.functions.labels import transfer_direction, transfer_wallet_key
from tallyhouse.functions.text import lower_case
from tallyhouse.operators.catalog import Catalog
from tallyhouse.operators.joins import skew_join
from tallyhouse.schemas import WALLET_KEY_COLUMNS

IS_VOID = "is_settled AND net_amount = 0"
BET_COLUMNS = ["game_type", "bet_time", "payout_time", "stake", "net_amount"]


def with_member_id(df: DataFrame, members: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``member_id`` by an exact match of ``player_name`` to the member's name."""
    member_ids = members.selectExpr("member_name AS player_name", "member_id")
    return df.join(member_ids, "player_name", how)


def with_member_name(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``member_name``, which is null for members without a profile."""
    return df.join(members.select("member_id", "member_name"), "member_id", "left")


def join_wallet_readings(events: DataFrame, wallets: DataFrame) -> DataFrame:
    """Inner join events to tracked wallets, adding ``captured_at`` and ``balance``."""
    return skew_join(
        events,
        wallets.select(*WALLET_KEY_COLUMNS, "captured_at", "balance"),
        WALLET_KEY_COLUMNS,
    )


def map_bets_to_wallets(
    bets: DataFrame,
    members: DataFrame,
    catalog: Catalog,
    observation: Observation | None = None,
) -> DataFrame:
    """Add the wallet key columns to bets, dropping those with an unknown player or game type.

    If given, ``observation`` records the count of all ``bets`` and those ``mapped`` to a product.
    """
    mapped = bets.join(catalog.wallet_of_game, "game_type", "left")
    if observation is not None:
        metrics = count("*").alias("bets"), count("product_id").alias("mapped")
        mapped = mapped.observe(observation, *metrics)
    resolved = with_member_id(mapped.filter("product_id IS NOT NULL"), members)
    return resolved.select("bet_id", *WALLET_KEY_COLUMNS, *BET_COLUMNS)


def attribute_bets(
    bets: DataFrame, members: DataFrame, catalog: Catalog, wallets: DataFrame
) -> DataFrame:
    """Return the bets that map to one of ``wallets``, with its capture time and balance."""
    attributed = join_wallet_readings(
        map_bets_to_wallets(bets, members, catalog), wallets
    )
    return attributed.select(
        "bet_id", *WALLET_KEY_COLUMNS, *BET_COLUMNS, "captured_at", "balance"
    )


def preaggregate_bets(bets: DataFrame, placed_after: Column) -> DataFrame:
    """Sum the bets placed after ``placed_after`` into one row per player and game type.

    A rebuild does not need exact timestamps for bets after the last capture, so they are summed
    map-side instead of joined individually. Earlier bets go through the same aggregation with their
    timestamps in the grouping key, so bets are scanned once and a hot player's stay distributed.
    """
    flagged = bets.withColumn("is_later", col("bet_time") > placed_after)
    time_keys = (
        expr(f"IF(is_later, NULL, {time})") for time in ("bet_time", "payout_time")
    )
    min_aggs = (
        F.min(name).alias(name) for name in ("bet_id", "bet_time", "payout_time")
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("stake", "net_amount"))
    aggregated = flagged.groupBy(
        "player_name", "game_type", "is_later", *time_keys
    ).agg(*min_aggs, *sum_aggs)
    return aggregated.select("bet_id", "player_name", *BET_COLUMNS)


def classify_transfers(ledger: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter the ledger to transfers and add their direction and product.

    ``product_id`` is null if the label matches no active product. Ledger amounts are relative to
    the central wallet, so the product wallet's change is the negated amount in either direction.
    """
    label = col("entry_type")
    transfers = ledger.withColumns(
        {
            "direction": transfer_direction(label),
            "wallet_key": transfer_wallet_key(label),
        }
    ).filter("direction IS NOT NULL")
    return transfers.join(catalog.product_of_key, "wallet_key", "left").select(
        "entry_id",
        "member_id",
        "added_at",
        "direction",
        "wallet_key",
        "product_id",
        (-col("amount")).alias("wallet_change"),
    )


def transfers_since_capture(transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return the transfers not yet reflected in their wallet's captured balance."""
    return join_wallet_readings(transfers, wallets).filter("added_at >= captured_at")


def void_bets(feed: DataFrame, placed_from: date, placed_to: date) -> DataFrame:
    """Return drawn and cancelled bets placed within an inclusive range, in the feed's time zone."""
    in_period = col("bet_time").between(instant(placed_from), instant(placed_to))
    return feed.filter(in_period).filter(IS_VOID)


def normalize_provider_feed(feed: DataFrame, offset_hours: int) -> DataFrame:
    """Lowercase a provider's player names and convert its timestamps to platform time."""
    return feed.withColumns(
        {
            "player_name": lower_case("player_name"),
            "bet_time": shift_hours("bet_time", offset_hours),
            "payout_time": shift_hours("payout_time", offset_hours),
        }
    )


def map_void_bets_to_wallets(
    voided_bets: DataFrame, members: DataFrame, catalog: Catalog, offset_hours: int
) -> DataFrame:
    """Normalize known players' void bets and explode to one row per refund-eligible wallet."""
    matched = with_member_id(
        normalize_provider_feed(voided_bets, offset_hours), members
    )
    product_id = explode(catalog.refunding_ids()).alias("product_id")
    return matched.select("member_id", product_id, "bet_time", "payout_time", "stake")
