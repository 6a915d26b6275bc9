"""Build the set of tracked wallets from raw balance readings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
)

from tallyhouse.functions.clock import instant, in_date_range
from tallyhouse.functions.money import cast_to_total, coalesce_zero, total
from tallyhouse.operators.catalog import Catalog
from tallyhouse.operators.grouping import first_per_key, last_per_key
from tallyhouse.operators.joins import skew_join
from tallyhouse.schemas import WALLET_KEY_COLUMNS


def get_period_readings(
    snapshot: DataFrame, captured_from: date, captured_to: date
) -> DataFrame:
    """Filter readings to the capture period (inclusive) and deduplicate by ``wallet_id``."""
    in_period = col("captured_at").between(instant(captured_from), instant(captured_to))
    return deduplicate_readings(snapshot.filter(in_period))


def deduplicate_readings(snapshot: DataFrame) -> DataFrame:
    """Keep the earliest written row for each ``wallet_id``."""
    return first_per_key(
        snapshot,
        ["wallet_id"],
        ["updated_at", "balance", "captured_at", *WALLET_KEY_COLUMNS],
    )


def apply_corrections(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply each wallet's corrections to the ``balance`` of all its readings."""
    return _apply_aggregated_corrections(
        skew_join(
            readings, _aggregate_corrections(corrections), WALLET_KEY_COLUMNS, "left"
        )
    )


def get_latest_readings(
    readings: DataFrame, corrections: DataFrame | None = None
) -> DataFrame:
    """Keep each wallet's latest reading, so that joins cannot duplicate its bets and transfers.

    Passing ``corrections`` here instead of applying them first avoids a shuffle of all readings.
    """
    latest_readings = last_per_key(
        readings.drop("updated_at"), WALLET_KEY_COLUMNS, ["captured_at", "wallet_id"]
    )
    if corrections is not None:
        latest_readings = _apply_aggregated_corrections(
            latest_readings.join(
                _aggregate_corrections(corrections), WALLET_KEY_COLUMNS, "left"
            )
        )
    return latest_readings.drop("wallet_id")


def apply_top_ups(wallets: DataFrame, top_ups: DataFrame) -> DataFrame:
    """Add each ``add_amount`` to its wallet's ``balance``. A wallet may have several top-ups."""
    top_up_totals = top_ups.groupBy(*WALLET_KEY_COLUMNS).agg(
        total("add_amount").alias("added")
    )
    balance = cast_to_total(col("balance") + coalesce_zero("added"))
    return (
        wallets.join(top_up_totals, WALLET_KEY_COLUMNS, "left")
        .withColumn("balance", balance)
        .drop("added")
    )


def drop_shared_wallets(wallets: DataFrame, catalog: Catalog) -> DataFrame:
    """Drop rows for products that only mirror another product's wallet."""
    return wallets.join(catalog.sharing_products, "product_id", "left_anti")


def find_new_members(
    members: DataFrame, wallets: DataFrame, start: date, end: date
) -> DataFrame:
    """Return members with ``start <= reg_date < end`` who have no row in ``wallets``."""
    registered_members = members.filter(in_date_range("reg_date", start, end))
    return registered_members.join(
        wallets.select("member_id").distinct(), "member_id", "left_anti"
    )


def create_empty_wallets(members: DataFrame, catalog: Catalog) -> DataFrame:
    """Create a zero-balance wallet per product for each ``member_id, captured_at`` row."""
    return members.select(
        "member_id",
        explode(catalog.own_wallet_ids()).alias("product_id"),
        "captured_at",
        cast_to_total(lit(0)).alias("balance"),
    )


def build_starting_wallets(
    latest_readings: DataFrame,
    members: DataFrame,
    catalog: Catalog,
    start: date,
    cutoff: date,
) -> DataFrame:
    """Build the initial wallets for a rebuild from ``start`` to ``cutoff``.

    Combines ``latest_readings`` with empty wallets for members who registered during the period and
    have no readings. Older members without readings have unknown balances and remain untracked.
    """
    captured_wallets = drop_shared_wallets(latest_readings, catalog).withColumn(
        "seeded", lit(False)
    )
    new_members = find_new_members(members, latest_readings, start, cutoff)
    seeded_wallets = create_empty_wallets(
        new_members.withColumn("captured_at", instant(start)), catalog
    )
    return (
        captured_wallets.unionByName(seeded_wallets.withColumn("seeded", lit(True)))
        .join(catalog.key_of_product, "product_id", "left")
        .select(*WALLET_KEY_COLUMNS, "wallet_key", "captured_at", "balance", "seeded")
    )


def collect_member_products(wallets: DataFrame) -> DataFrame:
    """Return each member's sorted, distinct ``product_ids`` and ``first_captured_at``."""
    return wallets.groupBy("member_id").agg(
        sort_array(collect_set("product_id")).alias("product_ids"),
        F.min("captured_at").alias("first_captured_at"),
    )


def fill_missing_wallets(wallets: DataFrame, catalog: Catalog) -> DataFrame:
    """Add an empty wallet, dated at the member's first capture, for each product a member lacks."""
    missing_wallets = collect_member_products(wallets).select(
        "member_id",
        explode(array_except(catalog.own_wallet_ids(), "product_ids")).alias(
            "product_id"
        ),
        col("first_captured_at").alias("captured_at"),
        cast_to_total(lit(0)).alias("balance"),
        lit(True).alias("was_added"),
    )
    existing_wallets = wallets.select(
        *WALLET_KEY_COLUMNS, "captured_at", "balance", lit(False).alias("was_added")
    )
    return existing_wallets.unionByName(missing_wallets)


def _aggregate_corrections(corrections: DataFrame) -> DataFrame:
    """Reduce each wallet's corrections, in ``correction_id`` order, to ``set_to`` and ``added``.

    A correction sets the balance, adds to it, or both. The last one that sets it supersedes all
    earlier corrections, so no sort is needed.
    """
    resets_by_wallet = corrections.filter("set_to IS NOT NULL").groupBy(
        *WALLET_KEY_COLUMNS
    )
    last_resets = resets_by_wallet.agg(F.max("correction_id").alias("reset_id"))
    return (
        skew_join(corrections, last_resets, WALLET_KEY_COLUMNS, "left")
        .filter("reset_id IS NULL OR correction_id >= reset_id")
        .groupBy(*WALLET_KEY_COLUMNS)
        .agg(F.max("set_to").alias("set_to"), total("add_amount").alias("added"))
    )


def _apply_aggregated_corrections(wallets: DataFrame) -> DataFrame:
    balance = cast_to_total(coalesce("set_to", "balance") + coalesce_zero("added"))
    return wallets.withColumn("balance", balance).drop("set_to", "added")
