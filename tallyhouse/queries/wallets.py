"""Queries for products, wallet balance readings, and the events attributed to each wallet."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.inputs import Inputs
from tallyhouse.jobs.extract import run_extract
from tallyhouse.operators import activity, balances, wallets
from tallyhouse.queries.period import run_first_week, run_standard_rebuild
from tallyhouse.store import Store


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active products with their ledger label key and the wallet that holds their funds."""
    return Inputs(spark, data_dir).catalog.live_products


def build_game_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each game type to exactly one product and wallet."""
    return Inputs(spark, data_dir).catalog.game_map


def extract_wallet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job and return the corrected balance readings that it stored."""
    inputs = Inputs(spark, data_dir)
    settings = inputs.settings
    return run_extract(
        inputs, Store.scratch(spark), settings.captured_from, settings.captured_to
    )


def starting_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rebuild's starting wallets: one reading each, or zero for a new member."""
    return run_standard_rebuild(spark, data_dir).wallets


def seed_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallets that the daily job opens for the week's new members, and when."""
    run = run_first_week(spark, data_dir)
    members_df = run.inputs["members"]
    catalog = run.inputs.catalog
    return balances.new_member_wallets(
        run.previous, members_df, catalog, run.first, run.last
    )


def fill_missing_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting wallets, adding an empty one wherever the capture missed a product."""
    rebuild = run_standard_rebuild(spark, data_dir).pinned()
    return wallets.fill_missing_wallets(rebuild.wallets, rebuild.inputs.catalog)


def attribute_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rebuild period's bets with their member, wallet and wallet capture time."""
    return run_standard_rebuild(spark, data_dir).bets().drop("balance")


def classify_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger transfers between central and product wallets, with direction and product."""
    inputs = Inputs(spark, data_dir)
    return activity.classify_transfers(inputs["account_log"], inputs.catalog)
