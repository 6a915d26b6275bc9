"""Queries that import, export and convert data between storage layouts."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import in_time_range
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.exchange import dump_table, export_member_bets, fetch_void_bets
from tallyhouse.jobs.upkeep import archive_ledger, upsert_bets
from tallyhouse.queries.period import (
    DISPUTED_PERIOD,
    FIRST_SNAPSHOT_DATE,
    REBUILD_CUTOFF,
)
from tallyhouse.store import Store

# Time slice boundaries for fetching the sports feed for the rebuild, in the provider's time zone.
FEED_SLICE_BOUNDARIES = (
    date(2020, 2, 15),
    date(2020, 2, 18),
    date(2020, 2, 21),
    date(2020, 2, 24),
    date(2020, 2, 28),
    date(2020, 3, 2),
    date(2020, 3, 6),
    date(2020, 3, 7),
)


def member_bet_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the disputed period's bets to CSV in the providers' time zone and read them back."""
    return export_member_bets(
        Inputs(spark, data_dir), Store.scratch(spark), *DISPUTED_PERIOD
    )


def monthly_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ledger partitioned by month and read back entries up to the rebuild cutoff."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    archive_ledger(inputs, store)
    return store.ledger.between(inputs.settings.ledger_start, REBUILD_CUTOFF).drop(
        "loaded_at"
    )


def fetch_void_bets_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the sports provider's drawn and cancelled bets in non-overlapping time slices."""
    return fetch_void_bets(Inputs(spark, data_dir)["sport_feed"], FEED_SLICE_BOUNDARIES)


def dump_table_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bets paid since the start of the rebuild to size-limited shards."""
    inputs = Inputs(spark, data_dir)
    payout_filter = in_time_range("payout_time", inputs.settings.rebuild_start)
    return dump_table(Store.scratch(spark), inputs["bets"], "bets", payout_filter)


def upsert_bet_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bets in three batches and return the latest version of each bet.

    Batches are split by load time at the rebuild cutoff and the first snapshot date.
    """
    bets = Inputs(spark, data_dir)["bets"]
    store = Store.scratch(spark)
    for start, end in pairwise([None, REBUILD_CUTOFF, FIRST_SNAPSHOT_DATE, None]):
        upsert_bets(store, bets.filter(in_time_range("loaded_at", start, end)))
    return store.current_bets.read()
