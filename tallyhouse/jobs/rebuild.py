"""Rebuild job: compute each wallet's balance at a cutoff from individual bets and transfers."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.errors import UnmappedGameError
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.extract import EXTRACT_TABLES
from tallyhouse.jobs.status import stage
from tallyhouse.operators.catalog import CATALOG_TABLES
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.store import Store

REBUILD_TABLES = (*CATALOG_TABLES, "members", "account_log", "bets", "sport_feed")


def run_rebuild(
    inputs: Inputs,
    store: Store,
    cutoff: date,
    readings: DataFrame | None = None,
    *,
    top_ups: DataFrame | None = None,
    strict: bool = False,
    fill_missing: bool = False,
    count_once: bool = False,
    carry_refunds: bool = False,
) -> DataFrame:
    """Write and return the snapshot dated ``cutoff``, overwriting any existing one for that date.

    Args:
        readings: A stored extract to start from. Defaults to reading the raw capture.
        top_ups: Accepted adjustments proposed by the rebuild audit. Unlike corrections to the
            readings, they also apply to wallets opened for new members.
        strict: Fail if a bet in the period has a game type that maps to no wallet. Such bets are
            written to the ``unmapped_bets`` table either way.
        fill_missing: Add an empty wallet for each of a member's products missing from the capture.
        count_once: Avoid double-counting bets placed exactly at the capture time.
        carry_refunds: Include void bet refunds in the closing balance.
    """
    if top_ups is not None and (count_once or carry_refunds):
        raise ValueError(
            "the proposals already make up for doubled bets and lost refunds"
        )
    with stage(f"rebuild balances to {cutoff}"):
        extract_tables = EXTRACT_TABLES if readings is None else ()
        inputs.check(*REBUILD_TABLES, *extract_tables, record=store.checked)
        rebuild = Rebuild.of(inputs, cutoff, readings).pinned()
        if fill_missing:
            rebuild = rebuild.with_missing_wallets()
        if top_ups is not None:
            rebuild = rebuild.topped_up(top_ups)
        rebuild, unmapped = rebuild.summed()
        stored_unmapped = store.unmapped_bets.replace(unmapped.hint("rebalance"))
        if strict and not stored_unmapped.isEmpty():
            raise UnmappedGameError(
                f"{stored_unmapped.count()} bets have no wallet; see {store.unmapped_bets.path}"
            )
        return store.snapshots.replace(
            rebuild.snapshot(count_once, carry_refunds), [cutoff]
        )
