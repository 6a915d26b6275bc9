"""End-to-end rebuild job: stage the raw source files as tables, then rebuild balances."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.inputs import Inputs
from tallyhouse.jobs import exchange
from tallyhouse.jobs.extract import run_extract
from tallyhouse.jobs.migration import Source, convert_sources
from tallyhouse.jobs.rebuild import REBUILD_TABLES, run_rebuild
from tallyhouse.jobs.upkeep import archive_ledger
from tallyhouse.operators.balances import attach_deltas
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.schemas import SNAPSHOT
from tallyhouse.store import Store


def rebuild_from_sources(
    inputs: Inputs,
    store: Store,
    readings_source: Source,
    products_source: Source,
    slice_boundaries: Sequence[date],
    cutoff: date,
) -> DataFrame:
    """Stage the products, extract, monthly ledger and void bets, then rebuild balances.

    ``inputs`` supplies the ledger, the provider feed and the remaining tables. Void bets are
    fetched if placed between the first and last of ``slice_boundaries``, in provider time. Nothing
    is written unless every value in both sources converts losslessly.

    Returns the stored snapshot dated ``cutoff``, with each wallet's ``refund``.
    """
    settings = inputs.settings
    inputs = convert_sources(
        inputs, {"wallet_snapshot": readings_source, "products": products_source}
    )
    inputs.check(*REBUILD_TABLES, "balance_corrections", record=store.checked)
    void_bets = exchange.fetch_void_bets(inputs["sport_feed"], slice_boundaries)

    staged_products = exchange.dump_table(store, inputs["products"], "products")
    extract = run_extract(inputs, store, settings.captured_from, settings.captured_to)
    archive_ledger(inputs, store)
    exchange.dump_table(store, void_bets, exchange.VOID_BETS)

    staged_inputs = inputs.replacing(products=staged_products)
    staged_inputs = exchange.with_monthly_ledger(staged_inputs, store)
    staged_inputs = exchange.with_fetched_void_bets(staged_inputs, store)
    snapshot = run_rebuild(staged_inputs, store, cutoff, extract)
    refunds = Rebuild(staged_inputs, cutoff, snapshot).refunds()
    return attach_deltas(snapshot, refunds).select(*SNAPSHOT.names, "refund")
