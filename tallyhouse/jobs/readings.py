"""Merge new wallet readings from providers into the stored balances."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tallyhouse.functions.clock import in_time_range
from tallyhouse.functions.money import cast_to_total, coalesce_zero
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.status import stage
from tallyhouse.operators.balances import to_snapshot
from tallyhouse.operators.catalog import CATALOG_TABLES
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.wallets import (
    drop_shared_wallets,
    get_latest_readings,
    deduplicate_readings,
)
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.schemas import ADJUSTMENTS, WALLET_KEY_COLUMNS
from tallyhouse.store import Store

EVENT_TABLES = (*CATALOG_TABLES, "members", "account_log", "bets")


def merge_readings(
    inputs: Inputs, store: Store, snapshot_date: date, readings: DataFrame
) -> DataFrame:
    """Restate a stored snapshot from ``readings``, which use the ``wallet_snapshot`` schema.

    A wallet is marked ``reread`` if it has a newer reading than the one its balance is based on,
    or ``opened`` if it is missing from the snapshot. Both are rebuilt from the new reading using
    individual bets and transfers, which removes any drift. The difference is included in the day's
    change and recorded in ``store.adjustments``. The job is idempotent.

    Returns every wallet with its ``status``, its ``daily_closing`` before any readings were
    merged, the ``adjustment`` and the new ``closing``.
    """
    with stage(f"absorb new readings into {snapshot_date}"):
        inputs = inputs.replacing(wallet_snapshot=readings)
        inputs.check("wallet_snapshot")
        in_period = in_time_range(
            "captured_at", inputs.settings.captured_from, snapshot_date
        )
        deduplicated = deduplicate_readings(inputs["wallet_snapshot"].filter(in_period))
        valid = drop_shared_wallets(
            deduplicated.filter("balance IS NOT NULL"), inputs.catalog
        )
        _apply_readings(inputs, store, snapshot_date, get_latest_readings(valid))
    return _load_snapshot_with_adjustments(store, snapshot_date).select(
        "snapshot_date",
        *WALLET_KEY_COLUMNS,
        "status",
        "captured_at",
        "daily_closing",
        _adjustment_column(),
        "closing",
    )


def reapply_readings(inputs: Inputs, store: Store, day: date) -> None:
    """Reapply previously merged readings after the snapshot for ``day`` has been recomputed."""
    readings = store.adjustments.read(day).select(
        *WALLET_KEY_COLUMNS, "captured_at", "balance"
    )
    _apply_readings(inputs, store, day, readings)


def _apply_readings(
    inputs: Inputs, store: Store, day: date, readings: DataFrame
) -> None:
    snapshot = _load_snapshot_with_adjustments(store, day)
    inputs.check(*EVENT_TABLES, record=store.checked)
    existing = snapshot.selectExpr(
        *WALLET_KEY_COLUMNS, "status", "daily_closing", "captured_at AS last_read"
    )
    new_readings = (
        readings.join(existing, WALLET_KEY_COLUMNS, "left")
        .filter("last_read IS NULL OR last_read < captured_at")
        .withColumn(
            "status", expr("IF(status IN ('carried', 'reread'), 'reread', 'opened')")
        )
    )
    rebuild = Rebuild(inputs, day, new_readings).pinned()
    retained = snapshot.filter("status != 'carried'").join(
        rebuild.wallets, WALLET_KEY_COLUMNS, "left_anti"
    )
    merged = union_by_name(rebuild.closings(), retained).withColumn(
        "snapshot_date", lit(day)
    )
    # Write adjustments first: any not yet reflected in the snapshot are recomputed on retry.
    adjustments = store.adjustments.replace(
        merged.select("*", _adjustment_column()).to(ADJUSTMENTS), [day]
    )

    updates = adjustments.join(
        inputs.catalog.key_of_product, "product_id", "left"
    ).select(
        *WALLET_KEY_COLUMNS, struct("wallet_key", "captured_at", "closing").alias("new")
    )
    wallets = store.snapshots.read(day).join(updates, WALLET_KEY_COLUMNS, "full")
    change = col("new.closing") - coalesce_zero("opening")
    balances = wallets.withColumns(
        {
            **{
                name: coalesce(f"new.{name}", name)
                for name in updates.select("new.*").columns
            },
            "opening": expr("IF(new IS NULL, opening, coalesce(opening, 0))"),
            "change_total": coalesce(change, "change_total"),
        }
    )
    store.snapshots.replace(to_snapshot(balances, lit(day)), [day])


def _load_snapshot_with_adjustments(store: Store, day: date) -> DataFrame:
    """Load the snapshot with ``status, balance, daily_closing`` from its applied adjustments."""
    stored = store.adjustments.read_partitions(
        [day] if store.adjustments.has(day) else []
    )
    join_keys = [*WALLET_KEY_COLUMNS, "captured_at", "closing"]
    adjustments = stored.select(*join_keys, "status", "balance", "daily_closing")
    defaults = {
        "status": expr("coalesce(status, 'carried')"),
        "daily_closing": expr("IF(status IS NULL, closing, daily_closing)"),
    }
    return (
        store.snapshots.read(day)
        .join(adjustments, join_keys, "left")
        .withColumns(defaults)
    )


def _adjustment_column() -> Column:
    return cast_to_total(
        coalesce_zero("closing") - coalesce_zero("daily_closing")
    ).alias("adjustment")
