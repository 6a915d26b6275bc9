"""Daily snapshot jobs: the regular run, the catch-up for late-arriving rows and the backfill."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.errors import MissingInputError
from tallyhouse.functions.clock import DAY, date_range
from tallyhouse.functions.money import cast_to_total
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.readings import reapply_readings
from tallyhouse.jobs.status import stage
from tallyhouse.operators.catalog import CATALOG_TABLES
from tallyhouse.plans.daily import DailyRun
from tallyhouse.schemas import SNAPSHOT, WALLET_KEY_COLUMNS
from tallyhouse.session import materialize
from tallyhouse.store import Store

DAILY_TABLES = (*CATALOG_TABLES, "members", "account_log", "daily_summary")


def load_closing_balances(inputs: Inputs, store: Store, day: date) -> DataFrame:
    """Load the stored snapshot dated ``day``, falling back to the carried-over balances.

    The carried-over balances can only seed a series. They cannot fill a gap after earlier stored
    snapshots, because they are not derived from those snapshots.
    """
    if store.snapshots.has(day):
        return store.snapshots.read(day)
    if (
        day != inputs.settings.carried_date
        or min(store.snapshots.days(), default=day) < day
    ):
        raise MissingInputError(
            f"there is no snapshot dated {day} in {store.snapshots.path}"
        )
    inputs.check("carried_balances")
    return inputs["carried_balances"]


def import_carried_balances(inputs: Inputs, store: Store) -> DataFrame:
    """Write the carried-over balances as a snapshot. Opening balances and changes are unknown."""
    day = inputs.settings.carried_date
    with stage(f"adopt the snapshot dated {day}"):
        inputs.check(
            "carried_balances", "products", "product_rules", record=store.checked
        )
        balances_df = (
            inputs["carried_balances"]
            .join(inputs.catalog.key_of_product, "product_id", "left")
            .withColumn("snapshot_date", lit(day))
        )
        return store.snapshots.replace(balances_df.to(SNAPSHOT), [day])


def run_backfill(
    inputs: Inputs,
    store: Store,
    first_date: date,
    last_date: date,
    dry_run: bool = False,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Recompute and return the snapshots dated ``first_date`` through ``last_date``.

    Starts from the snapshot dated the day before ``first_date``; ``holders`` lists its members,
    if already available. Readings previously merged into any of the dates are reapplied, except
    in a dry run. Later snapshots are not updated, so after correcting a past day, backfill through
    to the latest date.
    """

    def compute_snapshots(start: date, end: date) -> DataFrame:
        previous_df = load_closing_balances(inputs, store, start - DAY)
        buckets = store.snapshots.buckets_of(start - DAY)
        holders_df = holders if start == first_date else None
        return DailyRun(
            inputs, previous_df, start, end, buckets, holders_df
        ).snapshots()

    with stage(f"roll balances forward from {first_date - DAY} to {last_date}"):
        inputs.check(*DAILY_TABLES, record=None if dry_run else store.checked)
        if dry_run:
            return compute_snapshots(first_date, last_date)
        days, start = date_range(first_date, last_date), first_date
        adjusted_dates = set(filter(store.adjustments.has, days))
        for end in sorted({*adjusted_dates, last_date}):
            store.snapshots.replace(
                compute_snapshots(start, end), date_range(start, end)
            )
            if end in adjusted_dates:
                reapply_readings(inputs, store, end)
            start = end + DAY
        return store.snapshots.read_partitions(days)


def run_daily(
    inputs: Inputs,
    store: Store,
    snapshot_date: date,
    dry_run: bool = False,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Roll the previous day's snapshot forward to ``snapshot_date`` and return the result."""
    return run_backfill(inputs, store, snapshot_date, snapshot_date, dry_run, holders)


def run_catch_up(inputs: Inputs, store: Store, run_date: date) -> DataFrame:
    """Recompute the snapshot dated the day before ``run_date`` to include late-arriving rows.

    Returns the new balances with the previously stored closing balance (``first_closing``) and the
    difference (``restated``). Both are null for wallets that were not previously stored.
    """
    day = run_date - DAY
    stored_df = store.snapshots.read_partitions(
        [day] if store.snapshots.has(day) else []
    )
    # Materialize the old closing balances before their files are overwritten.
    old_closings_df = materialize(
        stored_df.selectExpr(*WALLET_KEY_COLUMNS, "closing AS first_closing")
    )
    return (
        run_daily(inputs, store, day)
        .join(old_closings_df, WALLET_KEY_COLUMNS, "left")
        .select(
            "snapshot_date",
            *WALLET_KEY_COLUMNS,
            "opening",
            "change_total",
            "closing",
            "first_closing",
        )
        .withColumn("restated", cast_to_total(expr("closing - first_closing")))
    )
