"""Maintenance jobs that validate inputs and keep derived tables up to date."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.audits.ledger import VALID_STATUS, classify_entries
from tallyhouse.audits.quality import run_input_checks
from tallyhouse.errors import OutOfOrderError
from tallyhouse.functions.clock import DAY
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.status import stage
from tallyhouse.operators.catalog import CATALOG_TABLES
from tallyhouse.operators.history import build_balance_periods, update_balance_periods
from tallyhouse.operators.settlements import (
    SETTLEMENT_ORDER,
    CHANGE_DETECTION_COLUMNS,
    get_new_or_updated_settlements,
)
from tallyhouse.schemas import BETS
from tallyhouse.session import materialize
from tallyhouse.sources.merged import NULL_DATE_PARTITION
from tallyhouse.sources.parquet import require_schema
from tallyhouse.store import Store

LATEST_DAY_TABLE = "balance_history_newest_day"


def run_validation(inputs: Inputs, store: Store) -> DataFrame:
    """Stop on a missing column or a wrong type; else store and return the faulty row counts."""
    with stage("validate inputs"):
        fact_tables = ("wallet_snapshot", "account_log", "bets", "daily_summary")
        inputs.check(*CATALOG_TABLES, "members", *fact_tables, record=store.checked)
        return store.table("input_checks").replace(run_input_checks(inputs))


def run_quarantine(inputs: Inputs, store: Store) -> DataFrame:
    """Write valid and invalid ledger entries to separate tables and return their union."""
    with stage("quarantine ledger entries"):
        inputs.check("account_log", record=store.checked)
        entries = materialize(classify_entries(inputs["account_log"]))
        is_valid = col("status") == VALID_STATUS
        valid_entries = store.table("clean_ledger").replace(entries.filter(is_valid))
        invalid_entries = entries.filter(~is_valid).hint("rebalance")
        return valid_entries.unionByName(
            store.table("quarantined_ledger").replace(invalid_entries)
        )


def archive_ledger(inputs: Inputs, store: Store) -> None:
    """Write the ledger partitioned by month, overwriting the months it covers."""
    with stage("archive the ledger by month"):
        inputs.check("account_log", record=store.checked)
        store.ledger.store(inputs["account_log"])


def upsert_bets(store: Store, batch: DataFrame) -> None:
    """Upsert a batch into the current bets: insert new bets and update resettled ones."""
    with stage("merge a load of bets"):
        require_schema("the load", batch.schema, BETS)
        table = store.current_bets
        bets = batch.select(*BETS.names)
        source_summary = table.outline(bets, CHANGE_DETECTION_COLUMNS)
        affected_partitions = table.partitions_of(source_summary)
        target_summary = table.outline(
            table.read(affected_partitions), CHANGE_DETECTION_COLUMNS
        )
        changed_partitions = table.topped_by(
            source_summary, target_summary, CHANGE_DETECTION_COLUMNS
        )
        # Avoid rewriting id-range partitions for which the batch has only redelivered rows.
        if partitions_to_check := affected_partitions - changed_partitions:
            updates = get_new_or_updated_settlements(
                table.filed_in(bets, partitions_to_check),
                table.read(partitions_to_check),
            )
            changed_partitions |= table.partitions_of(updates)
        table.merge_versions(
            bets,
            SETTLEMENT_ORDER,
            table.rows_in(changed_partitions, source_summary, target_summary),
        )


def build_balance_history(store: Store, snapshots: DataFrame) -> None:
    """Build and write the history of balance periods from consecutive daily ``snapshots``."""
    with stage("build the balance history"):
        days = sorted(
            day for (day,) in snapshots.select("snapshot_date").distinct().collect()
        )
        for previous_day, next_day in pairwise(days):
            _validate_next_day(previous_day, next_day)
        store.balance_history.replace(build_balance_periods(snapshots))
        _write_latest_day(store, days[-1] if days else None)


def merge_balance_day(store: Store, snapshot: DataFrame, day: date) -> None:
    """Merge the snapshot for ``day`` into the balance history, adding or restating the latest day.

    Only open periods and those ending on that day are read and rewritten.
    """
    with stage(f"merge {day} into the balance history"):
        watermark_table = store.table(LATEST_DAY_TABLE)
        latest_day = (
            watermark_table.read().first().day
            if watermark_table.completed_at()
            else None
        )
        if latest_day is not None and day != latest_day:
            _validate_next_day(latest_day, day)
        history = store.balance_history
        partitions = [NULL_DATE_PARTITION, day.isoformat()]
        history.replace(
            update_balance_periods(history.read(partitions), snapshot, day), partitions
        )
        _write_latest_day(store, day)


def _validate_next_day(latest_day: date, day: date) -> None:
    """Reject out-of-order days and gaps. A period spanning a gap implies an unobserved balance."""
    if day < latest_day:
        raise OutOfOrderError(
            f"the history runs past {day}; build it anew to restate that day"
        )
    if day > latest_day + DAY:
        raise OutOfOrderError(
            f"the history needs the snapshot of {latest_day + DAY} before {day}"
        )


def _write_latest_day(store: Store, day: date | None) -> None:
    watermark = store.spark.range(1, numPartitions=1).select(
        lit(day).cast("date").alias("day")
    )
    store.table(LATEST_DAY_TABLE).replace(watermark)
