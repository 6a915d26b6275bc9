"""Migration job for an existing installation whose files use different column names and types."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, monotonically_increasing_id

from tallyhouse.functions.clock import DAY, instant
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.daily import DAILY_TABLES, import_carried_balances, run_daily
from tallyhouse.jobs.exchange import dump_table
from tallyhouse.jobs.extract import EXTRACT_TABLES
from tallyhouse.jobs.rebuild import REBUILD_TABLES, run_rebuild
from tallyhouse.jobs.report import run_report
from tallyhouse.jobs.status import stage
from tallyhouse.jobs.upkeep import archive_ledger
from tallyhouse.schemas import INPUT_SCHEMAS
from tallyhouse.session import force_evaluation
from tallyhouse.sources.conversion import TableDump
from tallyhouse.sources.feather import FeatherShards
from tallyhouse.sources.ledger_archive import LedgerArchive
from tallyhouse.store import Store

Source = TableDump | FeatherShards

ROW_IDS = ("entry_id", "bet_id")
# Surrogate ids increase from this value in file order, so they do not collide with real ids.
FIRST_SURROGATE_ID = -(2**63)
# Rows without a load time are treated as loaded before any run.
DEFAULT_LOAD_TIME = datetime(1970, 1, 1)


def convert_sources(inputs: Inputs, sources: Mapping[str, Source]) -> Inputs:
    """Return ``inputs`` with tables overridden by ``sources``, eagerly validating every value.

    A source may omit row ids and load times. The audits and streams require both, so missing
    values are filled with negative surrogate ids and ``DEFAULT_LOAD_TIME``.
    """
    tables = {}
    for name, source in sources.items():
        with stage(f"convert {name}"):
            optional_columns = {*ROW_IDS, "loaded_at"}.difference(source.names)
            df = source.converted(INPUT_SCHEMAS[name], optional_columns)
            force_evaluation(df)
        defaults = dict.fromkeys(
            ROW_IDS, monotonically_increasing_id() + FIRST_SURROGATE_ID
        )
        defaults["loaded_at"] = instant(DEFAULT_LOAD_TIME)
        tables[name] = df.withColumns(
            {
                col: coalesce(col, value)
                for col, value in defaults.items()
                if col in df.columns
            }
        )
    return inputs.replacing(**tables)


def run_migration(
    inputs: Inputs,
    store: Store,
    sources: Mapping[str, Source],
    cutoff: date,
    carried_date: date,
) -> DataFrame:
    """Write ``sources`` with the declared schemas, then run the rebuild, daily and report jobs.

    Any input table can be a source; ``inputs`` supplies the rest. The ledger is partitioned by
    month, and the carried balances become the snapshot dated ``carried_date``. Nothing is written
    unless all sources convert losslessly, and a rerun overwrites the previous output.

    Returns the snapshots for ``cutoff`` and for the day after ``carried_date``. In the latter,
    ``central_opening`` and ``gap`` are populated for members in the ``carried_date`` report.
    """
    inputs = convert_sources(inputs, sources)
    inputs.settings = replace(inputs.settings, carried_date=carried_date)
    required_tables = (
        *EXTRACT_TABLES,
        *REBUILD_TABLES,
        *DAILY_TABLES,
        "carried_balances",
    )
    inputs.check(*required_tables, record=store.checked)

    import_carried_balances(inputs, store)
    to_stage = sources.keys() - {"carried_balances"}
    staged = inputs.replacing(
        **{name: _stored(inputs, store, name) for name in sorted(to_stage)}
    )

    run_rebuild(staged, store, cutoff)
    run_daily(staged, store, carried_date + DAY)
    report = run_report(staged, store, carried_date).selectExpr(
        "report_date + 1 AS snapshot_date", "member_id", "central_opening", "gap"
    )
    snapshots = store.snapshots.read(*{cutoff, carried_date + DAY})
    return snapshots.join(report, ["snapshot_date", "member_id"], "left")


def _stored(inputs: Inputs, store: Store, name: str) -> DataFrame | LedgerArchive:
    if name != "account_log":
        return dump_table(store, inputs[name], name)
    archive_ledger(inputs, store)
    return store.ledger
