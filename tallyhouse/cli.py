"""CLI with one subcommand per job. Jobs never read system time; the scheduler passes the date."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.audits.negatives import STANDARD_WATCHLISTS, Watchlist
from tallyhouse.audits.remedies import EVIDENCE_LEVELS
from tallyhouse.audits.replay import build_wallet_timeline
from tallyhouse.errors import MissingInputError, ReconciliationError
from tallyhouse.functions.clock import in_time_range
from tallyhouse.inputs import Inputs
from tallyhouse.jobs import audit, daily, exchange, upkeep
from tallyhouse.jobs.delivery import rebuild_from_sources
from tallyhouse.jobs.extract import run_extract
from tallyhouse.jobs.migration import Source, convert_sources, run_migration
from tallyhouse.jobs.nightly import run_nightly
from tallyhouse.jobs.readings import merge_readings
from tallyhouse.jobs.rebuild import run_rebuild
from tallyhouse.jobs.reconcile import run_reconciliation
from tallyhouse.jobs.report import run_central_openings, run_funds_statement, run_report
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.queries import named_queries
from tallyhouse.schemas import INPUT_SCHEMAS, WALLET_KEY_COLUMNS
from tallyhouse.session import build_session
from tallyhouse.settings import Settings
from tallyhouse.sources.conversion import TableDump
from tallyhouse.sources.database import Database
from tallyhouse.sources.feather import FeatherShards
from tallyhouse.store import Store
from tallyhouse.streaming import STREAM_JOBS, WalletBalances

Handler = Callable[..., DataFrame | None]
Argument = tuple[str, dict]

_COMMANDS: dict[str, tuple[Handler, Sequence[Argument]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("tallyhouse")
    logger.setLevel(logging.INFO)
    spark = build_session()
    try:
        store = Store(spark, args.store, args.buckets)
        handler_kwargs = {name: getattr(args, name) for name in args.parameters}
        result_df = args.handler(_build_inputs(args, store), store, **handler_kwargs)
    except (ReconciliationError, ValueError) as error:
        logger.error("stopped: %s", error)
        return 1
    if args.show and result_df is not None:
        result_df.show(args.show, truncate=False)
    return 0


def _build_inputs(args: argparse.Namespace, store: Store) -> Inputs:
    settings = args.settings and Settings.from_json(args.settings.read_text())
    inputs = Inputs(store.spark, args.data, settings)
    if args.product_csv:
        inputs = exchange.with_product_csv(inputs, args.product_csv)
    if args.monthly_ledger:
        if not store.ledger.partitions():
            raise MissingInputError(
                f"there is no monthly ledger at {store.ledger.path}"
            )
        inputs = exchange.with_monthly_ledger(inputs, store)
    if args.fetched_void_bets:
        inputs = exchange.with_fetched_void_bets(inputs, store)
    return inputs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Wallet reconciliation jobs."
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--store", required=True, help="root folder of the results")
    parser.add_argument(
        "--buckets", type=int, help="store snapshots in so many buckets by member"
    )
    parser.add_argument("--settings", type=Path, help="JSON file of settings")
    parser.add_argument(
        "--product-csv", help="take the product list from this CSV file"
    )
    for flag, kwargs in (
        _flag_argument(
            "--monthly-ledger", "take the ledger from the store's monthly table"
        ),
        _flag_argument(
            "--fetched-void-bets", "take refunds from the void bets in the store"
        ),
    ):
        parser.add_argument(flag, **kwargs)
    parser.add_argument(
        "--show", type=int, default=0, metavar="ROWS", help="print result rows"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parameters = [
            subparser.add_argument(flag, **kwargs).dest for flag, kwargs in arguments
        ]
        subparser.set_defaults(handler=handler, parameters=parameters)
    return parser


def _command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _argument(flag: str, help_text: str, **kwargs: object) -> Argument:
    return flag, {"help": help_text, **kwargs}


def _date_argument(flag: str, help_text: str, **kwargs: object) -> Argument:
    return _argument(flag, help_text, type=date.fromisoformat, **kwargs)


def _datetime_argument(flag: str, help_text: str) -> Argument:
    return _argument(flag, help_text, type=datetime.fromisoformat)


def _flag_argument(flag: str, help_text: str) -> Argument:
    return _argument(flag, help_text, action="store_true")


def _load_json(path: str) -> object:
    return json.loads(Path(path).read_text())


def _load_watchlists(path: str) -> list[Watchlist]:
    return [Watchlist(**fields) for fields in _load_json(path)]


_LISTS_ARG = _argument(
    "--lists",
    "JSON file of watchlists: name, reason, excluded, without_exempt, limit",
    type=_load_watchlists,
    default=STANDARD_WATCHLISTS,
)
_NAMES_ARG = _argument(
    "--names", "JSON file from declared to dumped column names", type=_load_json
)
_EDGES_ARG = _date_argument(
    "edges", "edges of the time slices, on the provider's clock", nargs="+"
)
_CUTOFF_ARG = _date_argument("cutoff", "date of the rebuilt snapshot")
_DRY_RUN_ARG = _flag_argument("--dry-run", "store nothing; use with --show")
_DATABASE_ARG = _argument(
    "database", "JSON file with the JDBC url and options", type=Path
)
_SPLIT_ON_ARG = _argument(
    "--split-on", "whole-number column to fetch ranges of", required=True
)
_ROWS_PER_FILE_ARG = _argument(
    "--rows-per-file", "most rows in one file", type=int, default=exchange.ROWS_PER_FILE
)


def _connect(inputs: Inputs, config_path: Path) -> Database:
    """Create a ``Database`` from a JSON file, which keeps credentials out of the process list."""
    return Database(inputs.spark, **json.loads(config_path.read_text()))


def _resolve_source(
    inputs: Inputs, path: str, shards: str | None = None, names: dict | None = None
) -> Source:
    """Return the Parquet dump at ``path``, or its Feather files with ``shards`` in their name."""
    if shards is None:
        return TableDump(inputs.spark.read.parquet(path), names or {})
    return FeatherShards(inputs.spark, path, shards, names or {})


@_command(
    "extract",
    _datetime_argument("--start", "first capture time"),
    _datetime_argument("--end", "last capture time"),
)
def _extract(inputs, store, start, end):
    """Extract and write the corrected wallet readings."""
    settings = inputs.settings
    return run_extract(
        inputs, store, start or settings.captured_from, end or settings.captured_to
    )


@_command(
    "rebuild",
    _CUTOFF_ARG,
    _argument(
        "--accept",
        "apply the audit's proposals down to this evidence",
        choices=EVIDENCE_LEVELS,
    ),
    _flag_argument("--strict", "stop on bets of unmapped game types"),
    _flag_argument(
        "--fill-missing", "assume an empty wallet where the capture skipped a product"
    ),
    _flag_argument("--count-once", "count a bet placed exactly at the capture once"),
    _flag_argument("--carry-refunds", "let refunds reach the closing balance"),
)
def _rebuild(inputs, store, cutoff, accept, **switches):
    """Rebuild all balances from the stored extract up to a cutoff."""
    corrections_df = (
        audit.load_accepted_proposals(store, cutoff, accept) if accept else None
    )
    return run_rebuild(
        inputs, store, cutoff, store.readings.read(), top_ups=corrections_df, **switches
    )


@_command(
    "rebuild-from-sources",
    _CUTOFF_ARG,
    _argument("readings", "Parquet dump of the wallet readings"),
    _argument("products", "Parquet dump of the products"),
    _EDGES_ARG,
    _NAMES_ARG,
)
def _rebuild_from_sources(inputs, store, cutoff, readings, products, edges, names):
    """Convert database dumps, store all sources and rebuild from them."""
    dumps = (
        _resolve_source(inputs, path, names=names) for path in (readings, products)
    )
    return rebuild_from_sources(inputs, store, *dumps, edges, cutoff)


@_command(
    "take-over",
    _argument(
        "sources", "JSON file with each table's path, shards and names", type=_load_json
    ),
    _CUTOFF_ARG,
    _date_argument("carried_date", "date of the balances that are handed over"),
)
def _migrate(inputs, store, sources, cutoff, carried_date):
    """Migrate another installation's files, then rebuild, roll forward and report."""
    resolved_sources = {
        name: _resolve_source(inputs, **config) for name, config in sources.items()
    }
    return run_migration(inputs, store, resolved_sources, cutoff, carried_date)


@_command(
    "absorb",
    _date_argument(
        "snapshot_date", "date of the snapshot to restate, normally the latest"
    ),
    _argument("readings", "Parquet dump of the new wallet readings"),
    _NAMES_ARG,
)
def _merge_readings(inputs, store, snapshot_date, readings, names):
    """Merge new wallet readings into a stored snapshot."""
    source = _resolve_source(inputs, readings, names=names)
    readings_df = convert_sources(inputs, {"wallet_snapshot": source})[
        "wallet_snapshot"
    ]
    return merge_readings(inputs, store, snapshot_date, readings_df).filter(
        "status != 'carried'"
    )


@_command("nightly", _date_argument("run_dates", "normally just today", nargs="+"))
def _nightly(inputs, store, run_dates):
    """Update the monthly ledger, recompute yesterday's balances, compute today's and report."""
    return run_nightly(inputs, store, run_dates)


@_command(
    "daily",
    _date_argument("snapshot_date", "date of the new snapshot, normally today"),
    _DRY_RUN_ARG,
)
def _daily(inputs, store, snapshot_date, dry_run):
    """Roll the balances forward by one day."""
    return daily.run_daily(inputs, store, snapshot_date, dry_run)


@_command("catch-up", _date_argument("run_date", "normally today"))
def _catch_up(inputs, store, run_date):
    """Recompute yesterday's snapshot to include late-arriving rows."""
    return daily.run_catch_up(inputs, store, run_date)


@_command(
    "backfill",
    _date_argument("first", "first snapshot date"),
    _date_argument("last", "last one"),
    _DRY_RUN_ARG,
)
def _backfill(inputs, store, first, last, dry_run):
    """Recompute a range of daily snapshots."""
    return daily.run_backfill(inputs, store, first, last, dry_run)


@_command(
    "report", _date_argument("report_date", "day to report on, normally yesterday")
)
def _report(inputs, store, report_date):
    """Write the revenue gap report for one day."""
    return run_report(inputs, store, report_date).orderBy("gap", "member_id")


@_command(
    "central-openings",
    _date_argument("first", "first date"),
    _date_argument("last", "last one"),
)
def _central_openings(inputs, store, first, last):
    """Write each member's opening central balance for every day in a date range."""
    return run_central_openings(inputs, store, first, last).orderBy(
        "member_id", "balance_date"
    )


@_command(
    "funds",
    _date_argument("day", "a day that has been rolled forward, normally yesterday"),
)
def _funds(inputs, store, day):
    """Write each member's opening funds, closing funds and unexplained change for one day."""
    return run_funds_statement(inputs, store, day).orderBy("unexplained", "member_id")


@_command(
    "reconcile",
    _CUTOFF_ARG,
    _flag_argument("--start-over", "run finished stages again"),
)
def _reconcile(inputs, store, cutoff, start_over):
    """Run or resume the extract, rebuild, daily and report stages."""
    return run_reconciliation(inputs, store, cutoff, start_over).orderBy(
        "gap", "member_id"
    )


@_command("audit-rebuild", _CUTOFF_ARG, _LISTS_ARG)
def _audit_rebuild(inputs, store, cutoff, lists):
    """Diagnose negative wallet balances in a rebuild and propose corrections."""
    return audit.audit_rebuild(inputs, store, cutoff, lists)


@_command(
    "audit-day",
    _date_argument("snapshot_date", "date of the snapshot to audit"),
    _LISTS_ARG,
)
def _audit_day(inputs, store, snapshot_date, lists):
    """Write a day's control totals, orphan activity, watchlists and negative wallet report."""
    return audit.audit_day(inputs, store, snapshot_date, lists)


@_command(
    "watchlists",
    _date_argument("snapshot_dates", "by default all stored ones", nargs="*"),
    _LISTS_ARG,
)
def _watchlists(inputs, store, snapshot_dates, lists):
    """Write ranked watchlists of negative wallets for stored snapshots."""
    watchlists_df = audit.run_watchlists(
        inputs, store, snapshot_dates or store.snapshots.days(), lists
    )
    return watchlists_df.orderBy("snapshot_date", "list_name", "worst_rank")


@_command(
    "replay-days",
    _date_argument("first", "first day of activity"),
    _date_argument("last", "last one"),
    _argument("--members", "only these member ids", type=int, nargs="+"),
)
def _replay_days(inputs, store, first, last, members):
    """Replay each day from its stored opening balances and compare with its closing balances."""
    replay_df = audit.run_replay(inputs, store, first, last, members)
    return replay_df.orderBy("activity_date", *WALLET_KEY_COLUMNS, "step_no")


@_command(
    "replay", _CUTOFF_ARG, _argument("members", "member ids", type=int, nargs="+")
)
def _replay(inputs, store, cutoff, members):
    """Write the given members' wallet timelines from capture time to a cutoff."""
    rebuild = Rebuild.of(inputs.for_members(members), cutoff).pinned()
    timeline_df = build_wallet_timeline(
        rebuild.bets_since_capture(), rebuild.transfers()
    )
    return (
        store.table("replay")
        .replace(timeline_df)
        .orderBy(*WALLET_KEY_COLUMNS, "step_no")
    )


@_command("validate")
def _validate(inputs, store):
    """Validate the input schemas and count invalid rows."""
    return upkeep.run_validation(inputs, store).orderBy("table_name", "check_name")


@_command("quarantine")
def _quarantine(inputs, store):
    """Split the ledger into valid and invalid entries."""
    return upkeep.run_quarantine(inputs, store)


@_command("archive-ledger")
def _archive_ledger(inputs, store):
    """Write the ledger partitioned by month."""
    upkeep.archive_ledger(inputs, store)


@_command(
    "merge-bets",
    _datetime_argument("--start", "first load time"),
    _datetime_argument("--end", "end, excluded"),
)
def _merge_bets(inputs, store, start, end):
    """Upsert a batch of bets into the current bets table."""
    inputs.check("bets", record=store.checked)
    upkeep.upsert_bets(
        store, inputs["bets"].filter(in_time_range("loaded_at", start, end))
    )
    return store.current_bets.read()


@_command(
    "history",
    _date_argument("--merge", "merge this one snapshot instead of building anew"),
)
def _history(inputs, store, merge):
    """Build or update the SCD Type 2 balance history from stored snapshots."""
    if merge:
        upkeep.merge_balance_day(store, store.snapshots.read(merge), merge)
    else:
        upkeep.build_balance_history(store, store.snapshots.read())
    return store.balance_history.read()


@_command(
    "export-bets",
    _date_argument("start", "first payout date"),
    _date_argument("end", "end of the period, excluded"),
    _argument("--members", "only these member ids", type=int, nargs="+"),
    _argument("--game-type", "only this game type"),
)
def _export_bets(inputs, store, start, end, members, game_type):
    """Export bets as CSV with timestamps in the providers' time zone."""
    return exchange.export_member_bets(inputs, store, start, end, members, game_type)


@_command(
    "ingest-feather",
    _argument("folder", "folder of the shards"),
    _argument(
        "table", "input table, whose name the shards contain", choices=INPUT_SCHEMAS
    ),
)
def _ingest_feather(inputs, store, folder, table):
    """Ingest a directory of Feather shards into one table."""
    return exchange.ingest_feather(store, folder, table, INPUT_SCHEMAS[table])


@_command(
    "dump-table",
    _DATABASE_ARG,
    _argument("table", "name of the database table"),
    _argument("--where", "condition in Spark SQL"),
    _argument("--prefix", "put this before the stored table's name", default=""),
    _SPLIT_ON_ARG,
    _ROWS_PER_FILE_ARG,
)
def _dump_table(inputs, store, database, table, where, prefix, split_on, rows_per_file):
    """Dump a database table to files with a maximum row count."""
    source_df = _connect(inputs, database).table_in_chunks(
        table, split_on, rows_per_file, where
    )
    return exchange.dump_table(
        store, source_df, table, rows_per_file=rows_per_file, prefix=prefix
    )


@_command(
    "dump-query",
    _DATABASE_ARG,
    _argument("sql", "query in the database's dialect"),
    _argument("name", "name of the stored table"),
    _SPLIT_ON_ARG,
    _ROWS_PER_FILE_ARG,
)
def _dump_query(inputs, store, database, sql, name, split_on, rows_per_file):
    """Fetch a large query result in parallel chunks and store it."""
    source_db = _connect(inputs, database)
    return exchange.dump_query(store, source_db, sql, name, split_on, rows_per_file)


@_command(
    "fetch-void-bets",
    _DATABASE_ARG,
    _argument(
        "table", "the provider's table or a view, with the columns of sport_feed"
    ),
    _EDGES_ARG,
    _argument(
        "--time-column", "the bet time as the database spells it", default="bet_time"
    ),
)
def _fetch_void_bets(inputs, store, database, table, edges, time_column):
    """Fetch a provider's void bets with one query per time slice."""
    feed = _connect(inputs, database).table_in_slices(table, time_column, edges)
    return exchange.dump_table(
        store, exchange.fetch_void_bets(feed, edges), exchange.VOID_BETS
    )


@_command(
    "stream",
    _argument("name", "streaming job", choices=STREAM_JOBS),
    _argument("--every", "keep running at this interval, such as '1 minute'"),
    _date_argument(
        "--snapshot", "for wallet_balances: date of the snapshot to start from"
    ),
)
def _stream(inputs, store, name, every, snapshot):
    """Run a streaming job over the available data, or keep it running on a trigger interval."""
    if snapshot and STREAM_JOBS[name] is not WalletBalances:
        raise ValueError(f"{name} starts from no snapshot")
    job = STREAM_JOBS[name](
        inputs, store, **({"snapshot_date": snapshot} if snapshot else {})
    )
    job.start(every).awaitTermination()
    return job.read()


@_command(
    "query", _argument("name", "%(choices)s", choices=named_queries(), metavar="NAME")
)
def _query(inputs, store, name):
    """Run a predefined query, always with the default settings, and write it to query_NAME."""
    return store.table(f"query_{name}").replace(
        named_queries()[name](inputs.spark, inputs.folder)
    )
