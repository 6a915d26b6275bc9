"""Audit queries for the inputs, wallet capture, ledger, bets and resulting balances."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import (
    backtest,
    capture,
    chain,
    crosschecks,
    duplicates,
    ledger,
    negatives,
    quality,
    remedies,
    replay,
    turnover,
)
from tallyhouse.functions.clock import DAY
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.audit import run_replay, run_watchlists
from tallyhouse.jobs.daily import run_backfill
from tallyhouse.jobs.rebuild import run_rebuild
from tallyhouse.jobs.upkeep import run_quarantine, run_validation
from tallyhouse.operators.activity import (
    IS_VOID,
    classify_transfers,
    map_bets_to_wallets,
    map_void_bets_to_wallets,
)
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.revenue import cash_entries
from tallyhouse.operators.wallets import drop_shared_wallets, deduplicate_readings
from tallyhouse.plans.rebuild import (
    Rebuild,
    load_latest_corrected_readings,
    load_uncorrected_readings,
)
from tallyhouse.queries.period import (
    DISPUTED_PERIOD,
    FIRST_SNAPSHOT_DATE,
    LAST_SNAPSHOT_DATE,
    REBUILD_CUTOFF,
    REPORT_DATE,
    run_first_day,
    run_first_week,
    run_standard_rebuild,
)
from tallyhouse.store import Store

WORST_NEW_WATCHLIST = negatives.Watchlist("worst_new", "newly", excluded=[14], limit=10)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that the balance jobs would drop, double-count or misinterpret."""
    return run_validation(Inputs(spark, data_dir), Store.scratch(spark))


def unmapped_game_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find game types with no wallet mapping, so that aliases can be added for them."""
    inputs = Inputs(spark, data_dir)
    game_results = union_by_name(
        quality.normalize_bets(inputs["bets"]),
        quality.normalize_summary(inputs.summary()),
    )
    return quality.find_unmapped_game_types(game_results, inputs.catalog)


def unmatched_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player names in the bets that match no member, and suggest a likely match."""
    inputs = Inputs(spark, data_dir)
    return quality.find_unmatched_players(inputs["bets"], inputs["members"])


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows arriving too late for the daily run and its rerun, to size the lookback window."""
    inputs = Inputs(spark, data_dir)
    normalized_rows = union_by_name(
        quality.normalize_ledger(inputs["account_log"]),
        quality.normalize_bets(inputs["bets"]),
        quality.normalize_summary(inputs["daily_summary"]),
    )
    return quality.summarize_late_arrivals(
        normalized_rows, inputs.settings.daily_run_hour
    )


def member_wallet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products are present in or missing from the raw capture for each member."""
    inputs = Inputs(spark, data_dir)
    return capture.compute_wallet_coverage(inputs["wallet_snapshot"], inputs.catalog)


def snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets with multiple readings in the raw capture."""
    return capture.find_snapshot_conflicts(Inputs(spark, data_dir)["wallet_snapshot"])


def shared_wallet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that products configured to share a wallet reported the same balance."""
    inputs = Inputs(spark, data_dir)
    return capture.check_shared_wallets(
        load_latest_corrected_readings(inputs), inputs.catalog
    )


def shared_wallet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bets the rebuild includes and transfers it drops per shared-wallet product."""
    rebuild = run_standard_rebuild(spark, data_dir).pinned()
    catalog = rebuild.inputs.catalog
    transfers = classify_transfers(rebuild.ledger(), catalog)
    return capture.shared_wallet_activity(
        rebuild.bets_since_capture(), transfers, rebuild.wallets, catalog
    )


def backtest_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the computed balance against each subsequent reading of a wallet."""
    inputs = Inputs(spark, data_dir)
    members = inputs["members"]
    catalog = inputs.catalog
    offset_hours = inputs.settings.feed_offset_hours
    readings = deduplicate_readings(
        inputs["wallet_snapshot"].filter("captured_at IS NOT NULL")
    )
    bets = union_by_name(
        map_bets_to_wallets(inputs["bets"], members, catalog),
        map_void_bets_to_wallets(
            inputs["sport_feed"].filter(IS_VOID), members, catalog, offset_hours
        ),
    )
    transfers = classify_transfers(inputs.ledger(), catalog)
    return backtest.backtest_readings(
        drop_shared_wallets(readings, catalog), bets, transfers
    )


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of each manual correction on its matching wallet reading, if any."""
    inputs = Inputs(spark, data_dir)
    return capture.correction_audit(
        load_uncorrected_readings(inputs), inputs["balance_corrections"]
    )


def stakes_open_past_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stakes of bets placed before the capture and still unpaid at the rebuild cutoff."""
    return capture.find_stakes_open_past_cutoff(
        run_standard_rebuild(spark, data_dir).bets_after_cutoff()
    )


def quarantine_account_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ledger into valid and quarantined entries, and return each entry's status."""
    entries = run_quarantine(Inputs(spark, data_dir), Store.scratch(spark))
    return entries.select(
        "entry_id", "member_id", "added_at", "amount", "status", "copies"
    )


def ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries where a member's central balance is inconsistent with the previous entry."""
    return ledger.ledger_gaps(Inputs(spark, data_dir).ledger())


def ledger_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ledger entries with tied timestamps by balance chain to eliminate false gaps."""
    return chain.order_by_balance_chain(Inputs(spark, data_dir).ledger())


def manual_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List manual adjustments made by staff and how the report classifies them."""
    inputs = Inputs(spark, data_dir)
    return ledger.get_manual_adjustments(
        inputs.ledger(inputs.settings.ledger_start), inputs["members"]
    )


def ledger_label_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ledger label with its volume and how the jobs classify it."""
    inputs = Inputs(spark, data_dir)
    return ledger.summarize_labels(inputs["account_log"], inputs.catalog)


def withdrawal_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each withdrawal with the latest preceding deposit and the turnover in between."""
    inputs = Inputs(spark, data_dir)
    entries = cash_entries(inputs.ledger())
    return turnover.withdrawal_turnover(entries, inputs["bets"], inputs["members"])


def duplicate_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payouts in the disputed period that share a member, game and timestamp."""
    inputs = Inputs(spark, data_dir)
    return duplicates.find_duplicate_payouts(
        inputs.bets_paid(*DISPUTED_PERIOD), inputs["members"]
    )


def duplicate_bet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of bet IDs that appear to be the same bet paid multiple times."""
    return duplicates.find_duplicate_bet_clusters(Inputs(spark, data_dir)["bets"])


def bet_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's bets since capture, with the cumulative balance change."""
    return replay.replay_bets(
        run_standard_rebuild(spark, data_dir).bets_since_capture()
    )


def transfer_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's transfers since capture, with a running total."""
    return replay.replay_transfers(run_standard_rebuild(spark, data_dir).transfers())


def wallet_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's bets and transfers since capture, with a running balance."""
    rebuild = run_standard_rebuild(spark, data_dir).pinned()
    return replay.build_wallet_timeline(
        rebuild.bets_since_capture(), rebuild.transfers()
    )


def daily_wallet_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each wallet's bets and transfers on the report date from its opening balance."""
    daily_run = run_first_day(spark, data_dir)
    return replay.build_wallet_timeline(daily_run.bets(), daily_run.transfers())


def replay_wallet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each day of the week from its stored opening balance and compare with its closing."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    run_backfill(inputs, store, FIRST_SNAPSHOT_DATE, LAST_SNAPSHOT_DATE)
    return run_replay(
        inputs, store, FIRST_SNAPSHOT_DATE - DAY, LAST_SNAPSHOT_DATE - DAY
    )


def first_overdraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first event at which each wallet's running balance goes negative."""
    return replay.find_first_overdraft(wallet_timeline(spark, data_dir))


def active_negative_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most negative rebuilt wallets whose balance changed, excluding exempt products."""
    rebuild = run_standard_rebuild(spark, data_dir).pinned()
    non_exempt_wallets = negatives.without_exempt(
        rebuild.snapshot(), rebuild.inputs.catalog
    )
    return negatives.rank_active_negative_wallets(
        non_exempt_wallets, rebuild.inputs.settings.report_size
    )


def propose_balance_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a cause and a correction for each negative rebuilt wallet, where possible."""
    return remedies.propose_corrections(run_standard_rebuild(spark, data_dir).pinned())


def newly_negative_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the wallets that went negative in the daily run, most negative first."""
    return negatives.rank_newly_negative_wallets(
        run_first_day(spark, data_dir).snapshots()
    )


def negative_wallet_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three ranked watchlists of negative wallets for the rebuilt and daily snapshots."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    # Backfill first: it starts from the carried-over snapshot only if the store has no earlier one.
    run_backfill(inputs, store, FIRST_SNAPSHOT_DATE, LAST_SNAPSHOT_DATE)
    run_rebuild(inputs, store, REBUILD_CUTOFF)
    watchlists = [*negatives.STANDARD_WATCHLISTS, WORST_NEW_WATCHLIST]
    return run_watchlists(inputs, store, store.snapshots.days(), watchlists)


def negative_wallet_casebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the summary, bets, transfers and ledger gaps for each newly negative wallet."""
    daily_run = run_first_day(spark, data_dir)
    inputs = daily_run.inputs
    paid_bets = inputs.bets_paid(REPORT_DATE, REPORT_DATE + DAY)
    mapped_bets = map_bets_to_wallets(paid_bets, inputs["members"], inputs.catalog)
    return negatives.build_negative_wallet_report(
        daily_run.snapshots(),
        daily_run.deltas(),
        mapped_bets,
        inputs.ledger(),
        REPORT_DATE,
    )


def negative_balance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each wallet's streaks of consecutive days with a negative balance during the week."""
    week_run = run_first_week(spark, data_dir)
    return negatives.find_negative_streaks(week_run.snapshots(), week_run.last)


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the week's deltas that are dropped for lack of a tracked wallet, with the reason."""
    week_run = run_first_week(spark, data_dir)
    members = week_run.inputs["members"]
    catalog = week_run.inputs.catalog
    return crosschecks.orphan_activity(
        week_run.deltas(), week_run.wallets(), members, catalog
    )


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily control totals to verify each movement was applied or dropped for a known reason."""
    week_run = run_first_week(spark, data_dir)
    activity_date_range = week_run.first - DAY, week_run.last - DAY
    return crosschecks.compute_control_totals(
        week_run.movements(), week_run.wallets(), *activity_date_range
    )


def summary_vs_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the summary (daily job input) and the bets (rebuild input)."""
    inputs = Inputs(spark, data_dir)
    return crosschecks.summary_vs_bets(
        inputs.summary(), inputs["bets"], inputs["members"]
    )


def sport_feed_vs_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the sports provider's feed and the platform's bets."""
    inputs = Inputs(spark, data_dir)
    return crosschecks.compare_feed_to_bets(
        inputs["sport_feed"],
        inputs["bets"],
        inputs.catalog,
        inputs.settings.feed_offset_hours,
    )


def rebuild_vs_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets whose balance differs between a full rebuild and the incremental daily run."""
    daily_run = run_first_day(spark, data_dir)
    rebuilt_balances = Rebuild.of(daily_run.inputs, daily_run.last).pinned().closings()
    return crosschecks.find_balance_drift(rebuilt_balances, daily_run.snapshots())
