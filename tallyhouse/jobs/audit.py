"""Audit jobs that write findings on rebuilds and daily runs without modifying their output."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.audits import capture, crosschecks, negatives, remedies, replay
from tallyhouse.audits.negatives import STANDARD_WATCHLISTS, Watchlist
from tallyhouse.functions.clock import DAY, date_range
from tallyhouse.functions.ids import isin_ids
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.daily import DAILY_TABLES, load_closing_balances
from tallyhouse.jobs.rebuild import REBUILD_TABLES
from tallyhouse.jobs.status import stage
from tallyhouse.operators.activity import classify_transfers, map_bets_to_wallets
from tallyhouse.operators.catalog import CATALOG_TABLES
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.plans.daily import DailyRun
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.store import Store

PROPOSALS_TABLE = "proposed_corrections"


def audit_rebuild(
    inputs: Inputs,
    store: Store,
    cutoff: date,
    watchlists: Sequence[Watchlist] = STANDARD_WATCHLISTS,
) -> DataFrame:
    """Diagnose negative balances in a rebuild from the stored extract and propose corrections.

    Writes the audit tables to ``store.audit(cutoff)`` and returns the number of findings in each.
    """
    with stage(f"audit the rebuild to {cutoff}"):
        inputs.check(*REBUILD_TABLES, record=store.checked)
        rebuild = Rebuild.of(inputs, cutoff, store.readings.read()).pinned()
        timeline_df = replay.build_wallet_timeline(
            rebuild.bets_since_capture(), rebuild.transfers()
        )
        findings = {
            "watchlists": negatives.watchlists(
                rebuild.snapshot(), watchlists, inputs.catalog
            ),
            "first_overdrafts": replay.find_first_overdraft(timeline_df),
            "open_stakes": capture.find_stakes_open_past_cutoff(
                rebuild.bets_after_cutoff()
            ),
            PROPOSALS_TABLE: remedies.propose_corrections(rebuild),
        }
        return _write_and_count(findings, store.audit(cutoff))


def load_accepted_proposals(store: Store, cutoff: date, min_evidence: str) -> DataFrame:
    """Load the corrections from ``audit_rebuild`` whose evidence is at least ``min_evidence``."""
    accepted_levels = remedies.EVIDENCE_LEVELS[
        : remedies.EVIDENCE_LEVELS.index(min_evidence) + 1
    ]
    proposals_df = store.audit(cutoff).table(PROPOSALS_TABLE).read()
    return proposals_df.filter(proposals_df.evidence.isin(*accepted_levels))


def audit_day(
    inputs: Inputs,
    store: Store,
    snapshot_date: date,
    watchlists: Sequence[Watchlist] = STANDARD_WATCHLISTS,
) -> DataFrame:
    """Reconcile the day before ``snapshot_date`` and diagnose the wallets overdrawn on that day.

    Writes the audit tables to ``store.audit(snapshot_date)`` and returns the number of findings
    in each.
    """
    day = snapshot_date - DAY
    with stage(f"audit the daily step to {snapshot_date}"):
        inputs.check(*DAILY_TABLES, "bets", record=store.checked)
        run = DailyRun(
            inputs,
            load_closing_balances(inputs, store, day),
            snapshot_date,
            snapshot_date,
        )
        wallets_df = run.wallets()
        deltas_df = run.deltas()
        members_df = inputs["members"]
        report_df = negatives.build_negative_wallet_report(
            run.snapshots(), deltas_df, run.bets(), inputs.ledger(), day
        )
        findings = {
            "control_totals": crosschecks.compute_control_totals(
                run.movements(), wallets_df, day, day
            ),
            "orphans": crosschecks.orphan_activity(
                deltas_df, wallets_df, members_df, inputs.catalog
            ),
            "watchlists": negatives.watchlists(
                run.snapshots(), watchlists, inputs.catalog
            ),
            "casebook": report_df,
        }
        return _write_and_count(findings, store.audit(snapshot_date))


def run_watchlists(
    inputs: Inputs,
    store: Store,
    snapshot_dates: Sequence[date],
    watchlists: Sequence[Watchlist] = STANDARD_WATCHLISTS,
) -> DataFrame:
    """Write and return ranked watchlists for stored snapshots, overwriting each date partition."""
    days = sorted(set(snapshot_dates))
    with stage(f"list the negative wallets of {len(days)} snapshots"):
        inputs.check("product_rules", record=store.checked)
        ranked_df = negatives.watchlists(
            store.snapshots.read(*days), watchlists, inputs.catalog
        )
        return store.watchlists.replace(ranked_df, days)


def run_replay(
    inputs: Inputs,
    store: Store,
    first_date: date,
    last_date: date,
    member_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Replay ``first_date`` through ``last_date``, then write and return the result.

    Each day is replayed against the stored snapshot dated the following day. If ``member_ids`` is
    given, only those members are included.
    """
    days = date_range(first_date, last_date)
    with stage(f"replay the days from {first_date} to {last_date}"):
        inputs.check(
            *CATALOG_TABLES, "members", "account_log", "bets", record=store.checked
        )
        snapshots_df = store.snapshots.read(*(day + DAY for day in days))
        if member_ids is not None:
            inputs = inputs.for_members(member_ids)
            snapshots_df = snapshots_df.filter(isin_ids("member_id", member_ids))
        bets_df = map_bets_to_wallets(
            inputs.bets_paid(first_date, last_date + DAY),
            inputs["members"],
            inputs.catalog,
        )
        transfers_df = classify_transfers(
            inputs.ledger(first_date, last_date + DAY), inputs.catalog
        )
        return store.replays.replace(
            replay.replay_days(snapshots_df, bets_df, transfers_df), days
        )


def _write_and_count(
    findings: Mapping[str, DataFrame], audit_store: Store
) -> DataFrame:
    count_dfs = [
        audit_store.table(name)
        .replace(df)
        .selectExpr(f"'{name}' AS audit", "count(*) AS findings")
        for name, df in findings.items()
    ]
    return union_by_name(*count_dfs)
