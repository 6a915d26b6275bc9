"""Verify sign conventions and boundary rules against hand-calculated expected values."""

import pytest

from tallyhouse.audits.duplicates import find_duplicate_payouts
from tallyhouse.audits.ledger import ledger_gaps
from tallyhouse.audits.negatives import (
    rank_active_negative_wallets,
    rank_newly_negative_wallets,
)
from tallyhouse.audits.replay import build_wallet_timeline
from tallyhouse.jobs.reconcile import run_reconciliation
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.schemas import WALLET_KEY_COLUMNS
from tests.support.example import ALPHA, ANN, BOB, CY, DEE, SPORT
from tests.support.tables import at, parse_date, to_tuples

CUTOFF = parse_date("03-07")


@pytest.fixture
def rebuild(example):
    return Rebuild.of(example, CUTOFF).pinned()


def test_rebuild_computes_balance_components(rebuild):
    component_columns = [
        "balance",
        "straddle_change",
        "later_change",
        "net_transfer",
        "refund",
    ]
    assert sorted(
        to_tuples(rebuild.terms(), *WALLET_KEY_COLUMNS, *component_columns)
    ) == [
        (ANN, ALPHA, 100, 25, 5, 40, 0),
        (ANN, SPORT, 50, 0, -30, -10, 25),
        (BOB, ALPHA, 0, 0, 0, 45, 0),
        (BOB, SPORT, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("switches", "alpha_closing", "sport_closing"),
    [
        ({}, 170, 10),
        ({"count_once": True}, 165, 10),
        ({"carry_refunds": True}, 170, 35),
    ],
)
def test_each_snapshot_flag_corrects_one_discrepancy(
    rebuild, switches, alpha_closing, sport_closing
):
    snapshot_df = rebuild.snapshot(**switches).filter(f"member_id = {ANN}")
    assert sorted(to_tuples(snapshot_df, "product_id", "opening", "closing")) == [
        (ALPHA, 100, alpha_closing),
        (SPORT, 75, sport_closing),
    ]


def test_timeline_final_balance_counts_each_bet_once(rebuild):
    timeline_df = build_wallet_timeline(
        rebuild.bets_since_capture(), rebuild.transfers()
    )
    wallet_df = timeline_df.filter(f"member_id = {ANN} AND product_id = {ALPHA}")
    assert sorted(to_tuples(wallet_df, "step_no", "kind", "implied_balance")) == [
        (1, "bet", 110),
        (2, "bet", 125),
        (3, "transfer", 165),
    ]


def test_reconciliation_produces_daily_snapshot_report_and_negative_wallets(
    example, store
):
    report_df = run_reconciliation(example, store, CUTOFF)

    snapshot_df = store.snapshots.read(parse_date("03-08"))
    assert sorted(
        to_tuples(snapshot_df, *WALLET_KEY_COLUMNS, "change_total", "closing")
    ) == [
        (ANN, ALPHA, -200, -30),
        (ANN, SPORT, 0, 10),
        (BOB, ALPHA, 0, 45),
        (BOB, SPORT, 0, 0),
        (CY, ALPHA, 0, 0),
        (CY, SPORT, 30, 30),
    ]
    # Two of Ann's entries tie for closest to midnight; the smaller candidate balance is 450.
    assert to_tuples(report_df.orderBy("gap").drop("report_date")) == [
        (ANN, "ann", 0, -300, 0, 180, 200, 450, -300, -500, -20),
        (BOB, "bob", 0, 0, 0, 45, 0, 55, 0, 0, 45),
        (DEE, "dee", 0, 0, 0, 0, -7, 0, 0, 7, 0),
        (CY, "cy", 80, 0, 5, 0, 0, 0, 80, 80, 30),
    ]
    for ranked_df in (
        rank_newly_negative_wallets(snapshot_df),
        rank_active_negative_wallets(snapshot_df, 100),
    ):
        assert to_tuples(ranked_df, *WALLET_KEY_COLUMNS, "worst_rank") == [
            (ANN, ALPHA, 1)
        ]


def test_detects_injected_ledger_gap_and_duplicate_payouts(example):
    gaps_df = ledger_gaps(example["account_log"])
    assert to_tuples(gaps_df, "entry_id", "previous_entry_id", "missing_amount") == [
        (6, 5, -20)
    ]
    duplicate_payouts_df = find_duplicate_payouts(example["bets"], example["members"])
    assert to_tuples(duplicate_payouts_df) == [
        (ANN, "Alpha", at("02-22 13:00"), 2, 2, -5)
    ]
