"""Test ties, nulls and range boundaries in the audits and reports, on synthetic rows without SQL.

All expected values were calculated by hand.
"""

from datetime import date
from typing import NamedTuple

import pytest

from tallyhouse.queries import named_queries
from tests.support.example import (
    ALPHA,
    ANN,
    BOB,
    CAPTURE_TIME,
    CY,
    ESPORT,
    EXAMPLE_TABLES,
    SPORT,
)
from tests.support.spark import run_checks_concurrently
from tests.support.tables import at, bag, parse_date, write_tables

EARLY, LOTTO = at("01-01"), 14
DEPOSIT = "ThirdPayment"
WITHDRAWAL = "Payment-Withdrawal"
BASE_TABLES = {
    "members": [
        (ANN, "ann", date(2019, 1, 1)),
        (BOB, "bob", None),
        (CY, "cy", parse_date("03-10")),
    ],
    "products": [*EXAMPLE_TABLES["products"], (LOTTO, "Lotto")],
    "product_rules": [
        *EXAMPLE_TABLES["product_rules"],
        (LOTTO, False, False, None, None, False, True),
    ],
}


class QueryCase(NamedTuple):
    tables: dict
    columns: str
    expected: list
    where: str = "true"


def entry(entry_id, time, label="other", amount=0, old=0, new=0, member=ANN):
    return entry_id, member, time and at(time), label, amount, old, new, EARLY


def bet(bet_id, payout_time, net, game="Alpha", placed=None, stake=10, player="ann"):
    return (
        bet_id,
        player,
        game,
        payout_time and at(placed or payout_time),
        payout_time and at(payout_time),
        stake,
        net,
        EARLY,
    )


def make_feed_row(bet_id, payout_time, net, placed=None, stake=10, settled=True):
    return (
        bet_id,
        "ANN",
        at(placed or payout_time),
        at(payout_time),
        stake,
        net,
        settled,
    )


def summary(day, revenue, member=ANN, game="Alpha", by_bet=None, loaded="01-01"):
    return parse_date(day), member, game, revenue, by_bet, at(loaded)


def reading(wallet_id, balance, member=ANN, product=ALPHA, time="02-22 12:00"):
    return wallet_id, member, product, at(time), EARLY, balance


def make_carried_balance(closing, member=ANN, product=ALPHA):
    return member, product, CAPTURE_TIME, closing, at("03-08 23:59:59")


UNMATCHED_ACTIVITY = {
    "carried_balances": [make_carried_balance(0)],
    "daily_summary": [
        summary("03-09", 1),
        summary("03-09", 2, game="Sport"),
        summary("03-09", 4, member=None),
        summary("03-09", 8, game="Unknown"),
        summary("03-09", 16, CY),
        summary("03-10", 32, CY),
        summary("03-15", None, member=9),
        summary("03-08", 99, BOB),
        summary("03-16", 99, BOB),
    ],
    "account_log": [
        entry(1, "03-09", "main to esport", -3),
        entry(2, "03-09", "main to none", -5),
    ],
}
TWO_DAYS_OF_PLAY = {
    "carried_balances": [make_carried_balance(100)],
    "daily_summary": [summary("03-09", 1)],
    "account_log": [entry(0, "03-09 12:00", "alpha to main", 20)],
    "bets": [
        bet(1, "03-09 12:00", 3),
        bet(2, "03-09", -4, placed="02-22 12:00"),
        bet(3, "03-10", 50),
    ],
}

CASES = {
    "withdrawal_turnover": QueryCase(
        {
            "account_log": [
                entry(1, "03-01 10:00", WITHDRAWAL, -5),
                entry(2, "03-02", DEPOSIT, 100),
                entry(3, "03-02", DEPOSIT, 70),
                *[entry(4, "03-03", WITHDRAWAL, -50)] * 2,
                entry(5, "03-04", WITHDRAWAL, -9),
                entry(6, "03-04", DEPOSIT, 9),
                entry(7, None, WITHDRAWAL, -1),
            ],
            "bets": [
                bet(1, "03-01 09:00", 1),
                *[bet(2, "03-02", 2)] * 2,
                bet(3, "03-03", 4),
                bet(4, "03-02 12:00", None, stake=None),
                bet(5, None, 8),
            ],
        },
        "entry_id deposit_entry_id bet_count stake_total net_total",
        [(1, None, 1, 10, 1), (4, 3, 3, 20, 4), (5, 6, 0, 0, 0)],
    ),
    "correction_audit": QueryCase(
        {
            "wallet_snapshot": [
                reading(11, 90),
                reading(12, 80),
                reading(13, 1, time="03-07 00:00:00.000001"),
                reading(14, None, BOB, time="03-07"),
            ],
            "balance_corrections": [
                (1, ANN, ALPHA, None, 10, None),
                (2, ANN, ALPHA, 5, 1, None),
                (3, ANN, ALPHA, None, None, None),
                (4, BOB, ALPHA, None, 3, None),
                (5, BOB, ALPHA, 7, None, None),
                (6, BOB, SPORT, 7, None, None),
            ],
        },
        "correction_id readings_hit balance_before balance_after",
        [(1, 2, 80, 90), (2, 2, 90, 6), (3, 2, 6, 6)]
        + [(4, 1, None, None), (5, 1, None, 7), (6, 0, None, None)],
    ),
    "central_balance_daily": QueryCase(
        {
            "account_log": [
                entry(1, "01-31 23:59:59", member=BOB),
                entry(2, "03-02", old=10, new=20),
                entry(3, "03-04", old=15, new=None),
            ]
        },
        "balance_date central_opening",
        [
            (parse_date(f"03-0{day}"), opening)
            for day, opening in enumerate([10, 10, 15, 15, None], 1)
        ],
        where="balance_date <= '2020-03-05'",
    ),
    "nearest_ledger_entries": QueryCase(
        {
            "account_log": [
                *[entry(1, "03-08 23:00", new=30)] * 2,
                entry(2, "03-09 01:00", old=25, new=40),
                entry(3, "03-09 01:00:00.000001"),
                entry(4, "03-09", old=7, new=8, member=BOB),
            ]
        },
        "entry_id offered_balance was_used",
        [(1, 30, False), (2, 25, True), (4, 7, True)],
    ),
    "rolling_revenue_gap": QueryCase(
        {
            "account_log": [
                entry(1, "02-09", DEPOSIT, 50),
                entry(2, "02-08 23:59:59", DEPOSIT, 9),
            ],
            "daily_summary": [
                summary("02-10", 60),
                summary("02-09", 10, BOB),
                summary("03-16", None),
            ],
        },
        "report_date member_id gap_rank active_days gap",
        [(parse_date("02-15"), ANN, 1, 2, -10), (parse_date("02-15"), BOB, 2, 1, -10)]
        + [(parse_date("02-16"), ANN, 1, 1, -60), (parse_date("03-16"), ANN, 1, 1, 0)],
    ),
    "member_funds_statement": QueryCase(
        {
            "carried_balances": [
                make_carried_balance(-30),
                make_carried_balance(10, product=SPORT),
            ],
            "daily_summary": [summary("03-09", 25), summary("03-09", 4, BOB)],
            "account_log": [
                entry(1, "03-09", DEPOSIT, 100, 200, 300),
                entry(2, "03-09 10:00", "main to alpha", -40, 300, 260),
                entry(3, "03-09 23:00", "AffiliateWalletTrans", 5, 260, 265),
                entry(4, "03-10", DEPOSIT, 9, 262, 271),
            ],
        },
        "member_id opening_funds closing_funds net_deposit bonus house_win unexplained",
        [(ANN, 180, 257, 100, 5, 25, -3), (BOB, 0, 0, 0, 0, 4, 4)],
    ),
    "rebuild_from_summary": QueryCase(
        {
            "wallet_snapshot": [reading(1, 100), reading(2, None, BOB)],
            "account_log": [entry(1, "02-22 09:00", "main to alpha", -40)],
            "daily_summary": [
                summary("02-21", 99),
                summary("02-22", 5, by_bet=7),
                *[summary("03-06", 3)] * 2,
                summary("03-07", 99),
            ],
        },
        "member_id change_total closing closing_by_bet",
        [(ANN, 29, 129, 133), (BOB, 0, None, None)],
    ),
    "rebuild_vs_daily_drift": QueryCase(
        {
            "wallet_snapshot": [reading(1, 100), reading(2, 50, ANN, SPORT)]
            + [reading(3, None, BOB), reading(4, 1, CY)],
            "carried_balances": [
                make_carried_balance(100),
                make_carried_balance(50, ANN, SPORT),
            ]
            + [make_carried_balance(5, BOB), make_carried_balance(6, BOB, SPORT)],
            "bets": [bet(1, "03-09 23:59:59", 8), bet(2, "03-10", 99)],
            "daily_summary": [summary("03-09", -5)],
        },
        "member_id status rebuilt_closing daily_closing drift",
        [(ANN, "differs", 108, 105, -3), (BOB, "differs", None, 5, None)]
        + [(BOB, "only_daily", None, 6, None), (CY, "only_rebuilt", 1, None, None)],
    ),
    "daily_control_totals": QueryCase(
        UNMATCHED_ACTIVITY,
        "activity_date kind row_count total_change applied unmapped no_wallet",
        [
            (parse_date("03-09"), "game", 5, -31, -1, -8, -22),
            (parse_date("03-09"), "transfer", 2, 8, 0, 5, 3),
            (parse_date("03-10"), "game", 1, -32, -32, 0, 0),
            (parse_date("03-15"), "game", 1, 0, 0, 0, 0),
        ],
        where="row_count > 0",
    ),
    "orphan_activity": QueryCase(
        UNMATCHED_ACTIVITY,
        "member_id product_id change_total reason",
        [
            (ANN, SPORT, -2, "missing_product"),
            (ANN, ESPORT, 3, "shared_product"),
            (CY, ALPHA, -16, "untracked_member"),
            (9, ALPHA, 0, "unknown_member"),
        ],
    ),
    "summary_vs_bets": QueryCase(
        {
            "bets": [
                *[bet(1, "03-01 23:59:59.999999", -5)] * 2,
                bet(2, "03-02", -3),
                bet(3, "03-01", 7, player="ANN"),
                bet(4, "03-01", None, "alpha"),
            ],
            "daily_summary": [
                summary("03-01", 10),
                summary("03-03", 4),
                summary("03-04", None),
            ],
        },
        "activity_date summary_revenue bet_revenue difference",
        [(parse_date("03-02"), None, 3, -3), (parse_date("03-03"), 4, None, 4)],
    ),
    "sport_feed_vs_bets": QueryCase(
        {
            "sport_feed": [
                make_feed_row(bet_id, "03-01", 5) for bet_id in (1, 1, 2, 3, 6)
            ]
            + [
                make_feed_row(4, "03-01", 0),
                make_feed_row(5, "03-01", 5, settled=False),
            ],
            "bets": [
                bet(1, "03-01 08:00", 5, "Sport"),
                bet(2, "03-01", 5, "Sport"),
                bet(4, "03-01 08:00", 2, "ESport"),
                bet(6, "03-01 08:00", 5, "Sport"),
                bet(6, "03-01 08:00", 7, "Sport"),
                bet(7, "03-01 08:00", 5),
            ],
        },
        "bet_id status feed_versions platform_versions net_difference",
        [(2, "differs", 1, 1, 0), (3, "missing_in_bets", 1, 0, -5)]
        + [(4, "missing_in_feed", 0, 1, 2), (6, "differs", 1, 2, 7)],
    ),
    "negative_balance_spells": QueryCase(
        {
            "carried_balances": [make_carried_balance(-1)],
            "daily_summary": [
                summary("03-10", 4),
                summary("03-11", -5),
                summary("03-15", 2),
            ],
        },
        "first_date last_date day_count lowest_closing still_open",
        [
            (parse_date("03-10"), parse_date("03-11"), 2, -5, False),
            (parse_date("03-16"), parse_date("03-16"), 1, -2, True),
        ],
    ),
    "provider_settlement": QueryCase(
        {
            "bets": [
                *[bet(1, "02-29 23:59:59", -4, "ESport")] * 2,
                bet(2, "03-01", 1, "ESport", player="Ann"),
                bet(3, "03-01", None, None, stake=None, player=None),
                bet(4, None, 99),
            ]
        },
        "payout_month provider bet_count player_count stake_total house_win",
        [
            ("202002", "6", 2, 1, 20, 8),
            ("202002", "all", 2, 1, 20, 8),
            ("202003", "6", 1, 1, 10, -1),
            ("202003", "unmapped", 1, 0, 0, 0),
            ("202003", "all", 2, 1, 10, -1),
            ("all", "6", 3, 2, 30, 7),
            ("all", "unmapped", 1, 0, 0, 0),
            ("all", "all", 4, 2, 30, 7),
        ],
    ),
    "shared_wallet_activity": QueryCase(
        {
            "wallet_snapshot": [reading(1, 0, ANN, SPORT)],
            "account_log": [
                entry(1, "02-22 11:59:59", "main to esport", -1),
                entry(2, "02-22 12:00", "main to esport", -2),
                entry(3, "03-07", "main to esport", -4),
                entry(4, "03-01", "main to esport", -8, member=BOB),
            ],
            "bets": [
                bet(1, "02-22 11:00", 99, "ESport"),
                bet(2, "02-22 12:00", -3, "ESport", placed="02-22"),
            ],
        },
        "member_id product_id moved_bets moved_change dropped_transfers dropped_change",
        [(ANN, ESPORT, 1, 7, 1, 2)],
    ),
    "gap_report_revisions": QueryCase(
        {
            "daily_summary": [
                summary("03-09", 5, loaded="03-10 05:59:59"),
                summary("03-09", 2, loaded="03-10 06:00"),
                summary("03-09", 3, BOB, loaded="03-10 06:00"),
                summary("03-09", 1, CY),
            ]
        },
        "member_id revision earlier_gap later_gap",
        [(ANN, "changed", -5, -7), (BOB, "entered", None, -3)],
    ),
    "daily_wallet_timeline": QueryCase(
        TWO_DAYS_OF_PLAY,
        "step_no kind implied_balance",
        [(1, "bet", 106), (2, "bet", 109), (3, "transfer", 89)],
    ),
    "replay_wallet_days": QueryCase(
        TWO_DAYS_OF_PLAY,
        "step_no event_id implied_balance day_difference",
        [(1, 2, 106, -10), (2, 1, 109, -10), (3, 0, 89, -10), (1, 3, 129, -50)],
    ),
    "backtest_repeated_readings": QueryCase(
        {
            "wallet_snapshot": [
                reading(1, 100, ANN, SPORT, "03-01"),
                reading(2, 110, ANN, SPORT, "03-02"),
                reading(3, None, ANN, SPORT, "03-02"),
            ],
            "account_log": [
                entry(1, "03-01", "main to sport", -7),
                entry(2, "03-02", "main to sport", -99),
            ],
            "bets": [bet(1, "03-01", 1, "Sport"), bet(2, "03-02", 99, "Sport")],
            "sport_feed": [
                make_feed_row(3, "03-01 16:00", 0, placed="03-01 15:00", stake=3)
            ],
        },
        "wallet_id previous_wallet_id transfer_change bet_change error",
        [(2, 1, 7, -2, 5), (3, 2, 0, 0, None)],
    ),
    "negative_wallet_watchlists": QueryCase(
        {
            "carried_balances": [
                make_carried_balance(0),
                make_carried_balance(0, ANN, LOTTO),
                make_carried_balance(-1, BOB),
            ],
            "daily_summary": [summary("03-15", 5), summary("03-15", 5, game="Lotto")]
            + [summary("03-15", 9, BOB)],
        },
        "list_name member_id product_id worst_rank qualifying_count",
        [
            ("newly_negative", ANN, ALPHA, 1, 2),
            ("newly_negative", ANN, LOTTO, 2, 2),
            ("worst_new", ANN, ALPHA, 1, 1),
            ("active_negative", BOB, ALPHA, 1, 2),
            ("active_negative", ANN, ALPHA, 2, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("by_hand")

    def run_case(name):
        case = CASES[name]
        result_df = named_queries()[name](
            spark, write_tables(root / name, BASE_TABLES | case.tables)
        )
        return bag(result_df.filter(case.where), *case.columns.split())

    return run_checks_concurrently(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_values(results, name):
    assert results[name].result() == dict.fromkeys(CASES[name].expected, 1)
