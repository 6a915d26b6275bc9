"""Tests that proposed corrections identify the injected fault and hold up in a full rebuild."""

import pytest

from tallyhouse import Inputs
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.queries.audits import propose_balance_corrections
from tallyhouse.queries.statements import build_sql_statement
from tallyhouse.schemas import WALLET_KEY_COLUMNS
from tallyhouse.session import materialize
from tests.support.example import ALPHA, CAPTURE_TIME, EXAMPLE_TABLES, SPORT
from tests.support.tables import at, parse_date, run_duckdb_sql, to_tuples, write_tables

LOTTO = 7
LATER_TIME = at("02-25")


def bet(bet_id, player, net, game_type="Alpha", placed=LATER_TIME, stake=0):
    return bet_id, player, game_type, placed, LATER_TIME, stake, net, LATER_TIME


def entry(entry_id, member, label, amount, old=0, new=0):
    return entry_id, member, LATER_TIME, label, amount, old, new, LATER_TIME


def reading(member):
    product = {1: SPORT, 8: LOTTO, 12: SPORT}.get(member, ALPHA)
    return member, member, product, CAPTURE_TIME, CAPTURE_TIME, 0 if member == 9 else 10


def make_faulty_tables():
    """One member per fault, made up for the test."""
    exempt_lotto_rule = LOTTO, False, False, None, None, False, True
    return EXAMPLE_TABLES | {
        "members": [(member, f"m{member}", None) for member in range(1, 14)],
        "products": [*EXAMPLE_TABLES["products"], (LOTTO, "Lotto")],
        "product_rules": [*EXAMPLE_TABLES["product_rules"], exempt_lotto_rule],
        "wallet_snapshot": [reading(member) for member in range(1, 14)],
        "balance_corrections": [],
        "sport_feed": [(1, "M1", at("02-22 03:00"), at("02-22 06:00"), 25, 0, True)],
        "bets": [
            bet(1, "m1", -30, "Sport"),
            bet(2, "m2", -20, placed=CAPTURE_TIME, stake=20),
            *[bet(3, "m3", -8)] * 2,
            bet(4, " M4", 15, "alpha"),
            *(bet(10 + member, f"m{member}", -20) for member in (4, 6, 7, 9, 10, 11)),
            bet(8, "m8", -20, "Lotto"),
            bet(9, "m12", -20, "Sport"),
        ],
        "account_log": [
            *[entry(1, 5, "alpha to main", 7)] * 2,
            entry(2, 6, "MAIN TO ALPHA", -12),
            entry(3, 7, "ThirdPayment", 50, 0, 50),
            entry(4, 7, "ThirdPayment", 5, 0, 5),
            entry(5, 11, "main to alpha ", -4),
            entry(6, 12, "main to esport", -10),
        ],
    }


def test_identifies_cause_and_amount_for_each_injected_fault(spark, tmp_path):
    proposals_df = propose_balance_corrections(
        spark, write_tables(tmp_path, make_faulty_tables())
    )
    assert sorted(
        to_tuples(proposals_df, "member_id", "cause", "add_amount", "corrected_closing")
    ) == [
        (1, "refund_not_carried", 25, 5),
        (2, "capture_bet_counted_twice", 20, 10),
        (3, "repeated_bet", 8, 2),
        (4, "misspelt_bet", 15, 5),
        (5, "repeated_transfer", 7, 3),
        (6, "mislabelled_transfer", 12, 2),
        (7, "lost_transfer", 10, 0),
        (8, "unrecorded_prize", 10, 0),
        (9, "false_reading", 20, 0),
        (10, "unexplained", None, -10),
        (11, "mislabelled_transfer", 4, -6),
        (11, "unexplained", None, -6),
        (12, "mislabelled_transfer", 10, 0),
    ]


def test_lost_transfer_is_allocated_to_largest_deficit_first_without_double_counting(
    spark, tmp_path
):
    """Each member has balances of -20 and -10. Member 3's second wallet was read after the loss."""
    lost_amounts = {1: 30, 2: 25, 3: 30}
    late_bet = 3, "m3", "Sport", at("02-28"), at("02-28"), 0, -20, LATER_TIME
    tables = EXAMPLE_TABLES | {
        "members": [(member, f"m{member}", None) for member in lost_amounts],
        "wallet_snapshot": [
            *(
                (member, member, ALPHA, CAPTURE_TIME, CAPTURE_TIME, 10)
                for member in lost_amounts
            ),
            *(
                (10 + member, member, SPORT, CAPTURE_TIME, CAPTURE_TIME, 10)
                for member in (1, 2)
            ),
            (13, 3, SPORT, at("02-27"), CAPTURE_TIME, 10),
        ],
        "balance_corrections": [],
        "bets": [
            *(bet(10 + member, f"m{member}", -30) for member in lost_amounts),
            *(bet(member, f"m{member}", -20, "Sport") for member in (1, 2)),
            late_bet,
        ],
        "account_log": [
            *(
                entry(member, member, "made up", 0, 0, amount)
                for member, amount in lost_amounts.items()
            ),
            *(entry(10 + member, member, "made up", 0) for member in lost_amounts),
        ],
    }
    proposals_df = propose_balance_corrections(spark, write_tables(tmp_path, tables))
    assert sorted(
        to_tuples(
            proposals_df,
            *WALLET_KEY_COLUMNS,
            "cause",
            "add_amount",
            "corrected_closing",
        )
    ) == [
        (1, ALPHA, "lost_transfer", 20, 0),
        (1, SPORT, "lost_transfer", 10, 0),
        (2, ALPHA, "lost_transfer", 20, 0),
        (2, SPORT, "lost_transfer", 5, -5),
        (2, SPORT, "unexplained", None, -5),
        (3, ALPHA, "lost_transfer", 20, 0),
        (3, SPORT, "unexplained", None, -10),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_rebuild_with_proposals_leaves_only_unexplained_negative_balances(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    proposals_df = materialize(propose_balance_corrections(spark, data_dir))
    negative_balances_sql = (
        f"FROM ({build_sql_statement('rebuild_balances')}) WHERE closing < 0"
    )
    assert set(to_tuples(proposals_df, *WALLET_KEY_COLUMNS, "rebuilt_closing")) == set(
        to_tuples(
            run_duckdb_sql(data_dir, negative_balances_sql),
            *WALLET_KEY_COLUMNS,
            "closing",
        )
    )

    corrected_rebuild = Rebuild.of(
        Inputs(spark, data_dir), parse_date("03-07")
    ).topped_up(proposals_df)
    closings = set(
        to_tuples(corrected_rebuild.pinned().closings(), *WALLET_KEY_COLUMNS, "closing")
    )
    unexplained_df = proposals_df.filter("cause = 'unexplained'")
    assert (
        set(to_tuples(proposals_df, *WALLET_KEY_COLUMNS, "corrected_closing"))
        <= closings
    )
    assert set(to_tuples(unexplained_df, *WALLET_KEY_COLUMNS, "corrected_closing")) == {
        wallet for wallet in closings if (wallet[-1] or 0) < 0
    }
