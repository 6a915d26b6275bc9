"""Tests for merging new readings into stored balances.

Expected values are calculated by hand from the synthetic example dataset.
"""

import pytest
from pyspark.errors import PySparkException

from tallyhouse.cli import main
from tallyhouse.errors import MissingInputError
from tallyhouse.jobs.daily import run_backfill, run_daily
from tallyhouse.jobs.readings import merge_readings
from tallyhouse.schemas import WALLET_KEY_COLUMNS, WALLET_SNAPSHOT
from tests.support.example import ALPHA, ANN, BOB, CAPTURE_TIME, DEE, ESPORT, SPORT
from tests.support.spark import fail_on_read
from tests.support.tables import at, bag, create_df, parse_date, to_tuples

DAY = parse_date("03-10")
READINGS = [
    # Captured while the losing bet of 200 was open: the stake is already debited, with no payout.
    (21, ANN, ALPHA, at("03-06 23:30"), None, 12),
    # Not newer than the reading that the stored balance is based on.
    (22, ANN, SPORT, CAPTURE_TIME, None, 999),
    (23, ANN, ESPORT, at("03-08"), None, 999),
    # Previously untracked wallet; a later bet wins 7.
    (24, DEE, ALPHA, at("03-07"), None, 100),
    (25, DEE, ALPHA, at("03-08"), None, None),
    (26, BOB, ALPHA, at("03-10"), None, 999),
]
ADJUSTED_ROWS = [
    (ANN, ALPHA, "reread", -26, 38, 12),
    (DEE, ALPHA, "opened", None, 107, 107),
]
CARRIED_ROWS = [(ANN, SPORT, "carried", 7, 0, 7), (BOB, ALPHA, "carried", 45, 0, 45)]


def collect_adjustments(df):
    return sorted(
        to_tuples(
            df, *WALLET_KEY_COLUMNS, "status", "daily_closing", "adjustment", "closing"
        )
    )


@pytest.fixture
def absorb(spark, example, store):
    return lambda rows: merge_readings(
        example, store, DAY, create_df(spark, WALLET_SNAPSHOT, rows)
    )


def test_merge_handles_failed_write_rerun_and_later_reading(example, store, absorb):
    with pytest.raises(MissingInputError, match="2020-03-10"):
        absorb(READINGS)
    original_rows = bag(run_daily(example, store, DAY))
    original_replace = store.snapshots.replace
    store.snapshots.replace = lambda df, days: original_replace(
        fail_on_read(df, "member_id"), days
    )
    with pytest.raises(PySparkException):
        absorb(READINGS)
    assert bag(store.snapshots.read(DAY)) == original_rows

    store.snapshots.replace = original_replace
    for _ in range(2):
        assert collect_adjustments(absorb(READINGS)) == sorted(
            ADJUSTED_ROWS + CARRIED_ROWS
        )
        assert collect_adjustments(store.adjustments.read()) == ADJUSTED_ROWS
    absorb([(27, ANN, ALPHA, at("03-09"), None, 20)])
    assert collect_adjustments(store.adjustments.read()) == [
        (ANN, ALPHA, "reread", -26, 46, 20),
        ADJUSTED_ROWS[1],
    ]


def test_merged_readings_roll_forward_and_survive_backfill(
    spark, example, store, tmp_path
):
    create_df(spark, WALLET_SNAPSHOT, READINGS).write.parquet(f"{tmp_path}/readings")
    run_daily(example, store, DAY)
    path_args = "--data", example.folder, "--store", store.root
    assert main([*path_args, "absorb", str(DAY), f"{tmp_path}/readings"]) == 0
    next_day_rows = to_tuples(
        run_daily(example, store, parse_date("03-11")),
        *WALLET_KEY_COLUMNS,
        "wallet_key",
        "opening",
    )
    assert {(ANN, ALPHA, "alpha", 12), (DEE, ALPHA, "alpha", 107)} <= set(next_day_rows)

    stored_rows = bag(store.snapshots.read().filter("opening + change_total = closing"))
    assert bag(run_backfill(example, store, DAY, parse_date("03-11"))) == stored_rows


def test_reading_is_superseded_by_newer_reading_in_earlier_snapshot(
    spark, example, store, absorb
):
    run_backfill(example, store, DAY, parse_date("03-11"))
    merge_readings(
        example,
        store,
        parse_date("03-11"),
        create_df(spark, WALLET_SNAPSHOT, READINGS[:1]),
    )
    absorb([(27, ANN, ALPHA, at("03-09"), None, 20)])
    assert (ANN, ALPHA, 20) in to_tuples(
        run_daily(example, store, parse_date("03-11")), *WALLET_KEY_COLUMNS, "closing"
    )
    assert store.adjustments.read(parse_date("03-11")).isEmpty()
