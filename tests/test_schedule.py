"""Tests for the nightly job, table dump conversion and persisted audits, using the example data."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tallyhouse.audits.negatives import Watchlist
from tallyhouse.audits.replay import replay_days
from tallyhouse.errors import MissingInputError, SchemaMismatchError
from tallyhouse.functions.clock import instant, in_time_range
from tallyhouse.jobs.audit import run_replay, run_watchlists
from tallyhouse.jobs.daily import run_backfill
from tallyhouse.jobs.nightly import run_nightly
from tallyhouse.operators.activity import classify_transfers, map_bets_to_wallets
from tallyhouse.schemas import ACCOUNT_LOG, DATE, FLAG, ID, MONEY, TIME, columns
from tallyhouse.sources.conversion import TableDump
from tests.support.example import ANN, BOB, EXAMPLE_TABLES
from tests.support.spark import counted_jobs, fail_on_read, get_physical_plan
from tests.support.tables import at, bag, create_df, parse_date, to_tuples


def test_nightly_run_resumes_after_failure_and_restates_previous_day_with_late_rows(
    spark, example, store
):
    missed_cutoff_entry = (
        20,
        BOB,
        at("03-09 12:00"),
        "main to alpha",
        -1,
        0,
        0,
        at("03-10 06:00"),
    )
    previous_month_entry = 21, BOB, at("02-27"), "other", 0, 0, 0, at("03-11 05:59:59")
    entries = [
        *EXAMPLE_TABLES["account_log"],
        missed_cutoff_entry,
        missed_cutoff_entry,
        previous_month_entry,
    ]
    inputs = example.replacing(account_log=create_df(spark, ACCOUNT_LOG, entries))
    run_dates = [parse_date("03-10"), parse_date("03-11")]
    run_nightly(inputs, store, run_dates[:1])
    first_report_files = store.reports.read().inputFiles()

    failing_inputs = inputs.replacing(
        daily_summary=fail_on_read(example["daily_summary"], "member_id")
    )
    with pytest.raises(PySparkException):
        run_nightly(failing_inputs, store, run_dates)
    result_df = run_nightly(inputs, store, run_dates).filter(f"member_id <= {BOB}")

    closing_balances = to_tuples(
        result_df, "snapshot_date", "member_id", "first_closing", "final_closing"
    )
    assert sorted(closing_balances) == [
        (run_dates[0], ANN, -16, -19),
        (run_dates[0], BOB, 45, 47),
        (run_dates[1], ANN, -19, -19),
        (run_dates[1], BOB, 47, 47),
    ]
    assert bag(store.ledger.read().drop("log_month")) == Counter(entries)
    assert (21, "202002") in to_tuples(store.ledger.read(), "entry_id", "log_month")
    assert store.reports.read(parse_date("03-09")).inputFiles() == first_report_files


def test_ledger_extend_completes_partial_load(spark, store):
    entries = [*EXAMPLE_TABLES["account_log"], *EXAMPLE_TABLES["account_log"][:2]]
    for batch in (entries[:3], entries, entries):
        store.ledger.extend(
            create_df(spark, ACCOUNT_LOG, batch), in_time_range("loaded_at")
        )
    assert bag(store.ledger.read().drop("log_month")) == Counter(entries)


def test_initial_ledger_extend_runs_same_number_of_jobs_as_add(spark, example, store):
    ledger_df = example["account_log"]
    with counted_jobs(spark) as extend_jobs:
        store.ledger.extend(ledger_df, in_time_range("loaded_at"))
    assert bag(store.ledger.read().drop("log_month")) == bag(ledger_df)
    with counted_jobs(spark) as add_jobs:
        store.ledger.add(ledger_df)
    assert len(extend_jobs) == len(add_jobs)


def test_replay_does_not_rescan_dense_snapshots(example, store):
    snapshots_df = run_backfill(
        example, store, parse_date("03-10"), parse_date("03-11")
    )
    paid_bets_df = example["bets"].withColumn("payout_time", instant(at("03-09 12:00")))
    bets_df = map_bets_to_wallets(paid_bets_df, example["members"], example.catalog)
    replay_df = replay_days(
        snapshots_df, bets_df, classify_transfers(example.ledger(), example.catalog)
    )
    assert "FileScan" not in get_physical_plan(replay_df)
    assert not replay_df.isEmpty()


def test_audit_jobs_require_snapshots_and_overwrite_only_requested_dates(
    example, store
):
    days = [parse_date("03-11"), parse_date("03-12")]
    with pytest.raises(MissingInputError, match="2020-03-11"):
        run_watchlists(example, store, days)
    with pytest.raises(MissingInputError, match="2020-03-12"):
        run_replay(example, store, days[0], days[0])

    run_backfill(example, store, parse_date("03-10"), days[1])
    run_watchlists(example, store, store.snapshots.days())
    run_watchlists(example, store, days, [Watchlist("none", "newly", limit=0)])
    watchlist_rows = to_tuples(
        store.watchlists.read(), "snapshot_date", "list_name", "member_id"
    )
    assert watchlist_rows == [(parse_date("03-10"), "active_negative", ANN)]


@pytest.mark.parametrize(
    "declared, exact, inexact",
    [
        (ID, "9223372036854775807BD", "9223372036854775808BD"),
        (ID, "2.0D", "2.5D"),
        (MONEY, "1.23450BD", "1.23456BD"),
        (MONEY, "'-1.23450'", "'1.23456'"),
        (TIME, "'2020-03-08 02:30:00.000001000'", "'2020-03-08 02:30:00.0000001'"),
        (TIME, "'2020-02-29 00:00:00'", "'2020-02-29 00:00:00+08:00'"),
        (DATE, "'2020-02-29'", "'2020-02-30'"),
        (FLAG, "1", "2"),
    ],
)
def test_dump_conversion_allows_only_lossless_casts(spark, declared, exact, inexact):
    def convert(value):
        source_df = spark.sql(f"SELECT explode(array({value}, NULL)) AS Theirs")
        return to_tuples(
            TableDump(source_df, {"ours": "Theirs"}).converted(columns(ours=declared))
        )

    expected_df = spark.sql(f"SELECT CAST({exact} AS {declared.simpleString()})")
    assert convert(exact) == [*to_tuples(expected_df), (None,)]
    with pytest.raises(PySparkException, match="Theirs has a value"):
        convert(inexact)


def test_dump_conversion_fails_fast_on_missing_column_or_timezone_aware_timestamp(
    spark,
):
    dump = TableDump(spark.sql("SELECT current_timestamp() AS moment"))
    with pytest.raises(SchemaMismatchError, match="lacks other"):
        dump.converted(columns(other=ID))
    with pytest.raises(SchemaMismatchError, match="moment is timestamp"):
        dump.converted(columns(moment=TIME))
