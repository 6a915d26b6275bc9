"""Operational tests for the batch jobs: reruns, failures, resumption and invalid input."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tallyhouse import Inputs, Store
from tallyhouse.errors import (
    MissingInputError,
    OutOfOrderError,
    ReconciliationError,
    SchemaMismatchError,
    UnmappedGameError,
)
from tallyhouse.functions.clock import date_range
from tallyhouse.jobs import upkeep
from tallyhouse.jobs.daily import (
    import_carried_balances,
    run_backfill,
    run_catch_up,
    run_daily,
)
from tallyhouse.jobs.extract import run_extract
from tallyhouse.jobs.rebuild import run_rebuild
from tallyhouse.jobs.reconcile import run_reconciliation
from tallyhouse.jobs.report import run_report
from tallyhouse.operators.deltas import capture_bet_deltas
from tallyhouse.operators.history import build_balance_periods
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.queries.statements import build_sql_statement
from tallyhouse.schemas import (
    BETS,
    DATE,
    ID,
    INPUT_SCHEMAS,
    SNAPSHOT,
    TOTAL,
    WALLET_KEY_COLUMNS,
    columns,
)
from tallyhouse.sources.footers import MAX_DRIVER_CHECK_FILES
from tests.support.example import ALPHA, ANN, BOB, CAPTURE_TIME, EXAMPLE_TABLES, SPORT
from tests.support.spark import fail_on_read
from tests.support.tables import (
    create_arrow_table,
    assert_df_equal,
    at,
    bag,
    create_df,
    parse_date,
    run_duckdb_sql,
    to_tuples,
)

CUTOFF = parse_date("03-07")
LATE_CUTOFF = parse_date("04-01")


@pytest.fixture
def outcomes(caplog):
    """Return a function that lists the stages logged since its last call.

    Each item is ``(first word of the stage name, outcome)``.
    """
    caplog.set_level(logging.INFO, "tallyhouse.jobs")

    def drain_outcomes():
        records = [
            record for record in caplog.records if record.name == "tallyhouse.jobs"
        ]
        stage_logs = [record.getMessage().split(": ")[:2] for record in records]
        caplog.clear()
        return [(name.split()[0], outcome.split()[0]) for name, outcome in stage_logs]

    return drain_outcomes


def test_extract_rerun_does_not_apply_corrections_twice(example, store, outcomes):
    for _ in range(2):
        run_extract(example, store, CAPTURE_TIME, CAPTURE_TIME)
        assert outcomes() == [("fetch", "succeeded"), ("write", "succeeded")]
    readings_df = store.readings.read()
    assert sorted(to_tuples(readings_df, "wallet_id", "balance")) == [
        (11, 100),
        (15, 50),
        (16, 50),
    ]


def test_failed_fetch_is_logged_and_preserves_previous_extract(
    example, store, outcomes
):
    run_extract(example, store, CAPTURE_TIME, CAPTURE_TIME)
    failing_inputs = example.replacing(
        wallet_snapshot=fail_on_read(example["wallet_snapshot"], "wallet_id")
    )
    with pytest.raises(PySparkException):
        run_extract(failing_inputs, store, CAPTURE_TIME, CAPTURE_TIME)
    assert outcomes()[-1] == ("fetch", "failed")
    assert store.readings.read().count() == 3


def test_write_failure_is_distinguished_from_fetch_failure(example, store, outcomes):
    Path(store.readings.path, "in the way").mkdir(parents=True)
    with pytest.raises(ReconciliationError, match="will not replace"):
        run_extract(example, store, CAPTURE_TIME, CAPTURE_TIME)
    assert outcomes() == [("fetch", "succeeded"), ("write", "failed")]


def test_jobs_fail_on_input_schema_mismatch(spark, example, store, tmp_path):
    with pytest.raises(
        SchemaMismatchError, match="stake should be decimal.* but is missing"
    ):
        run_rebuild(
            example.replacing(bets=example["bets"].drop("stake")), store, CUTOFF
        )

    string_date_df = example["members"].withColumn(
        "reg_date", col("reg_date").cast("string")
    )
    string_date_df.write.parquet(str(tmp_path / "members.parquet"))
    with pytest.raises(
        SchemaMismatchError, match="reg_date should be date but is string"
    ):
        Inputs(spark, tmp_path).check("members")
    with pytest.raises(MissingInputError, match="no table products"):
        upkeep.run_validation(Inputs(spark, tmp_path), store)
    assert not Path(store.root).exists()


@pytest.mark.parametrize("files", [2, MAX_DRIVER_CHECK_FILES + 1])
@pytest.mark.parametrize("fault", ["missing", "string"])
def test_single_invalid_file_fails_every_job_before_writing(
    spark, store, tmp_path, files, fault
):
    data_dir = tmp_path / "in put"
    for name, schema in INPUT_SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(
            create_arrow_table(schema, EXAMPLE_TABLES.get(name, [])),
            data_dir / f"{name}.parquet/0",
        )
    log_table = create_arrow_table(
        INPUT_SCHEMAS["account_log"], EXAMPLE_TABLES["account_log"]
    )
    for file_index in range(1, files - 1):
        pq.write_table(log_table, data_dir / f"account_log.parquet/{file_index}")
    invalid_table = log_table.drop("amount")
    if fault == "string":
        invalid_table = invalid_table.append_column(
            "amount", log_table["amount"].cast("string")
        )
    pq.write_table(invalid_table, data_dir / "account_log.parquet/last")

    inputs = Inputs(spark, data_dir)
    dated_jobs = run_rebuild, run_daily, run_report, run_reconciliation
    for job, dates in [
        (upkeep.run_validation, []),
        *((job, [CUTOFF]) for job in dated_jobs),
    ]:
        with pytest.raises(
            SchemaMismatchError, match=f"parquet/last: amount .* but is {fault}"
        ):
            job(inputs, store, *dates)
    assert not Path(store.root).exists()


def test_rebuild_rejects_cutoff_before_last_capture(example, store):
    with pytest.raises(ValueError, match="precedes the last capture"):
        run_rebuild(example, store, parse_date("03-06"))


def test_unmapped_bets_are_stored_and_fail_strict_rebuild(spark, example, store):
    unmapped_bet = (9, "ann", "Unheard of", at("03-01"), at("03-01"), 1, 1, at("03-02"))
    inputs = example.replacing(
        bets=create_df(spark, BETS, [*EXAMPLE_TABLES["bets"], unmapped_bet])
    )
    with pytest.raises(UnmappedGameError):
        run_rebuild(inputs, store, CUTOFF, strict=True)
    assert to_tuples(store.unmapped_bets.read()) == [unmapped_bet]
    assert store.snapshots.days() == []

    non_strict_rows = bag(run_rebuild(inputs, store, CUTOFF))
    assert bag(run_rebuild(example, store, CUTOFF, strict=True)) == non_strict_rows
    assert store.unmapped_bets.read().isEmpty()


@pytest.mark.parametrize("cutoff", [CUTOFF, parse_date("03-08"), LATE_CUTOFF], ids=str)
def test_rebuild_scans_bets_once_when_all_are_mapped(spark, example, store, cutoff):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    inputs = example.replacing(bets=example["bets"].mapInArrow(count_rows, BETS))
    run_rebuild(inputs, store, cutoff, strict=True)
    assert rows_read.value == len(EXAMPLE_TABLES["bets"])


def test_long_rebuild_preaggregated_bets_match_per_bet_sums(spark, messy_dir):
    rebuild = Rebuild.of(Inputs(spark, messy_dir), LATE_CUTOFF).pinned()
    sum_columns = "straddle_change", "later_change", "counted_twice"
    has_change = " OR ".join(f"{name} != 0" for name in sum_columns)
    per_bet_sums = bag(
        capture_bet_deltas(rebuild.bets()).filter(has_change),
        *WALLET_KEY_COLUMNS,
        *sum_columns,
    )
    assert (
        bag(rebuild.terms().filter(has_change), *WALLET_KEY_COLUMNS, *sum_columns)
        == per_bet_sums
        != {}
    )


@pytest.mark.parametrize(
    "others", [[], EXAMPLE_TABLES["bets"]], ids=["alone", "among others"]
)
def test_detects_unmapped_bet_with_null_player_and_time(spark, example, store, others):
    unmapped_bet = (9, None, None, None, at("03-01"), 1, 1, at("03-02"))
    inputs = example.replacing(bets=create_df(spark, BETS, [*others, unmapped_bet]))
    for cutoff in (parse_date("03-08"), LATE_CUTOFF):
        with pytest.raises(UnmappedGameError, match="1 bets"):
            run_rebuild(inputs, store, cutoff, strict=True)


def test_rebuild_can_fill_wallets_missing_from_capture(example, store):
    partial_df = example["wallet_snapshot"].filter(f"product_id != {SPORT}")
    snapshot_df = run_rebuild(
        example.replacing(wallet_snapshot=partial_df), store, CUTOFF, fill_missing=True
    )
    assert (ANN, SPORT, "sport", -40) in to_tuples(
        snapshot_df, *WALLET_KEY_COLUMNS, "wallet_key", "closing"
    )


def test_jobs_fail_when_starting_snapshot_is_missing(example, store):
    with pytest.raises(MissingInputError, match="no snapshot dated 2020-03-10"):
        run_daily(example, store, parse_date("03-11"))
    with pytest.raises(MissingInputError, match="no snapshot dated 2020-03-11"):
        run_backfill(example, store, parse_date("03-12"), parse_date("03-14"))
    with pytest.raises(MissingInputError, match="no snapshot dated 2020-03-10"):
        run_report(example, store, parse_date("03-10"))


def test_carried_snapshot_does_not_fill_gap_in_stored_snapshots(spark, example, store):
    store.snapshots.replace(create_df(spark, SNAPSHOT, []), [parse_date("03-08")])
    with pytest.raises(MissingInputError, match="no snapshot dated 2020-03-09"):
        run_daily(example, store, parse_date("03-10"))


def test_dry_run_writes_nothing_and_matches_real_runs(example, store):
    dry_run_rows = bag(run_daily(example, store, parse_date("03-10"), dry_run=True))
    assert not Path(store.root).exists()
    for _ in range(2):
        run_daily(example, store, parse_date("03-10"))
        assert bag(store.snapshots.read()) == dry_run_rows


def test_catch_up_restates_one_date_only(example, store):
    carried_files = import_carried_balances(example, store).inputFiles()
    run_daily(example.as_known_at(at("03-10 06:00")), store, parse_date("03-10"))

    restated_df = run_catch_up(example, store, parse_date("03-11"))
    assert sorted(
        to_tuples(restated_df, *WALLET_KEY_COLUMNS, "first_closing", "restated")
    ) == [
        (ANN, ALPHA, -26, 0),
        (ANN, SPORT, 10, -3),
        (BOB, ALPHA, 45, 0),
    ]
    assert bag(run_catch_up(example, store, parse_date("03-11")), "restated") == {
        (0,): 3
    }
    assert store.snapshots.read(parse_date("03-09")).inputFiles() == carried_files


def test_restarted_backfill_matches_individual_daily_runs(
    spark, messy_dir, store, tmp_path
):
    inputs = Inputs(spark, messy_dir)
    days = date_range(parse_date("03-10"), parse_date("03-16"))
    for day in days:
        run_daily(inputs, store, day)

    resumed_store = Store(spark, tmp_path / "resumed")
    stale_df = store.snapshots.read(*days[:3]).filter("member_id = 1")
    resumed_store.snapshots.overwrite_partitions(stale_df)
    run_backfill(inputs, resumed_store, days[0], days[-1])
    assert resumed_store.snapshots.days() == days
    assert bag(resumed_store.snapshots.read()) == bag(store.snapshots.read())


def test_report_history_deduplicates_versions_and_survives_failure(example, store):
    day = parse_date("03-09")
    run_report(example.as_known_at(at("03-10 06:00")), store, day)
    for _ in range(2):
        run_report(example, store, day)
    failing_inputs = example.replacing(
        daily_summary=fail_on_read(example["daily_summary"], "member_id")
    )
    with pytest.raises(PySparkException):
        run_report(failing_inputs, store, day)

    ann_filter = f"member_id = {ANN}"
    assert sorted(to_tuples(store.report_history.read().filter(ann_filter), "gap")) == [
        (1,),
        (4,),
    ]
    assert to_tuples(store.reports.read().filter(ann_filter), "gap") == [(1,)]
    assert store.report_history.read().count() == store.reports.read().count() + 1


def test_reconciliation_resumes_at_first_incomplete_stage(example, store, outcomes):
    failing_inputs = example.replacing(
        daily_summary=fail_on_read(example["daily_summary"], "member_id")
    )
    with pytest.raises(PySparkException):
        run_reconciliation(failing_inputs, store, CUTOFF)
    assert outcomes()[-2:] == [("rebuild", "succeeded"), ("roll", "failed")]
    assert store.reports.days() == []

    resumed_rows = bag(run_reconciliation(example, store, CUTOFF))
    assert outcomes() == [
        ("extract", "already"),
        ("rebuild", "already"),
        ("roll", "succeeded"),
        ("report", "succeeded"),
    ]
    assert bag(run_reconciliation(example, store, CUTOFF)) == resumed_rows
    assert {outcome for _, outcome in outcomes()} == {"already"}

    # A newer extract invalidates all downstream stages.
    run_extract(example, store, CAPTURE_TIME, CAPTURE_TIME)
    assert bag(run_reconciliation(example, store, CUTOFF)) == resumed_rows
    assert [outcome for _, outcome in outcomes()[2:]] == ["already", *["succeeded"] * 3]
    assert store.report_history.read().count() == len(resumed_rows)


def test_quarantine_stores_every_entry_in_exactly_one_table(
    spark, messy, messy_dir, store
):
    upkeep.run_quarantine(Inputs(spark, messy_dir), store)
    clean_df, quarantined_df = (
        store.table(name).read() for name in ("clean_ledger", "quarantined_ledger")
    )
    assert set(to_tuples(clean_df, "status")) == {("ok",)}
    assert ("ok",) not in to_tuples(quarantined_df, "status")
    all_entries = bag(clean_df.union(quarantined_df).drop("status", "copies"))
    assert all_entries == dict.fromkeys(messy["account_log"], 1)


def test_bet_upsert_is_independent_of_batching(spark, messy, messy_dir, store):
    batches = [create_df(spark, BETS, messy["bets"][offset::3]) for offset in range(3)]
    for batch_df in (batches[2], batches[0], batches[0], batches[1], batches[2]):
        upkeep.upsert_bets(store, batch_df)
    assert_df_equal(
        store.current_bets.read(),
        run_duckdb_sql(messy_dir, build_sql_statement("upsert_bet_settlements")),
    )


def test_merging_and_restating_a_day_matches_full_history_rebuild(spark, store):
    schema = columns(snapshot_date=DATE, member_id=ID, product_id=ID, closing=TOTAL)

    def create_snapshot(day, closings):
        return create_df(
            spark, schema, [(parse_date(day), *wallet) for wallet in closings]
        )

    prior_df = create_snapshot(
        "03-10", [(1, 1, 5), (2, 1, 5), (3, 1, None), (4, 1, 5)]
    ).union(create_snapshot("03-11", [(1, 1, 5), (2, 1, 6), (3, 1, None), (4, 1, 5)]))
    upkeep.build_balance_history(store, prior_df)
    original_df = create_snapshot(
        "03-12", [(1, 1, 5), (2, 1, 5), (3, 1, 0), (4, 1, 7), (5, 1, 0)]
    )
    restated_df = create_snapshot(
        "03-12", [(1, 1, 9), (2, 1, 6), (3, 1, 0), (4, 1, 8), (5, 1, 1)]
    )
    closed_period_files = store.balance_history.read(["2020-03-11"]).inputFiles()
    for snapshot_df in (original_df, original_df, restated_df):
        upkeep.merge_balance_day(store, snapshot_df, parse_date("03-12"))
        assert bag(store.balance_history.read()) == bag(
            build_balance_periods(prior_df.union(snapshot_df))
        )
    assert (
        store.balance_history.read(["2020-03-11"]).inputFiles()
        == closed_period_files
        != []
    )

    with pytest.raises(OutOfOrderError):
        upkeep.merge_balance_day(
            store, create_snapshot("03-11", []), parse_date("03-11")
        )
    with pytest.raises(OutOfOrderError, match="needs the snapshot of 2020-03-13"):
        upkeep.merge_balance_day(
            store, create_snapshot("03-14", [(1, 1, 9)]), parse_date("03-14")
        )
    with pytest.raises(OutOfOrderError, match="needs the snapshot of 2020-03-12"):
        upkeep.build_balance_history(
            store, prior_df.union(create_snapshot("03-13", [(1, 1, 9)]))
        )
