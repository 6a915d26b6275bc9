"""Tests that streaming jobs match the batch results despite out-of-order data and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Inputs, Store
from tallyhouse.errors import MissingInputError, OutOfOrderError
from tallyhouse.functions.clock import as_datetime
from tallyhouse.jobs.daily import run_daily
from tallyhouse.queries.statements import build_sql_statement
from tallyhouse.schemas import INPUT_SCHEMAS
from tallyhouse.sources.merged import MergedTable
from tallyhouse.streaming.alerts import DuplicatePayoutAlerts, UnplayedTransferAlerts
from tallyhouse.streaming.base import StatefulJob
from tallyhouse.streaming.ledger import (
    CashFlowWindows,
    CentralBalances,
    LedgerGapAlerts,
    LedgerIngest,
)
from tallyhouse.streaming.revenue import TopRevenueGaps, HourlyRevenue
from tallyhouse.streaming.wallets import PlaySessions, WalletBalances
from tests.support.example import ANN, EXAMPLE_TABLES
from tests.support.spark import run_checks_concurrently
from tests.support.tables import (
    create_arrow_table,
    assert_df_equal,
    at,
    bag,
    parse_date,
    run_duckdb_sql,
    to_tuples,
)

JOBS = {
    "stream_log_ingest": LedgerIngest,
    "stream_central_balance": CentralBalances,
    "stream_ledger_gaps": LedgerGapAlerts,
    "stream_cash_flow_windows": CashFlowWindows,
    "stream_gap_leaders": TopRevenueGaps,
    "stream_hourly_revenue": HourlyRevenue,
    "stream_wallet_balances": WalletBalances,
    "stream_play_sessions": PlaySessions,
    "stream_duplicate_payouts": DuplicatePayoutAlerts,
    "stream_unplayed_transfers": UnplayedTransferAlerts,
}
# Maps each streamed table to the index of its event-time column.
STREAMED_TABLES = {"account_log": 2, "bets": 3, "daily_summary": 0}


class FileStreamFeed:
    """A directory of input tables that simulates a file stream by appending one file per table and batch."""

    def __init__(self, spark, folder, tables):
        self.folder = Path(folder)
        self.inputs = Inputs(spark, self.folder)
        self.deliveries = 0
        for name in INPUT_SCHEMAS:
            self._add(name, [] if name in STREAMED_TABLES else tables.get(name, []))

    def deliver(self, **tables):
        self.deliveries += 1
        for name, rows in tables.items():
            self._add(name, rows)

    def _add(self, name, rows):
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(INPUT_SCHEMAS[name], rows),
            table_dir / f"{self.deliveries}.parquet",
        )


def deliveries(tables, num_batches):
    """Split the streamed tables into batches by event time, assigning about a third of the rows at random."""
    rng = random.Random(5)
    batches = [{name: [] for name in STREAMED_TABLES} for _ in range(num_batches)]
    for name, time_index in STREAMED_TABLES.items():
        sorted_rows = sorted(
            tables[name], key=lambda row: as_datetime(row[time_index] or datetime.min)
        )
        for row_index, row in enumerate(sorted_rows):
            batch_index = row_index * num_batches // len(sorted_rows)
            batches[rng.choice([batch_index, batch_index, rng.randrange(num_batches)])][
                name
            ].append(row)
    return batches


def stop(*_, **__):
    raise InterruptedError("stop made up for the test")


def run_with_injected_failure(job, after_storing):
    """Run a job and make it fail just before or just after it writes its next micro-batch."""
    if after_storing:
        original_process = job.process
        job.process = lambda batch, batch_id: stop(original_process(batch, batch_id))
    elif isinstance(job, StatefulJob):
        job.table.replace = stop
    else:
        job.store.ledger.append = stop
    with pytest.raises(StreamingQueryException, match="stop made up"):
        job.catch_up()


@pytest.fixture(scope="module")
def rough_runs(request, spark, messy, messy_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    first_batch, second_batch, third_batch, fourth_batch = deliveries(messy, 4)

    def check_job(name):
        feed = FileStreamFeed(spark, root / name / "feed", messy)

        def create_job():
            return JOBS[name](feed.inputs, Store(spark, root / name / "store"))

        feed.deliver(**first_batch)
        create_job().catch_up()
        feed.deliver(**second_batch)
        run_with_injected_failure(create_job(), after_storing=False)
        create_job().catch_up()
        feed.deliver(**third_batch)
        run_with_injected_failure(create_job(), after_storing=True)
        feed.deliver(**fourth_batch)
        # The ingested ledger includes loaded_at, which the reference SQL omits.
        assert_df_equal(
            create_job().catch_up().drop("loaded_at"),
            run_duckdb_sql(messy_dir, build_sql_statement(name)),
        )

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_despite_late_rows_and_failures(rough_runs, name):
    rough_runs[name].result()


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamFeed(spark, tmp_path / "feed", EXAMPLE_TABLES)


def entry(entry_id, event_time, old=0, new=0, label="made up"):
    return (
        entry_id,
        ANN,
        event_time and at(event_time),
        label,
        -5,
        old,
        new,
        at("03-20"),
    )


def bet(bet_id, event_time, game_type="Alpha"):
    return bet_id, "ann", game_type, at(event_time), at(event_time), 1, 1, at("03-20")


def test_late_entries_update_then_retract_gap_alert(feed, store):
    def ingest_and_get_alerts(*entries):
        feed.deliver(account_log=entries)
        alerts_df = LedgerGapAlerts(feed.inputs, store).catch_up()
        return to_tuples(alerts_df, "entry_id", "previous_entry_id", "missing_amount")

    assert ingest_and_get_alerts(entry(1, "01-10", 0, 10)) == []
    assert ingest_and_get_alerts(entry(4, "03-10", 30, 40)) == [(4, 1, 20)]
    assert ingest_and_get_alerts(entry(2, "02-10", 10, 20)) == [(4, 2, 10)]
    assert (
        ingest_and_get_alerts(entry(3, "03-01", 20, 30), entry(4, "03-10", 30, 40))
        == []
    )


def test_late_entry_reads_only_partitions_for_its_day_and_members_next_active_day(
    feed, store, monkeypatch
):
    job = LedgerGapAlerts(feed.inputs, store)
    original_matching = MergedTable.matching
    scanned_partitions = set()
    feed.deliver(account_log=[entry(day, f"01-{day:02}") for day in range(1, 31, 2)])
    assert job.catch_up().isEmpty()

    def matching_spy(*args):
        df = original_matching(*args)
        scanned_partitions.update(
            Path(file).parent for file in df.inputFiles() if "/links/" in file
        )
        return df

    monkeypatch.setattr(MergedTable, "matching", matching_spy)
    feed.deliver(account_log=[entry(40, "01-03 12:00", 0, 7), entry(41, "02-20", 1, 1)])
    alerts = to_tuples(
        job.catch_up(), "entry_id", "previous_entry_id", "missing_amount"
    )
    assert sorted(alerts) == [(5, 40, -7), (41, 29, 1)]
    assert len(scanned_partitions) == 2


def test_batch_with_only_null_timestamps_leaves_gap_alerts_unchanged(feed, store):
    job = LedgerGapAlerts(feed.inputs, store)
    for entries in (
        [entry(1, "01-10", 0, 10), entry(2, "01-11", 30, 40)],
        [entry(3, None)],
    ):
        feed.deliver(account_log=entries)
        assert to_tuples(job.catch_up(), "entry_id") == [(2,)]


def test_entries_with_null_timestamp_are_quarantined_once(feed, store):
    job = LedgerIngest(feed.inputs, store)
    for _ in range(2):
        feed.deliver(account_log=[entry(1, None), entry(1, None), entry(2, "03-01")])
        assert to_tuples(job.catch_up(), "entry_id", "log_month") == [(2, "202003")]
    assert to_tuples(job.quarantined(), "entry_id") == [(1,)]


def test_entry_with_max_timestamp_is_written_to_its_month_partition(feed, store):
    feed.deliver(account_log=[(1, ANN, datetime.max, "made up", 0, 0, 0, at("03-20"))])
    assert to_tuples(LedgerIngest(feed.inputs, store).catch_up(), "log_month") == [
        ("999912",)
    ]


def test_late_bet_merges_two_sessions(feed, store):
    job = PlaySessions(feed.inputs, store)
    feed.deliver(bets=[bet(1, "03-01 23:40"), bet(3, "03-02 00:40")])
    assert bag(job.catch_up(), "bet_count") == {(1,): 2}
    feed.deliver(bets=[bet(2, "03-02 00:10")])
    assert to_tuples(job.catch_up(), "first_bet_time", "bet_count") == [
        (at("03-01 23:40"), 3)
    ]


def test_job_picks_up_member_registered_after_start(feed, store):
    job = PlaySessions(feed.inputs, store)
    job.catch_up()
    bet_id, _, *other_fields = bet(1, "03-01")
    feed.deliver(members=[(9, "eve", None)], bets=[(bet_id, "eve", *other_fields)])
    assert to_tuples(job.catch_up(), "member_id") == [(9,)]


def test_unmatched_bet_is_buffered_until_member_arrives_and_counted_once(feed, store):
    bet_id, _, *other_fields = bet(1, "03-01")
    feed.deliver(bets=[(bet_id, "eve", *other_fields)])
    assert PlaySessions(feed.inputs, store).catch_up().isEmpty()
    feed.deliver(members=[(9, "eve", None)], bets=[bet(2, "03-01")])
    run_with_injected_failure(PlaySessions(feed.inputs, store), after_storing=False)
    feed.deliver(bets=[bet(3, "03-01")])
    sessions_df = PlaySessions(feed.inputs, store).catch_up()
    assert sorted(to_tuples(sessions_df, "member_id", "bet_count")) == [
        (ANN, 2),
        (9, 1),
    ]


def test_wallet_balances_can_bootstrap_from_daily_snapshot(feed, store):
    feed.deliver(
        members=[(9, "eve", parse_date("03-09"))],
        bets=[bet(1, "03-09 12:00"), bet(2, "03-10")],
    )
    with pytest.raises(MissingInputError):
        WalletBalances(feed.inputs, store, snapshot_date=parse_date("03-10"))
    run_daily(feed.inputs, store, parse_date("03-10"))
    balances_df = WalletBalances(
        feed.inputs, store, snapshot_date=parse_date("03-10")
    ).catch_up()
    actual = to_tuples(
        balances_df.filter("product_id = 1"), "member_id", "balance", "event_count"
    )
    assert sorted(actual) == [(ANN, -29, 1), (2, 45, 0), (9, 0, 0)]


def test_bets_are_applied_to_carried_wallet_after_member_arrives(
    spark, store, tmp_path
):
    feed = FileStreamFeed(
        spark,
        tmp_path / "feed",
        EXAMPLE_TABLES | {"members": EXAMPLE_TABLES["members"][1:]},
    )

    def ingest_and_get_wallet(**tables):
        feed.deliver(**tables)
        balances_df = WalletBalances(feed.inputs, store).catch_up()
        return to_tuples(balances_df.filter(f"member_id = {ANN} AND product_id = 1"))[
            0
        ][2:4]

    transfer = entry(1, "03-10", label="main to alpha")
    assert ingest_and_get_wallet(bets=[bet(1, "03-10")], account_log=[transfer]) == (
        -25,
        1,
    )
    assert ingest_and_get_wallet(members=EXAMPLE_TABLES["members"][:1]) == (-24, 2)


@pytest.mark.parametrize("table", ["links", "latest"])
def test_gap_alerts_recover_from_failure_between_state_table_writes(
    feed, store, monkeypatch, table
):
    job = LedgerGapAlerts(feed.inputs, store)
    original_replace = MergedTable.replace
    feed.deliver(account_log=[entry(1, "01-10", 0, 10), entry(3, "01-12", 20, 30)])
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(
            MergedTable,
            "replace",
            lambda self, *args: (
                stop() if self.path.endswith(table) else original_replace(self, *args)
            ),
        )
        job.catch_up()
    feed.deliver(account_log=[entry(2, "01-11", 10, 20), entry(4, "01-13", 31, 40)])
    assert to_tuples(job.catch_up(), "entry_id", "previous_entry_id") == [(4, 3)]


def test_imported_table_can_be_used_as_stream_source(spark, example, store):
    store.input_table("account_log").replace(example["account_log"])
    assert CentralBalances(Inputs(spark, store.root), store).catch_up().count() == 3


def test_stream_fails_on_new_file_with_missing_column(feed, store, tmp_path):
    entries = create_arrow_table(INPUT_SCHEMAS["account_log"], [entry(1, "03-01")])
    pq.write_table(entries.drop("new_balance"), tmp_path / "faulty")
    query = CentralBalances(feed.inputs, store).start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        (feed.folder / "account_log.parquet/late.parquet").hardlink_to(
            tmp_path / "faulty"
        )
        with pytest.raises(StreamingQueryException, match="late.parquet: new_balance"):
            query.awaitTermination(60)
    finally:
        query.stop()


def test_late_bet_on_shared_wallet_permanently_clears_transfer_alert(feed, store):
    job = UnplayedTransferAlerts(feed.inputs, store)
    transfer = entry(1, "03-01 23:50", label="main to sport")
    feed.deliver(
        account_log=[transfer], bets=[bet(1, "03-02 00:20:00.000001", "Sport")]
    )
    assert to_tuples(job.catch_up(), "entry_id") == [(1,)]
    feed.deliver(bets=[bet(2, "03-02 00:20", "ESport")])
    assert job.catch_up().isEmpty()
    feed.deliver(account_log=[transfer])
    assert job.catch_up().isEmpty()


def test_running_stream_picks_up_new_files(feed, store):
    job = CentralBalances(feed.inputs, store)
    query = job.start(every="100 milliseconds")
    try:
        for entry_id, event_time, expected_id in [
            (2, "03-02", 2),
            (1, "03-01", 2),
            (3, "03-02", 3),
        ]:
            feed.deliver(account_log=[entry(entry_id, event_time)])
            query.processAllAvailable()
            assert to_tuples(job.read(), "entry_id") == [(expected_id,)]
    finally:
        query.stop()


def test_custom_stream_source_can_be_filtered_by_member(example, store):
    inputs = Inputs(
        example.spark, "unused", frames={"account_log": example.stream("account_log")}
    )
    balances_df = CentralBalances(inputs.for_members([ANN]), store).catch_up()
    assert to_tuples(balances_df, "member_id", "central_balance") == [(ANN, 150)]


@pytest.mark.parametrize(
    "job, members", [(PlaySessions, {ANN, 4}), (WalletBalances, {ANN, 2})]
)
def test_members_input_can_be_static_df(example, store, job, members):
    result_df = job(example.replacing(members=example["members"]), store).catch_up()
    assert {member_id for (member_id,) in to_tuples(result_df, "member_id")} == members


def test_out_of_order_batch_id_is_rejected(feed, store):
    job = CentralBalances(feed.inputs, store)
    with pytest.raises(OutOfOrderError):
        job.process(job.read(), 3)
