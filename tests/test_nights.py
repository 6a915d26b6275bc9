"""Tests that batched nightly runs reuse data without changing results. All rows are synthetic."""

from collections import Counter

import pytest

from tallyhouse import Inputs, Store
from tallyhouse.functions.clock import date_range, in_time_range
from tallyhouse.jobs.daily import run_daily
from tallyhouse.jobs.nightly import run_nightly
from tallyhouse.operators.catalog import Catalog, CachedCatalog
from tallyhouse.schemas import ACCOUNT_LOG, DAILY_SUMMARY
from tallyhouse.sources.bucketed import BucketedTable
from tallyhouse.sources.footers import check_new_files
from tests.support.example import ALPHA, ANN, CAPTURE_TIME, EXAMPLE_TABLES, SPORT
from tests.support.spark import get_physical_plan, count_scanned_rows, with_read_counter
from tests.support.tables import at, bag, create_df, parse_date, to_tuples, write_tables

NIGHTLY_RUN_DATES = date_range(parse_date("03-10"), parse_date("03-12"))


def test_nightly_runs_do_not_rescan_shared_inputs(
    spark, example, store, tmp_path, monkeypatch
):
    example["members"].write.parquet(str(tmp_path / "members.parquet"))
    other_dfs = {name: example[name] for name in ("daily_summary", "carried_balances")}
    catalog_dfs = {
        name: example[name] for name in ("products", "product_rules", "game_aliases")
    }
    log_df, entries_read = with_read_counter(
        create_df(spark, ACCOUNT_LOG, EXAMPLE_TABLES["account_log"])
    )
    inputs = Inputs(
        spark, tmp_path, frames={"account_log": log_df, **other_dfs, **catalog_dfs}
    )
    plans = []
    checked_tables = []
    original_overwrite = BucketedTable.overwrite_partitions

    def spy_overwrite(table, df):
        plans.append(get_physical_plan(df, "formatted"))
        original_overwrite(table, df)

    def spy_check_new_files(spark, name, *args):
        checked_tables.append(name)
        return check_new_files(spark, name, *args)

    monkeypatch.setattr(BucketedTable, "overwrite_partitions", spy_overwrite)
    monkeypatch.setattr("tallyhouse.inputs.check_new_files", spy_check_new_files)
    run_nightly(inputs, store, NIGHTLY_RUN_DATES)

    assert len(plans) == 5
    for plan in plans:
        scans = [line for line in plan.splitlines() if line.startswith("Location")]
        assert sum("balances" in scan for scan in scans) == 1
        assert not [
            scan for scan in scans if "product" in scan or "game_aliases" in scan
        ]
    assert checked_tables == ["members"]
    # The initial load samples and writes the history (two scans); all later runs share a third.
    assert entries_read.value == 3 * len(EXAMPLE_TABLES["account_log"])


def test_daily_summary_is_scanned_once_for_all_run_dates(spark, example, store):
    null_rows = [
        (None, ANN, "Alpha", 1, 1, at("03-10")),
        (parse_date("03-09"), None, None, None, None, None),
    ]
    rows = [
        *EXAMPLE_TABLES["daily_summary"],
        *null_rows,
        *2 * [(parse_date("03-10"), ANN, "Alpha", 2, 2, at("03-11"))],
    ]
    summary_df = create_df(spark, DAILY_SUMMARY, rows)
    instrumented_df, rows_read = with_read_counter(summary_df)
    run_nightly(
        example.replacing(daily_summary=instrumented_df), store, NIGHTLY_RUN_DATES[:2]
    )

    assert rows_read.value == len(rows)
    as_of_inputs = example.replacing(daily_summary=summary_df).as_known_at(
        at("03-11 06:00")
    )
    for day in NIGHTLY_RUN_DATES[:2]:
        assert bag(store.snapshots.read(day)) == bag(
            run_daily(as_of_inputs, store, day, dry_run=True)
        )


def test_new_entries_are_compared_only_with_stored_entries_for_same_dates(
    spark, store, monkeypatch
):
    def make_entry(entry_id, added_at):
        return entry_id, ANN, added_at, "deposit", 1, 0, 1, at("03-10")

    existing = [make_entry(day, at(f"03-{day:02}")) for day in range(1, 10)] + [
        make_entry(10, None)
    ]
    for row in existing:
        store.ledger.add(create_df(spark, ACCOUNT_LOG, [row]))
    log_df = create_df(
        spark,
        ACCOUNT_LOG,
        [existing[2], existing[2], existing[9], make_entry(11, None)],
    )
    scan_counts = []
    original_except_all = type(log_df).exceptAll

    def spy_except_all(entries_df, stored_df):
        scan_counts.append(count_scanned_rows(stored_df))
        return original_except_all(entries_df, stored_df)

    monkeypatch.setattr(type(log_df), "exceptAll", spy_except_all)
    store.ledger.extend(log_df, in_time_range("loaded_at"))

    assert scan_counts == [2]
    assert bag(store.ledger.read().drop("log_month")) == Counter(
        [*existing, existing[2], make_entry(11, None)]
    )


def test_single_pass_totals_match_snapshots_for_edge_case_wallets(
    spark, tmp_path, monkeypatch
):
    net_zero_id = 6
    negative_id = 7
    null_balance_id = 8
    new_member_id = 9
    timestamp = at("03-08 23:59:59")
    closings = [
        (net_zero_id, ALPHA, 5),
        (net_zero_id, SPORT, -5),
        (null_balance_id, ALPHA, None),
        (None, ALPHA, 3),
    ]
    closings += 2 * [(negative_id, ALPHA, -4)]
    wallets = [
        (member, product, CAPTURE_TIME, amount, timestamp)
        for member, product, amount in closings
    ]
    tables = EXAMPLE_TABLES | {
        "members": [
            *EXAMPLE_TABLES["members"],
            (new_member_id, "j", NIGHTLY_RUN_DATES[0]),
        ],
        "carried_balances": [*EXAMPLE_TABLES["carried_balances"], *wallets],
    }
    inputs = Inputs(spark, write_tables(tmp_path / "data", tables))
    store = Store(spark, tmp_path / "store", 3)
    read_counts = Counter()
    original_read = BucketedTable.read

    def spy_read(table, *days):
        read_counts.update(days)
        return original_read(table, *days)

    monkeypatch.setattr(BucketedTable, "read", spy_read)
    result_df = run_nightly(inputs, store, NIGHTLY_RUN_DATES[:2])

    totals_df = (
        store.snapshots.read().groupBy("snapshot_date", "member_id").sum("closing")
    )
    expected = set(bag(totals_df))
    actual = set(bag(result_df, "snapshot_date", "member_id", "final_closing"))
    # The report adds rows for members without a wallet.
    assert expected <= actual and all(closing == 0 for *_, closing in actual - expected)
    assert [day for day, member, _ in actual if member == new_member_id] == [
        NIGHTLY_RUN_DATES[1]
    ]
    assert (NIGHTLY_RUN_DATES[1], net_zero_id, 5) in bag(
        result_df, "snapshot_date", "member_id", "wallet_total"
    )
    # Each snapshot is aggregated once, and the first is also rolled forward.
    assert read_counts == {NIGHTLY_RUN_DATES[0]: 2, NIGHTLY_RUN_DATES[1]: 1}


@pytest.mark.parametrize("buckets", [None, 3])
def test_batched_and_separate_runs_match_for_edge_case_wallets(
    spark, tmp_path, buckets
):
    wallet_owner_id = 7
    new_member_id = 8
    null_reg_date_id = 9
    timestamp = at("03-08 23:59:59")
    new_members = [
        (wallet_owner_id, "h", parse_date("03-10")),
        (new_member_id, "j", parse_date("03-10")),
        (null_reg_date_id, "u", None),
    ]
    wallets = [
        (wallet_owner_id, ALPHA, None, None, timestamp),
        (ANN, SPORT, CAPTURE_TIME, 10, timestamp),
    ]
    tables = EXAMPLE_TABLES | {
        "members": [*EXAMPLE_TABLES["members"], *new_members],
        "carried_balances": [*EXAMPLE_TABLES["carried_balances"], *wallets],
    }
    inputs = Inputs(spark, write_tables(tmp_path / "data", tables))
    batched_store, separate_store = (
        Store(spark, tmp_path / name, buckets) for name in ("together", "apart")
    )

    result_df = run_nightly(inputs, batched_store, NIGHTLY_RUN_DATES[:2])
    for run_date in NIGHTLY_RUN_DATES[:2]:
        run_nightly(inputs, separate_store, [run_date])
    assert bag(result_df) == bag(run_nightly(inputs, separate_store, []))
    assert (NIGHTLY_RUN_DATES[0], ANN, 20) in to_tuples(
        result_df, "snapshot_date", "member_id", "wallet_total"
    )

    latest_df = batched_store.snapshots.read(NIGHTLY_RUN_DATES[1])
    assert bag(latest_df) == bag(
        run_daily(inputs, batched_store, NIGHTLY_RUN_DATES[1], dry_run=True)
    )
    opened_wallets = bag(
        latest_df.filter(f"member_id >= {wallet_owner_id}"), "member_id", "product_id"
    )
    assert opened_wallets == Counter(
        [(wallet_owner_id, ALPHA), (new_member_id, ALPHA), (new_member_id, SPORT)]
    )


@pytest.mark.parametrize(
    "is_empty, limit", [(False, 1 << 20), (True, 1 << 20), (False, 0)]
)
def test_cached_catalog_matches_uncached_lookups(spark, messy_dir, is_empty, limit):
    def read_table(name):
        return Inputs(spark, messy_dir)[name].filter(f"NOT {is_empty}")

    def collect_lookups(catalog):
        ids_df = spark.range(1).select(catalog.own_wallet_ids())
        lookup_dfs = (
            catalog.wallet_of_game,
            catalog.product_of_key,
            catalog.key_of_product,
            ids_df,
        )
        return list(map(bag, lookup_dfs))

    cached_catalog = CachedCatalog(read_table, limit)
    assert collect_lookups(cached_catalog) == collect_lookups(Catalog(read_table))
    assert ("FileScan" in get_physical_plan(cached_catalog.wallet_of_game)) == (
        limit == 0
    )
