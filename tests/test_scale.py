"""Tests that query plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql.functions import date_format, spark_partition_id

from tallyhouse import Inputs, Settings
from tallyhouse.audits import capture, duplicates
from tallyhouse.operators import activity, deltas
from tallyhouse.operators.catalog import BYTES_PER_ROW, Catalog
from tallyhouse.operators.history import build_balance_periods
from tallyhouse.operators.joins import (
    MAX_BROADCAST_ROWS,
    semi_join_filter,
    broadcast_if_small,
    skew_join,
)
from tallyhouse.operators.sizing import ROWS_PER_TASK_CONF
from tallyhouse.operators.wallets import apply_corrections
from tallyhouse.plans.daily import DailyRun
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.plans.report import gap_report
from tallyhouse.queries import balances, reports
from tallyhouse.schemas import BALANCE_CORRECTIONS, BETS, INPUT_SCHEMAS, WALLET_SNAPSHOT
from tests.support.example import EXAMPLE_TABLES
from tests.support.spark import (
    MANY_PARTITIONS,
    NO_AUTO_BROADCAST,
    configured,
    counted_jobs,
    get_physical_plan,
    override_rows_per_task,
)
from tests.support.tables import bag, create_df, parse_date

# Disable auto-broadcast and lower the AQE thresholds so that a few thousand rows count as skew.
TINY_CLUSTER_CONF = {
    **MANY_PARTITIONS,
    **NO_AUTO_BROADCAST,
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def skewed(spark, example):
    """Yield inputs where member 0 has a third of the bets, wallet snapshot rows and corrections."""
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS member_id",
        "string(member_id) AS player_name",
        "'Alpha' AS game_type",
        "1 AS product_id",
        *(
            f"xxhash64(id) AS {name}"
            for name in ("bet_id", "wallet_id", "correction_id")
        ),
        *(
            f"hash(id) AS {name}"
            for name in ("stake", "net_amount", "balance", "set_to")
        ),
        "TIMESTAMP_NTZ '2020-03-01' + id * INTERVAL 1 SECOND AS bet_time",
        "bet_time AS payout_time",
        "bet_time AS captured_at",
    )
    members_df = spark.range(1000).selectExpr(
        "id AS member_id", "string(id) AS member_name", "date(NULL) AS reg_date"
    )
    with configured(spark, TINY_CLUSTER_CONF):
        yield example.replacing(
            members=members_df,
            bets=skewed_df.to(BETS),
            wallet_snapshot=skewed_df.to(WALLET_SNAPSHOT),
            balance_corrections=skewed_df.to(BALANCE_CORRECTIONS),
        )


def count_skew_joins(df):
    """Execute the DataFrame and count the joins in which AQE split a skewed partition."""
    df.collect()
    return get_physical_plan(df).count("(skew=true)")


def get_scan_node(df, table_name):
    """Return the scan node for an input table from the formatted physical plan."""
    (scan,) = (
        node
        for node in get_physical_plan(df, "formatted").split("\n\n")
        if f"/{table_name}." in node
    )
    return scan


def test_bet_deltas_use_skew_joins_for_hot_player(skewed):
    wallets_df = skewed["wallet_snapshot"].dropDuplicates(["member_id", "product_id"])
    bets_df = activity.attribute_bets(
        skewed["bets"], skewed["members"], skewed.catalog, wallets_df
    )
    assert count_skew_joins(deltas.capture_bet_deltas(bets_df)) == 2


def test_joins_to_per_key_aggregates_use_skew_joins(skewed):
    snapshot_df = skewed["wallet_snapshot"]
    assert (
        count_skew_joins(
            duplicates.build_provider_statement(skewed["bets"], skewed["members"], 8)
        )
        == 1
    )
    assert count_skew_joins(capture.find_snapshot_conflicts(snapshot_df)) == 1
    assert (
        count_skew_joins(apply_corrections(snapshot_df, skewed["balance_corrections"]))
        == 2
    )


def test_semi_join_uses_skew_join_when_keys_exceed_broadcast_limit(
    spark, skewed, tmp_path
):
    spark.range(MAX_BROADCAST_ROWS + 1).toDF("member_id").write.parquet(
        str(tmp_path / "keys")
    )
    keys_df = spark.read.parquet(str(tmp_path / "keys"))
    assert (
        count_skew_joins(skewed["wallet_snapshot"].transform(semi_join_filter(keys_df)))
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, how):
    df = spark.range(20).selectExpr("nullif(id % 5, 0) AS key", "id")
    lookup_df = spark.range(4).selectExpr("int(nullif(id, 0)) AS key", "-id AS value")
    assert bag(skew_join(df, lookup_df, ["key"], how)) == bag(
        df.join(lookup_df, "key", how)
    )


def test_broadcast_if_small_respects_row_limit(spark):
    large_df = spark.range(100)
    small_df = spark.range(3)
    with configured(spark, NO_AUTO_BROADCAST):
        assert "Broadcast" in get_physical_plan(
            large_df.join(broadcast_if_small(small_df, limit=3), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            large_df.join(broadcast_if_small(small_df, limit=2), "id")
        )


def test_catalog_over_size_limit_is_not_broadcast(spark, example):
    def build_transfers(max_bytes):
        return activity.classify_transfers(
            example["account_log"],
            Catalog(example.__getitem__, broadcast_bytes=max_bytes),
        )

    with configured(spark, NO_AUTO_BROADCAST):
        assert "Exchange hashpartitioning" not in get_physical_plan(
            build_transfers(1 << 20)
        )
        assert "Broadcast" not in get_physical_plan(build_transfers(10))
        assert bag(build_transfers(10)) == bag(build_transfers(1 << 20))


def test_in_memory_catalog_size_is_estimated_from_row_count(spark):
    def join_product_keys(max_bytes):
        catalog = Catalog(
            lambda name: create_df(spark, INPUT_SCHEMAS[name], EXAMPLE_TABLES[name]),
            max_bytes,
        )
        return (
            spark.range(9).toDF("product_id").join(catalog.key_of_product, "product_id")
        )

    with configured(spark, NO_AUTO_BROADCAST):
        assert "SortMergeJoin" not in get_physical_plan(
            join_product_keys(3 * BYTES_PER_ROW)
        )
        assert "Broadcast" not in get_physical_plan(join_product_keys(BYTES_PER_ROW))


def test_rebuild_pushes_down_bet_filters_and_prunes_columns(spark, example_dir):
    scan = get_scan_node(balances.capture_bet_deltas(spark, example_dir), "bets")
    assert "GreaterThanOrEqual(payout_time,2020-02-15T00:00)" in scan
    assert "LessThan(payout_time,2020-03-07T00:00)" in scan
    assert "bet_id" not in scan
    assert "loaded_at" not in scan


def test_rebuild_joins_and_aggregates_all_events_in_one_pass(spark, example):
    with configured(spark, NO_AUTO_BROADCAST):
        plan = get_physical_plan(
            Rebuild.of(example, parse_date("03-07")).pinned().terms()
        )
    assert len(re.findall(r"Exchange hashpartitioning\(\S*member_id", plan)) == 4
    assert plan.count("Exchange hashpartitioning") == 8


def test_distinct_bet_ids_are_counted_only_for_duplicate_payouts(spark, example):
    with configured(spark, NO_AUTO_BROADCAST):
        plan = get_physical_plan(
            duplicates.find_duplicate_payouts(example["bets"], example["members"])
        )
    count_subplan = plan[plan.rindex("bet_id#", 0, plan.index("LeftSemi")) :]
    assert (
        "Exchange hashpartitioning"
        not in count_subplan[: count_subplan.index("FileScan")]
    )


def test_daily_run_pushes_down_date_filters(example):
    snapshot_df = DailyRun.from_carried(example, parse_date("03-10")).snapshots()
    assert "GreaterThanOrEqual(added_at,2020-03-09T00:00)" in get_scan_node(
        snapshot_df, "account_log"
    )
    assert "LessThan(summary_date,2020-03-10)" in get_scan_node(
        snapshot_df, "daily_summary"
    )


def test_month_partitioned_ledger_uses_partition_pruning(spark, example, tmp_path):
    ledger_df = example["account_log"].withColumn(
        "log_month", date_format("added_at", "yyyyMM")
    )
    ledger_df.write.partitionBy("log_month").parquet(
        str(tmp_path / "account_log.parquet")
    )
    march_df = Inputs(spark, tmp_path).ledger(parse_date("03-01"), parse_date("04-01"))
    assert re.search(
        r"PartitionFilters: .*log_month#\d+ >= 202003",
        get_scan_node(march_df, "account_log"),
    )
    assert bag(march_df) == bag(example.ledger(parse_date("03-01")))


def test_gap_report_pushes_down_member_filter_when_active_members_fill_limit(
    spark, messy_dir
):
    def build_report(size):
        inputs = Inputs(spark, messy_dir, Settings(report_size=size))
        openings_df = inputs["carried_balances"].withColumnRenamed("closing", "opening")
        return gap_report(inputs, openings_df, parse_date("03-09"))

    top_df = build_report(3)
    full_df = build_report(100)
    assert "In(member_id" in get_scan_node(top_df, "account_log")
    assert "In(member_id" not in get_physical_plan(full_df, "formatted")
    assert bag(top_df) == bag(full_df.orderBy("gap", "member_id").limit(3))


def test_backfill_does_not_shuffle_after_exploding_dates(example):
    plan = get_physical_plan(
        DailyRun.from_carried(example, parse_date("03-16")).snapshots()
    )
    assert "Exchange" not in plan[: plan.index("Generate explode(sequence")]


@pytest.mark.parametrize("last, days", [("03-11", 2), ("03-16", 7)])
def test_backfill_sizes_partitions_by_output_row_count(spark, example, last, days):
    num_wallets, rows_per_task = 3000, 600
    carried_df = spark.range(100, 100 + num_wallets).selectExpr(
        "id AS member_id", "1 AS product_id"
    )
    inputs = example.replacing(
        carried_balances=carried_df.to(INPUT_SCHEMAS["carried_balances"])
    )
    with configured(spark, {ROWS_PER_TASK_CONF: str(rows_per_task)}):
        snapshots_df = (
            DailyRun.from_carried(inputs, parse_date(last))
            .snapshots()
            .filter("member_id >= 100")
        )
        partition_sizes = bag(
            snapshots_df.select(spark_partition_id().alias("task"))
        ).values()
    assert sum(partition_sizes) == num_wallets * days
    assert max(partition_sizes) <= 2 * rows_per_task


@pytest.mark.parametrize("from_extract", [False, True])
def test_rebuild_sizes_partitions_by_wallet_snapshot_row_count(
    spark, example, store, from_extract
):
    num_wallets, rows_per_task = 3000, 100
    capture_df = spark.range(100, 100 + num_wallets).selectExpr(
        *(f"id AS {name}" for name in ("wallet_id", "member_id", "balance")),
        "1 AS product_id",
        "TIMESTAMP_NTZ '2020-03-01' AS captured_at",
    )
    snapshot_df = store.table("capture").replace(capture_df.to(WALLET_SNAPSHOT))
    inputs = example if from_extract else example.replacing(wallet_snapshot=snapshot_df)
    with override_rows_per_task(spark, rows_per_task):
        rebuild = Rebuild.of(
            inputs, parse_date("03-07"), snapshot_df if from_extract else None
        )
        for df in (rebuild.wallets, rebuild.snapshot()):
            partition_sizes = bag(
                df.filter("member_id >= 100").select(spark_partition_id())
            ).values()
            assert sum(partition_sizes) == num_wallets
            assert max(partition_sizes) <= 2 * rows_per_task


@pytest.mark.parametrize("in_advance", [False, True])
def test_rebuild_sizes_aggregation_by_event_count(spark, example, store, in_advance):
    num_bets, rows_per_task = 4000, 100
    members_df = spark.range(100, 500).selectExpr(
        "id AS member_id", "string(id) AS member_name", "DATE '2020-02-24' AS reg_date"
    )
    bets_df = spark.range(num_bets, numPartitions=2).selectExpr(
        "id AS bet_id",
        "string(100 + id % 400) AS player_name",
        "'Alpha' AS game_type",
        "TIMESTAMP_NTZ '2020-03-01' + id * INTERVAL 1 SECOND AS bet_time",
        "bet_time AS payout_time",
        "hash(id) AS net_amount",
    )
    inputs = example.replacing(
        members=members_df, bets=store.table("bets").replace(bets_df.to(BETS))
    )
    rebuild = Rebuild.of(inputs, parse_date("03-07")).pinned()
    with override_rows_per_task(spark, rows_per_task), counted_jobs(spark) as job_ids:
        terms = bag((rebuild.summed()[0] if in_advance else rebuild).terms())
    tracker = spark.sparkContext.statusTracker()
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numCompletedTasks for stage in stages if stage)
        >= num_bets / rows_per_task
    )
    assert terms == bag(rebuild.terms())


def test_wallets_are_rematerialized_only_after_change(example):
    rebuild = Rebuild.of(example, parse_date("03-07")).pinned()
    assert rebuild.pinned() is rebuild
    amounts_df = example["balance_corrections"]
    for updated_rebuild in (
        rebuild.with_missing_wallets(),
        rebuild.topped_up(amounts_df),
    ):
        assert "Join" not in get_physical_plan(updated_rebuild.pinned().wallets)


def test_balance_history_sizes_partitions_by_snapshot_row_count(spark):
    num_wallets, rows_per_task = 3000, 100
    snapshots_df = spark.range(num_wallets).selectExpr(
        "DATE '2020-03-10' AS snapshot_date",
        "id DIV 3 AS member_id",
        "id % 3 AS product_id",
        "id AS closing",
    )
    with configured(spark, {ROWS_PER_TASK_CONF: str(rows_per_task)}):
        periods_df = build_balance_periods(snapshots_df)
        partition_sizes = bag(
            periods_df.select(spark_partition_id().alias("task"))
        ).values()
    assert sum(partition_sizes) == num_wallets
    assert max(partition_sizes) <= 2 * rows_per_task


def test_top_n_queries_apply_limit_per_partition_before_shuffle(
    spark, example, example_dir
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(reports.rolling_revenue_gap(spark, example_dir)),
    )
    openings_df = example["carried_balances"].withColumnRenamed("closing", "opening")
    assert "TakeOrderedAndProject" in get_physical_plan(
        gap_report(example, openings_df, parse_date("03-09"))
    )
