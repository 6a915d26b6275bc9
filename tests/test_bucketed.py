"""Test that bucketed snapshots contain the same rows as unbucketed ones and are never shuffled."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse import Inputs, Store
from tallyhouse.jobs.daily import run_backfill, run_daily
from tallyhouse.queries.statements import build_sql_statement
from tallyhouse.schemas import SNAPSHOT
from tests.support.spark import (
    NO_AUTO_BROADCAST,
    configured,
    fail_on_read,
    get_physical_plan,
)
from tests.support.tables import (
    assert_df_equal,
    bag,
    create_df,
    parse_date,
    run_duckdb_sql,
)

NUM_BUCKETS = 5


@pytest.fixture
def bucketed(spark, tmp_path):
    return Store(spark, tmp_path / "the team's store", NUM_BUCKETS)


def get_plan_ancestors(plan, leaf):
    """Yield the ancestor operators, from parent to root, of each plan line containing ``leaf``."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    for index, (depth, line) in enumerate(lines):
        if leaf in line:
            ancestors = []
            for candidate_depth, candidate in reversed(lines[:index]):
                if candidate_depth < depth:
                    depth = candidate_depth
                    ancestors.append(candidate.lstrip(" :+-"))
            yield ancestors


def test_mixed_bucket_counts_across_dates_produce_same_rows(spark, messy_dir, bucketed):
    inputs = Inputs(spark, messy_dir)
    run_daily(inputs, bucketed, parse_date("03-10"))
    with configured(spark, NO_AUTO_BROADCAST):
        run_daily(inputs, bucketed, parse_date("03-11"))
        run_backfill(
            inputs,
            Store(spark, bucketed.root, 3),
            parse_date("03-12"),
            parse_date("03-15"),
        )
    run_daily(inputs, Store(spark, bucketed.root), parse_date("03-16"))

    snapshots = bucketed.snapshots
    assert_df_equal(
        snapshots.read(),
        run_duckdb_sql(messy_dir, build_sql_statement("backfill_balances")),
    )
    assert list(map(snapshots.buckets_of, snapshots.days())) == [5, 5, 3, 3, 3, 3, None]
    assert (
        len(list(Path(snapshots.folder(parse_date("03-11"))).glob("*.parquet")))
        <= NUM_BUCKETS
    )
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("last", ["03-11", "03-14"])
def test_snapshot_is_not_shuffled_with_auto_broadcast_disabled(
    spark, example, bucketed, last
):
    run_daily(example, bucketed, parse_date("03-10"))
    with configured(spark, NO_AUTO_BROADCAST):
        df = run_backfill(
            example, bucketed, parse_date("03-11"), parse_date(last), dry_run=True
        )
        write_plan = get_physical_plan(df.repartition(NUM_BUCKETS, "member_id"))
    scan_ancestors = list(
        get_plan_ancestors(write_plan, "FileScan parquet spark_catalog")
    )
    assert len(scan_ancestors) == 2
    for operators in scan_ancestors:
        # Only new wallets flow downstream of the anti join that finds members without wallets.
        anti_join_index = next(
            (i for i, op in enumerate(operators) if "LeftAnti" in op), None
        )
        assert not [op for op in operators[:anti_join_index] if "Exchange" in op]


def test_daily_run_joins_changes_without_sorting_snapshot(spark, example, bucketed):
    run_daily(example, bucketed, parse_date("03-10"))
    with configured(spark, NO_AUTO_BROADCAST):
        plan = get_physical_plan(
            run_daily(example, bucketed, parse_date("03-11"), dry_run=True)
        )
    carry_forward_operators, _ = get_plan_ancestors(
        plan, "FileScan parquet spark_catalog"
    )
    assert not [op for op in carry_forward_operators if "Sort" in op]


def test_failed_write_preserves_partition_and_empty_write_clears_it(
    spark, example, bucketed
):
    day = parse_date("03-10")
    stored_rows = bag(run_daily(example, bucketed, day))
    with pytest.raises(PySparkException):
        bucketed.snapshots.replace(
            fail_on_read(bucketed.snapshots.read(day), "member_id"), [day]
        )
    assert bag(bucketed.snapshots.read(day)) == stored_rows

    bucketed.snapshots.replace(create_df(spark, SNAPSHOT, []), [day])
    assert run_daily(example, bucketed, parse_date("03-11")).isEmpty()
