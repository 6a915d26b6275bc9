"""Test the cost of upserting batches of synthetic bets, and which partitions are rewritten."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import input_file_name

from tallyhouse.jobs.upkeep import upsert_bets
from tallyhouse.schemas import BETS
from tallyhouse.sources.parquet import PartitionedTable
from tallyhouse.store import BETS_PER_PARTITION
from tests.support.spark import (
    NO_AUTO_BROADCAST,
    configured,
    fail_on_read,
    get_physical_plan,
    with_read_counter,
)
from tests.support.tables import at, bag, create_df


def bet(bet_id, paid_at, net=0):
    return (
        bet_id,
        "ann",
        "Alpha",
        at("03-01"),
        paid_at and at(paid_at),
        1,
        net,
        at("03-09"),
    )


def test_upsert_shuffles_once_without_checkpointing(spark, store, monkeypatch):
    upsert_bets(store, create_df(spark, BETS, [bet(1, "03-02"), bet(2, "03-02")]))
    plans = []
    original_overwrite = PartitionedTable.overwrite_partitions

    def overwrite_spy(table, df):
        plans.append(get_physical_plan(df))
        original_overwrite(table, df)

    monkeypatch.setattr(PartitionedTable, "overwrite_partitions", overwrite_spy)
    with configured(spark, NO_AUTO_BROADCAST):
        upsert_bets(
            store, create_df(spark, BETS, [bet(1, None), bet(2, "03-03"), bet(3, None)])
        )

    (plan,) = plans
    assert plan.count("Exchange") == 1
    assert "ExistingRDD" not in plan
    expected = [bet(1, "03-02"), bet(2, "03-03"), bet(3, None)]
    assert bag(store.current_bets.read()) == dict.fromkeys(expected, 1)


def test_upsert_finds_partitions_and_row_count_in_one_pass_over_dirty_batch(
    spark, store, monkeypatch
):
    settled_bet = bet(BETS_PER_PARTITION, "03-02")
    null_bet = (-BETS_PER_PARTITION, *7 * [None])
    upsert_bets(
        store, create_df(spark, BETS, [bet(1, None), bet(2, "03-02"), settled_bet])
    )
    row_counts = []

    def fake_tasks_for(_, row_count):
        row_counts.append(row_count)
        return 2

    monkeypatch.setattr("tallyhouse.sources.merged.tasks_for", fake_tasks_for)
    rows = 2 * [bet(1, "03-03"), bet(2, None), null_bet]
    batch_df, rows_read = with_read_counter(create_df(spark, BETS, rows))
    upsert_bets(store, batch_df)

    expected = [bet(1, "03-03"), bet(2, "03-02"), settled_bet, null_bet]
    assert bag(store.current_bets.read()) == dict.fromkeys(expected, 1)
    assert row_counts == [len(rows) + 2]
    # The only other pass over the batch is the write.
    assert rows_read.value == 2 * len(rows)


def test_tasks_are_allocated_by_partition_size_regardless_of_id_distribution(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.merged.tasks_for", lambda *_: 4)
    large_partition_ids = [
        *range(0, 1024 * 1500, 1024),
        *range(BETS_PER_PARTITION - 1, 0, -512)[:1500],
    ]
    small_partition_ids = range(3 * BETS_PER_PARTITION, 3 * BETS_PER_PARTITION + 1000)
    rows = [
        bet(bet_id, "03-02") for bet_id in (*large_partition_ids, *small_partition_ids)
    ]
    upsert_bets(store, create_df(spark, BETS, rows))

    stored_df = store.current_bets.read()
    assert bag(stored_df) == dict.fromkeys(rows, 1)
    rows_per_file = stored_df.groupBy(input_file_name()).count().collect()
    assert len(rows_per_file) == 4
    assert all(900 <= count <= 1100 for _, count in rows_per_file)


def test_upsert_with_only_null_ids_is_noop(spark, store):
    upsert_bets(store, create_df(spark, BETS, [bet(1, "03-02")]))
    upsert_bets(store, create_df(spark, BETS, [bet(None, "03-03")]))
    assert bag(store.current_bets.read()) == {bet(1, "03-02"): 1}


def test_upsert_rewrites_only_partitions_with_new_bets_or_settlements(spark, store):
    unchanged_id, corrected_id, neighbor_id, settled_id = (
        n * BETS_PER_PARTITION + 5 for n in range(4)
    )
    existing = [
        bet(unchanged_id, "03-03"),
        bet(corrected_id, "03-03"),
        bet(neighbor_id, "03-03"),
        bet(settled_id, None),
    ]
    upsert_bets(store, create_df(spark, BETS, existing))
    unchanged_partition = Path(store.current_bets.path, "filed_under=0")
    files_before = sorted(unchanged_partition.iterdir())

    changes = [
        bet(corrected_id, "03-03", net=7),
        bet(neighbor_id - 1, "03-02"),
        bet(settled_id, "03-02"),
    ]
    upsert_bets(
        store,
        create_df(
            spark, BETS, [existing[0], bet(unchanged_id, "03-02"), *changes, *changes]
        ),
    )
    assert bag(store.current_bets.read()) == dict.fromkeys(
        [existing[0], existing[2], *changes], 1
    )
    assert sorted(unchanged_partition.iterdir()) == files_before


def test_failed_or_empty_upsert_leaves_table_unchanged(spark, store):
    upsert_bets(store, create_df(spark, BETS, [bet(1, "03-02")]))
    with pytest.raises(PySparkException):
        upsert_bets(
            store, fail_on_read(create_df(spark, BETS, [bet(1, "03-03")]), "stake")
        )
    upsert_bets(store, create_df(spark, BETS, []))
    assert bag(store.current_bets.read()) == {bet(1, "03-02"): 1}
