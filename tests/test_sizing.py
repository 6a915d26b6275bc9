"""Tests for sizing shuffle partitions by row count."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse import Inputs
from tallyhouse.jobs.rebuild import run_rebuild
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.sizing import PARTITION_COUNT_CONFS, sized_shuffles
from tests.support.example import EXAMPLE_TABLES
from tests.support.spark import configured, fail_on_read, override_rows_per_task
from tests.support.tables import bag, parse_date


def test_skewed_join_key_is_split_into_target_size_partitions(spark):
    num_rows, rows_per_task = 40_000, 1000
    skewed_df = spark.range(num_rows, numPartitions=20).selectExpr(
        "IF(id % 4 = 0, 0, id % 2000) AS key", "xxhash64(id) AS value"
    )
    joined_df = skew_join(skewed_df, spark.range(2000).toDF("key"), ["key"])
    with override_rows_per_task(spark, rows_per_task), sized_shuffles(spark, num_rows):
        partition_sizes = bag(
            joined_df.withColumn("task", spark_partition_id()).toArrow(), "task"
        ).values()
    assert sum(partition_sizes) == num_rows
    assert max(partition_sizes) <= 2 * rows_per_task


def test_sized_shuffles_restores_conf_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), sized_shuffles(spark, 10**9):
        assert spark.conf.getAll != original_conf
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_sized_shuffles_leaves_conf_unchanged_when_rows_fit_one_task(spark):
    original_conf = spark.conf.getAll
    with sized_shuffles(spark, 1000) as is_large:
        assert not is_large
        assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("setting", PARTITION_COUNT_CONFS)
def test_sized_shuffles_keeps_larger_configured_partition_count(spark, setting):
    with configured(spark, {setting: "5000"}), sized_shuffles(spark, 10**7):
        assert [spark.conf.get(name) for name in PARTITION_COUNT_CONFS] == [
            "5000",
            "5000",
        ]


def test_size_of_does_not_evaluate_supplied_df(spark, example):
    def estimate_size(bets_df):
        return example.replacing(bets=fail_on_read(bets_df, "bet_id")).size_of("bets")

    assert (
        estimate_size(example["bets"])
        == example.size_of("bets")
        == len(EXAMPLE_TABLES["bets"])
    )
    assert estimate_size(spark.range(5).toDF("bet_id").to(example["bets"].schema)) == 0
    assert example.size_of("bets", example.bets_paid(parse_date("03-07"))) == 2


def test_shuffle_sizing_does_not_change_rebuild_output(spark, messy_dir, store):
    def rebuild_and_collect():
        snapshot_df = run_rebuild(Inputs(spark, messy_dir), store, parse_date("03-07"))
        return bag(snapshot_df), bag(store.unmapped_bets.read())

    expected = rebuild_and_collect()
    with override_rows_per_task(spark, 20):
        assert rebuild_and_collect() == expected
