"""Tests that block-wise running sums and look-backs match sequential results and split hot keys."""

from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, spark_partition_id

from tallyhouse.operators.ordered import (
    BLOCK_COLUMN,
    Sequences,
    accumulate,
    previous_non_null,
    running_sum,
    running_row_number,
    store_and_accumulate,
)
from tallyhouse.operators.sizing import ROWS_PER_TASK_CONF
from tallyhouse.schemas import ID, columns
from tests.support.spark import (
    MANY_PARTITIONS,
    configured,
    counted_jobs,
    get_physical_plan,
)
from tests.support.tables import create_df, to_tuples

EVENTS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, None]), st.none() | st.none() | st.integers(-9, 9)
    ),
    max_size=60,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(events=EVENTS_STRATEGY)
def test_accumulate_matches_sequential_reference(spark, events):
    rows = [(key, position, value) for position, (key, value) in enumerate(events)]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: row[0] or 0), key=lambda row: row[0]
    ):
        running_total, last_non_null = 0, None
        for row_number, (key, position, value) in enumerate(group, 1):
            running_total += value or 0
            expected.append((position, row_number, running_total, last_non_null))
            last_non_null = last_non_null if value is None else value

    with configured(spark, MANY_PARTITIONS):
        result_df = accumulate(
            create_df(spark, columns(key=ID, position=ID, value=ID), rows),
            ["key"],
            ["position"],
            step=running_row_number(),
            so_far=running_sum(expr("coalesce(value, 0)")),
            latest=previous_non_null(col("value")),
        )
        assert sorted(
            to_tuples(result_df, "position", "step", "so_far", "latest")
        ) == sorted(expected)


@pytest.mark.parametrize("position", ["id", "0"], ids=["one key", "copies of one row"])
def test_hot_key_is_split_into_small_blocks(spark, many_partitions, position):
    size = 8000
    df = spark.range(size, numPartitions=16).selectExpr(
        "7 AS key", f"{position} AS position"
    )
    blocks = Sequences.split(df, ["key"], ["position"]).accumulate(
        step=running_row_number()
    )

    assert max(to_tuples(blocks.rows.groupBy(BLOCK_COLUMN).count(), "count")) <= (
        size / 4,
    )
    assert sorted(to_tuples(blocks.to_frame(), "step")) == [
        (step + 1,) for step in range(size)
    ]


def test_unskewed_keys_are_shuffled_once_and_not_materialized(spark):
    df = spark.range(8000).selectExpr("id % 500 AS key", "id")
    plan = get_physical_plan(accumulate(df, ["key"], ["id"], step=running_row_number()))
    assert plan.count("Exchange") == 1
    assert "ExistingRDD" not in plan


@pytest.mark.parametrize("size", [8000, 0])
def test_rows_are_materialized_and_counted_in_one_job(spark, size):
    df = spark.range(size).selectExpr("id % 500 AS key", "id")
    with counted_jobs(spark) as jobs:
        numbered_df = store_and_accumulate(
            df, ["key"], ["id"], step=running_row_number()
        )
    assert len(jobs) == 1
    assert sorted(to_tuples(numbered_df, "id", "step")) == [
        (n, n // 500 + 1) for n in range(size)
    ]


@pytest.mark.parametrize("run", [accumulate, store_and_accumulate])
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_among_unskewed_keys_is_spread_across_tasks(
    spark, many_partitions, hot_key, run
):
    size = 9000
    key_expr = f"IF(id % 3 = 0, {hot_key}, 1000 + id % 600) AS key"
    df = spark.range(size, numPartitions=8).selectExpr(key_expr, "id")
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        numbered_df = run(df, ["key"], ["id"], step=running_row_number())
        actual = to_tuples(
            numbered_df.withColumn("task", spark_partition_id()), "id", "step", "task"
        )

    expected = [(n, n // (600 if n % 3 else 3) + 1) for n in range(size)]
    assert sorted((n, step) for n, step, _ in actual) == expected
    assert max(Counter(task for *_, task in actual).values()) <= size / 10


@pytest.mark.parametrize("run", [accumulate, store_and_accumulate])
def test_task_size_is_bounded_with_too_few_shuffle_partitions(spark, run):
    size, rows_per_task = 9000, 200
    key_expr = "IF(id % 10 = 0, 7, 1000 + id % 1000) AS key"
    df = spark.range(size, numPartitions=4).selectExpr(key_expr, "id")
    with configured(spark, {ROWS_PER_TASK_CONF: str(rows_per_task)}):
        numbered_df = run(df, ["key"], ["id"], step=running_row_number())
        actual = to_tuples(
            numbered_df.withColumn("task", spark_partition_id()), "id", "step", "task"
        )

    expected = [(n, n // (1000 if n % 10 else 10) + 1) for n in range(size)]
    assert sorted((n, step) for n, step, _ in actual) == expected
    assert max(Counter(task for *_, task in actual).values()) <= 3 * rows_per_task


def test_result_types_are_independent_of_key_skew(spark):
    def get_result_dtypes(key_expr):
        df = spark.range(800).selectExpr(
            f"{key_expr} AS key", "CAST(id AS decimal(18, 4)) AS amount"
        )
        return accumulate(
            df, ["key"], ["amount"], total=running_sum(col("amount"))
        ).dtypes

    assert get_result_dtypes("id") == get_result_dtypes("id * 0")


def test_rows_with_equal_split_column_values_share_a_block(spark, many_partitions):
    df = spark.range(900, numPartitions=4).selectExpr(
        "7 AS key", "id % 9 AS time", "id"
    )
    blocks_df = Sequences.split(df, ["key"], ["time", "id"], cut_on=["time"]).rows
    time_block_pairs = set(to_tuples(blocks_df, "time", BLOCK_COLUMN))
    assert len(time_block_pairs) == 9
    assert len({block for _, block in time_block_pairs}) > 1
