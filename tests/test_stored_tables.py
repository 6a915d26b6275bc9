"""Tests for persisted tables, covering reruns, empty results and failed writes."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyhouse import Inputs
from tallyhouse.errors import MissingInputError, ReconciliationError
from tallyhouse.schemas import ACCOUNT_LOG, DATE, ID, columns
from tallyhouse.session import get_checkpoint_dir
from tallyhouse.sources.merged import MergedTable
from tallyhouse.sources.parquet import DatePartitionedTable, Table
from tests.support.spark import fail_on_read, count_scanned_rows
from tests.support.tables import bag, create_df, parse_date, to_tuples

DATED_SCHEMA = columns(day=DATE, value=ID)
KEYED_SCHEMA = columns(key=ID, value=ID)
MONDAY = parse_date("03-09")
TUESDAY = parse_date("03-10")


@pytest.fixture
def dated(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "dated"), DATED_SCHEMA, "day")
    table.replace(
        create_df(spark, DATED_SCHEMA, [(MONDAY, 1), (TUESDAY, 2)]), [MONDAY, TUESDAY]
    )
    return table


@pytest.fixture
def keyed(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path / "keyed"), KEYED_SCHEMA, ["key"], "key", ids_per_folder=2
    )
    table.merge(create_df(spark, KEYED_SCHEMA, [(1, 10), (2, 20)]))
    return table


def test_table_without_commit_marker_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "half written").mkdir()
    with pytest.raises(MissingInputError):
        Table(spark, str(tmp_path / "half written"), KEYED_SCHEMA).read()


def test_replace_overwrites_only_requested_partitions(spark, dated):
    dated.replace(
        create_df(spark, DATED_SCHEMA, [(TUESDAY, 3), (MONDAY, 9)]), [TUESDAY]
    )
    assert sorted(to_tuples(dated.read())) == [(MONDAY, 1), (TUESDAY, 3)]


def test_empty_df_overwrites_requested_partitions(spark, dated):
    dated.replace(create_df(spark, DATED_SCHEMA, []), [TUESDAY, parse_date("03-11")])
    assert to_tuples(dated.read()) == [(MONDAY, 1)]
    assert dated.days() == [MONDAY, TUESDAY, parse_date("03-11")]


def test_failed_writes_leave_partition_readable(spark, dated):
    failing_df = fail_on_read(dated.read(TUESDAY), "value")
    with pytest.raises(PySparkException):
        dated.replace(failing_df, [TUESDAY])
    with pytest.raises(PySparkException):
        dated.add_distinct(failing_df, TUESDAY)
    assert to_tuples(dated.read(TUESDAY)) == [(TUESDAY, 2)]


def test_uncommitted_partition_is_hidden_until_rewritten(spark, dated):
    dated.overwrite_partitions(create_df(spark, DATED_SCHEMA, [(TUESDAY, 7)]))
    assert dated.days() == [MONDAY]
    with pytest.raises(MissingInputError, match="2020-03-10"):
        dated.read(TUESDAY)
    dated.replace(create_df(spark, DATED_SCHEMA, [(TUESDAY, 8)]), [TUESDAY])
    assert to_tuples(dated.read(TUESDAY)) == [(TUESDAY, 8)]


def test_add_distinct_treats_nulls_as_equal(spark, dated):
    df = create_df(
        spark, DATED_SCHEMA, [(TUESDAY, 2), (TUESDAY, None), (TUESDAY, None)]
    )
    for _ in range(2):
        dated.add_distinct(df, TUESDAY)
    assert bag(dated.read(TUESDAY), "value") == {(2,): 1, (None,): 1}


def test_merge_applies_upserts_and_deletes(spark, keyed):
    expected = {1: 10, 2: 20}
    batches = [
        ({3: 30}, [1]),
        ({1: 11, 2: None}, [2, 9]),
        ({4: 40}, [3]),
        ({}, [4]),
        ({3: 31}, []),
    ]
    for upserts, deletes in batches:
        keyed.merge(
            create_df(spark, KEYED_SCHEMA, upserts.items()),
            create_df(spark, KEYED_SCHEMA, [(key, None) for key in deletes]),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert sorted(to_tuples(keyed.read())) == sorted(expected.items())


def test_merge_rewrites_only_affected_partition_as_plain_parquet(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path / "keyed"), KEYED_SCHEMA, ["key"], "key", 10_000
    )
    table.replace(spark.range(100_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    original_files = set(table.read().inputFiles())
    for value in range(4):
        table.merge(create_df(spark, KEYED_SCHEMA, [(7, value)]))

    matched_df = table.matching(
        create_df(spark, KEYED_SCHEMA, [(7, None)]).select("key")
    )
    assert to_tuples(matched_df) == [(7, 3)]
    assert set(table.read().inputFiles()) - original_files == set(
        matched_df.inputFiles()
    )
    assert len(list(Path(table.path).rglob("*.parquet"))) == len(original_files) == 10
    assert bag(pq.read_table(table.path), "key", "value") == bag(table.read())


def test_keep_greatest_retains_max_value_per_key(spark, keyed):
    keyed.keep_greatest(
        create_df(spark, KEYED_SCHEMA, [(1, 9), (2, 21), (8, 1), (8, 2)]), ["value"]
    )
    assert sorted(to_tuples(keyed.read())) == [(1, 10), (2, 21), (8, 2)]


def test_failed_overwrite_leaves_table_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path / "whole"))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            fail_on_read(spark.range(5).selectExpr("nullif(id, 0) AS id"), "id")
        )
    assert sorted(to_tuples(table.replace(table.read().filter("id > 0")))) == [
        (1,),
        (2,),
    ]


def test_table_overwrite_skips_checkpoint_and_survives_task_failure(spark, tmp_path):
    table = Table(spark, str(tmp_path / "whole"))
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    original_df = table.replace(spark.range(3))
    checkpoint_files = set(checkpoint_dir.rglob("*"))
    # With no shuffle, the last task fails partway through its file after other tasks have finished.
    failing_df = spark.range(90_000, numPartitions=9).selectExpr(
        "id", "IF(id = 89999, 1, NULL) AS x"
    )
    with pytest.raises(PySparkException):
        table.replace(fail_on_read(failing_df, "x"))
    assert bag(table.read()) == bag(original_df) == bag(spark.range(3))

    assert table.replace(spark.range(5)).count() == 5
    assert set(checkpoint_dir.rglob("*")) <= checkpoint_files


def test_empty_df_overwrites_table_with_its_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "whole"))
    table.replace(spark.range(3))
    table.replace(create_df(spark, KEYED_SCHEMA, []))
    assert table.read().schema == KEYED_SCHEMA
    assert table.read().isEmpty()


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, keyed):
    with pytest.raises(PySparkException):
        keyed.merge(fail_on_read(keyed.read(), "value"))
    assert sorted(to_tuples(keyed.read())) == [(1, 10), (2, 20)]
    keyed.merge(create_df(spark, KEYED_SCHEMA, [(2, 21)]))
    assert sorted(to_tuples(keyed.read())) == [(1, 10), (2, 21)]


def test_ledger_archive_reads_only_month_partitions_in_range(spark, messy_dir, store):
    inputs = Inputs(spark, messy_dir)
    for _ in range(2):
        store.ledger.store(inputs["account_log"])
    assert store.ledger.partitions()[-1] == "unknown"

    months_by_range = {
        (date(2019, 12, 15), parse_date("02-01")): {"201912", "202001"},
        (parse_date("02-01"), datetime(2020, 3, 1, 0, 0, 0, 1)): {"202002", "202003"},
        (parse_date("03-01"), None): {"202003"},
        (date(2021, 1, 1), date(2021, 2, 1)): set(),
    }
    for bounds, expected_months in months_by_range.items():
        result_df = store.ledger.between(*bounds)
        assert bag(result_df.drop("log_month")) == bag(inputs.ledger(*bounds))
        assert {
            Path(file).parent.name[-6:] for file in result_df.inputFiles()
        } == expected_months


@pytest.mark.parametrize("write", ["store", "add"])
def test_single_day_read_skips_most_rows_when_ledger_input_is_unsorted(
    spark, many_partitions, store, write
):
    """A third of the entries share one timestamp; the rest are in pseudorandom order."""
    minute_expr = "IF(id % 3 = 0, 0, pmod(xxhash64(id), 30 * 1440))"
    added_at_expr = (
        f"TIMESTAMP_NTZ '2020-03-01' + {minute_expr} * INTERVAL 1 MINUTE AS added_at"
    )
    ledger_df = (
        spark.range(60_000, numPartitions=8)
        .selectExpr("id AS entry_id", added_at_expr)
        .to(ACCOUNT_LOG)
    )
    getattr(store.ledger, write)(ledger_df)

    day_df = store.ledger.between(parse_date("03-12"), parse_date("03-13"))
    assert day_df.count() == ledger_df.filter("day(added_at) = 12").count()
    assert count_scanned_rows(day_df) < 60_000 / 3
    files = Path(store.ledger.path).rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 60_000 / 5


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "_hidden"])
def test_store_rejects_unsafe_table_names(store, name):
    with pytest.raises(ValueError, match="cannot name a table"):
        store.table(name)


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ReconciliationError, match="holds notes.txt"):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").exists()
