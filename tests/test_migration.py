"""Tests for migrating legacy schemas: every source converts losslessly, or nothing is written."""

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import feather
from pyspark.errors import PySparkException

from tallyhouse import Inputs
from tallyhouse.audits.ledger import ledger_gaps
from tallyhouse.cli import main
from tallyhouse.jobs.delivery import rebuild_from_sources
from tallyhouse.jobs.migration import run_migration
from tallyhouse.queries.statements import build_sql_statement
from tallyhouse.schemas import INPUT_SCHEMAS, SPORT_FEED
from tallyhouse.sources.conversion import TableDump
from tallyhouse.sources.feather import FeatherShards
from tests.support.example import ANN, EXAMPLE_TABLES, SPORT
from tests.support.tables import (
    create_arrow_table,
    assert_df_equal,
    at,
    bag,
    create_df,
    parse_date,
    run_duckdb_sql,
    to_tuples,
    write_tables,
)

LEGACY_TABLES = ["members", "account_log", "bets", "daily_summary", "carried_balances"]
CUTOFF = parse_date("03-07")
CARRIED = parse_date("03-09")


def write_legacy_table(directory, name, transform=lambda table: table):
    """Write a pandas-style Feather table and return its source config.

    Column names are upper case, numbers are floats, and row IDs and load times are omitted.
    """
    table = create_arrow_table(INPUT_SCHEMAS[name], EXAMPLE_TABLES[name])
    column_names = [
        column
        for column in table.column_names
        if column not in ("entry_id", "bet_id", "loaded_at")
    ]
    legacy_columns = {"Remark": ["ignored"] * len(table)}
    for column in column_names:
        dtype = (
            pa.timestamp("ns")
            if pa.types.is_temporal(table[column].type)
            else pa.float64()
        )
        legacy_columns[column.upper()] = table[column].cast(
            pa.string() if table[column].type == "string" else dtype
        )
    feather.write_feather(transform(pa.table(legacy_columns)), directory / f"{name}.ft")
    return {
        "path": str(directory),
        "shards": name,
        "names": {column: column.upper() for column in column_names},
    }


def test_migration_is_idempotent_and_matches_reference_results(
    spark, example_dir, store, tmp_path
):
    config_path = tmp_path / "sources.json"
    config_path.write_text(
        json.dumps({name: write_legacy_table(tmp_path, name) for name in LEGACY_TABLES})
    )
    data_dir = write_tables(
        tmp_path / "rest", EXAMPLE_TABLES | dict.fromkeys(LEGACY_TABLES, [])
    )
    for _ in range(2):
        cli_args = (
            "--data",
            data_dir,
            "--store",
            store.root,
            "take-over",
            config_path,
            CUTOFF,
            CARRIED,
        )
        assert main(list(map(str, cli_args))) == 0

    for name, actual_df in {
        "rebuild_balances": store.snapshots.read(CUTOFF),
        "roll_forward_day": store.snapshots.read(parse_date("03-10")),
        "revenue_gap_report": store.report_history.read(),
    }.items():
        assert_df_equal(
            actual_df, run_duckdb_sql(example_dir, build_sql_statement(name))
        )
    carried_rows = bag(
        store.snapshots.read(CARRIED), *INPUT_SCHEMAS["carried_balances"].names
    )
    assert carried_rows == Counter(EXAMPLE_TABLES["carried_balances"])
    bets_df = Inputs(spark, store.root).as_known_at(parse_date("01-01"))["bets"]
    assert bag(bets_df.drop("bet_id", "loaded_at")) == Counter(
        row[1:-1] for row in EXAMPLE_TABLES["bets"]
    )
    assert to_tuples(
        ledger_gaps(store.ledger.read()), "member_id", "missing_amount"
    ) == [(ANN, -20)]


@pytest.mark.parametrize(
    "change",
    [
        lambda table: table.drop("AS_OF"),
        lambda table: table.drop("CLOSING").append_column("CLOSING", [[1, 2, 0.00001]]),
    ],
    ids=["missing column", "inexact value"],
)
def test_invalid_last_source_leaves_store_empty(example, store, tmp_path, change):
    configs = [
        write_legacy_table(tmp_path, "bets"),
        write_legacy_table(tmp_path, "carried_balances", change),
    ]
    sources = {
        config["shards"]: FeatherShards(example.spark, *config.values())
        for config in configs
    }
    with pytest.raises(PySparkException, match="carried_balances.ft does not fit"):
        run_migration(example, store, sources, CUTOFF, CARRIED)
    assert not Path(store.root).exists()


def test_invalid_value_fails_rebuild_even_in_filtered_out_row(example, store):
    readings_df = example["wallet_snapshot"].selectExpr(
        "*", "decimal(member_id) AS Member"
    )
    overflow_df = readings_df.selectExpr(
        "* EXCEPT (captured_at, Member)", f"{'9' * 20} AS Member"
    )
    dump = TableDump(
        readings_df.unionByName(overflow_df, allowMissingColumns=True),
        {"member_id": "Member"},
    )
    with pytest.raises(PySparkException, match="Member has a value"):
        rebuild_from_sources(
            example,
            store,
            dump,
            TableDump(example["products"]),
            [parse_date("02-15"), CUTOFF],
            CUTOFF,
        )
    assert not Path(store.root).exists()


def test_void_bet_from_early_slice_is_refunded(spark, example, store):
    early_void_bet = (8, "ann", at("01-20"), at("02-25"), 100, 0, True)
    inputs = example.replacing(
        sport_feed=create_df(
            spark, SPORT_FEED, [*EXAMPLE_TABLES["sport_feed"], early_void_bet]
        )
    )
    dumps = TableDump(example["wallet_snapshot"]), TableDump(example["products"])
    snapshot_df = rebuild_from_sources(
        inputs, store, *dumps, [parse_date("01-01"), CUTOFF], CUTOFF
    )
    refunded_df = snapshot_df.where("refund > 0")
    assert to_tuples(refunded_df, "product_id", "opening", "refund") == [
        (SPORT, 175, 125)
    ]
