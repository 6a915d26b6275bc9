"""Test that the CLI dispatches each job with the correct arguments."""

import json
import uuid

import pytest
from pyarrow import feather

from tallyhouse import Inputs, Settings
from tallyhouse.cli import main
from tallyhouse.schemas import MEMBERS, WALLET_KEY_COLUMNS
from tests.support.example import ANN, BOB, CY, EXAMPLE_TABLES, SPORT
from tests.support.tables import (
    create_arrow_table,
    at,
    parse_date,
    to_tuples,
    write_tables,
)


@pytest.fixture
def run(example_dir, store):
    """Run a CLI command, on the example dataset by default, and assert its exit status."""

    def run_command(*args, data=example_dir, status=0):
        assert main(["--data", data, "--store", store.root, *map(str, args)]) == status

    return run_command


def test_runs_week_of_jobs_end_to_end(run, store, capsys):
    run("rebuild", "2020-03-07", status=1)
    run("extract")
    run("rebuild", "2020-03-07", "--count-once", "--carry-refunds")
    run("daily", "2020-03-08")
    run("catch-up", "2020-03-09")
    run("backfill", "2020-03-09", "2020-03-11")
    run("history")
    run("daily", "2020-03-12")
    run("history", "--merge", "2020-03-12")
    run("--show", 1, "report", "2020-03-07")
    run("central-openings", "2020-03-07", "2020-03-07")
    run("funds", "2020-03-07")

    assert (ANN, 450) in to_tuples(
        store.central_openings.read(), "member_id", "central_opening"
    )
    assert (parse_date("03-07"), CY, 0, 85, 80, 5, 0, 0) in to_tuples(
        store.statements.read()
    )
    assert "-500.0000" in capsys.readouterr().out
    assert len(store.snapshots.days()) == 6
    current_negative_df = store.balance_history.read().filter(
        "valid_to IS NULL AND closing < 0"
    )
    assert sorted(
        to_tuples(current_negative_df, "member_id", "valid_from", "closing")
    ) == [
        (ANN, parse_date("03-10"), -31),
        (BOB, parse_date("03-12"), -5),
    ]


def test_rebuild_applies_accepted_corrections(run, store, tmp_path):
    """Duplicating the losing bet makes ann's sports wallet rebuild to -20."""
    data_dir = write_tables(
        tmp_path / "data", EXAMPLE_TABLES | {"bets": EXAMPLE_TABLES["bets"][3:4] * 2}
    )
    run("extract", data=data_dir)
    run("audit-rebuild", "2020-03-07", data=data_dir)
    run(
        "rebuild",
        "2020-03-07",
        "--accept",
        "documented",
        "--count-once",
        data=data_dir,
        status=1,
    )
    run("rebuild", "2020-03-07", "--accept", "documented", data=data_dir)

    overdrafts_df = store.audit(parse_date("03-07")).table("first_overdrafts").read()
    assert to_tuples(overdrafts_df, *WALLET_KEY_COLUMNS, "shortfall") == [
        (ANN, SPORT, 20)
    ]
    assert (ANN, SPORT, 35) in to_tuples(
        store.snapshots.read(), *WALLET_KEY_COLUMNS, "closing"
    )


def test_audit_day_does_not_write_snapshot(run, store):
    run("backfill", "2020-03-10", "2020-03-11")
    run("audit-day", "2020-03-12")

    casebook_df = store.audit(parse_date("03-12")).table("casebook").read()
    assert to_tuples(casebook_df, "member_id", "summary_change", "bet_count") == [
        (BOB, -50, 0)
    ]
    watchlists_df = store.audit(parse_date("03-12")).table("watchlists").read()
    assert to_tuples(watchlists_df, "member_id", "worst_rank") == [(BOB, 1)] * 2
    assert store.snapshots.days() == [parse_date("03-10"), parse_date("03-11")]


def test_rebuild_from_sources_feeds_daily_replay_and_watchlists(
    run, example, store, tmp_path
):
    """The later commands run on a data directory with an empty ledger and sports feed."""
    readings_df = example["wallet_snapshot"].withColumnRenamed("balance", "Amount")
    readings_df.withColumn("Amount", readings_df.Amount.cast("string")).write.parquet(
        f"{tmp_path}/dump"
    )
    column_mapping_path = tmp_path / "names.json"
    watchlists_path = tmp_path / "lists.json"
    column_mapping_path.write_text('{"balance": "Amount"}')
    watchlists_path.write_text(
        '[{"name": "own", "reason": "newly", "excluded": [5], "limit": 1}]'
    )
    dump_paths = (tmp_path / "dump", example.path("products"))
    boundaries = ("2020-02-15", "2020-03-07")
    run(
        "rebuild-from-sources",
        "2020-03-07",
        *dump_paths,
        *boundaries,
        "--names",
        column_mapping_path,
    )

    data_dir = write_tables(
        tmp_path / "data", EXAMPLE_TABLES | {"account_log": [], "sport_feed": []}
    )
    stored_input_flags = "--monthly-ledger", "--fetched-void-bets"
    run(*stored_input_flags, "rebuild", "2020-03-07", "--carry-refunds", data=data_dir)
    run(*stored_input_flags, "daily", "2020-03-08", data=data_dir)
    run(
        *stored_input_flags,
        "replay-days",
        "2020-03-07",
        "2020-03-07",
        "--members",
        CY,
        data=data_dir,
    )
    run("watchlists", "--lists", watchlists_path, data=data_dir)

    closing_balances = to_tuples(
        store.snapshots.read(parse_date("03-08")), *WALLET_KEY_COLUMNS, "closing"
    )
    assert {(ANN, SPORT, 35), (CY, SPORT, 30)} <= set(closing_balances)
    assert to_tuples(store.replays.read(), "member_id", "effect", "day_difference") == [
        (CY, 30, 0)
    ]
    assert to_tuples(store.watchlists.read(), "list_name", "closing") == [("own", -30)]


def test_replays_single_member(run, store):
    run("replay", "2020-03-07", BOB)
    steps_df = store.table("replay").read()
    assert sorted(to_tuples(steps_df, "step_no", "implied_balance")) == [
        (1, 60),
        (2, 45),
    ]


def test_passes_settings_to_streaming_job(run, tmp_path, capsys):
    (tmp_path / "settings.json").write_text('{"report_size": 1}')
    run("--settings", tmp_path / "settings.json", "--show", 99, "stream", "gap_leaders")
    assert capsys.readouterr().out.count("2020-03-07") == 1


def test_ingested_tables_are_valid_inputs(run, spark, example, store, tmp_path):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    example["sport_feed"].write.jdbc(f"{url};create=true", "feed")
    db_config_path = tmp_path / "database.json"
    db_config_path.write_text(json.dumps({"url": url}))
    feather.write_feather(
        create_arrow_table(MEMBERS, EXAMPLE_TABLES["members"]), tmp_path / "members.ft"
    )

    run("ingest-feather", tmp_path, "members")
    split_args = "--split-on", '"bet_id"'
    run(
        "dump-table",
        db_config_path,
        "feed",
        "--prefix",
        "sport_",
        "--where",
        "is_settled",
        *split_args,
    )
    run("dump-query", db_config_path, "SELECT * FROM feed", "copy", *split_args)
    boundaries = "2020-02-15", "2020-02-22", "2020-03-07"
    run(
        "fetch-void-bets",
        db_config_path,
        "feed",
        *boundaries,
        "--time-column",
        '"bet_time"',
    )

    Inputs(spark, store.root).check("members", "sport_feed")
    assert to_tuples(store.input_table("copy").read()) == EXAMPLE_TABLES["sport_feed"]
    assert to_tuples(store.input_table("void_bets").read(), "slice_no", "bet_id") == [
        (2, 7)
    ]


def test_writes_named_query_result(run, store):
    run("query", "ledger_gaps")
    assert to_tuples(store.table("query_ledger_gaps").read(), "entry_id") == [(6,)]


def test_settings_parse_typed_values_and_reject_unknown_keys():
    settings_json = '{"captured_to": "2020-03-01 12:00", "carried_date": "2020-04-01"}'
    expected = Settings(captured_to=at("03-01 12:00"), carried_date=parse_date("04-01"))
    assert Settings.from_json(settings_json) == expected
    with pytest.raises(ValueError, match="unknown settings: report_length"):
        Settings.from_json('{"report_length": 5}')
