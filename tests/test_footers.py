"""Test that each input file's schema is validated exactly once, on any filesystem."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import Inputs
from tallyhouse.errors import SchemaMismatchError
from tallyhouse.jobs.upkeep import archive_ledger
from tallyhouse.schemas import ACCOUNT_LOG
from tallyhouse.sources import footers
from tallyhouse.streaming import CentralBalances
from tests.support.example import EXAMPLE_TABLES
from tests.support.spark import make_hadoop_only_uri
from tests.support.tables import create_arrow_table

ACCOUNT_LOG_TABLE = create_arrow_table(ACCOUNT_LOG, EXAMPLE_TABLES["account_log"])


@pytest.fixture
def ledger(tmp_path):
    """Return a ledger directory containing twenty valid Parquet files."""
    ledger_dir = tmp_path / "data" / "account_log.parquet"
    ledger_dir.mkdir(parents=True)
    for index in range(20):
        pq.write_table(ACCOUNT_LOG_TABLE, ledger_dir / f"old {index:02}")
    return ledger_dir


@pytest.fixture
def read_by_spark(monkeypatch):
    """Record the names of the files whose schema Spark reads, at one Spark job per file."""
    file_names = []
    require_schema = footers.require_schema

    def require_schema_spy(path, *schemas):
        file_names.append(Path(path).name)
        require_schema(path, *schemas)

    monkeypatch.setattr(footers, "require_schema", require_schema_spy)
    return file_names


@pytest.mark.parametrize(
    "run", [archive_ledger, lambda *args: CentralBalances(*args).catch_up()]
)
def test_incremental_run_validates_only_new_files(
    spark, ledger, store, read_by_spark, run
):
    run(Inputs(spark, ledger.parent), store)
    assert read_by_spark == ["old%2000"]
    pq.write_table(ACCOUNT_LOG_TABLE, ledger / "new")
    run(Inputs(spark, ledger.parent), store)
    assert read_by_spark == ["old%2000", "new"]


@pytest.mark.parametrize("unchanged", ["size", "time"])
def test_revalidates_overwritten_file_until_it_passes(spark, ledger, store, unchanged):
    inputs = Inputs(spark, ledger.parent)
    path = ledger / "old 07"
    inputs.check("account_log", record=store.checked)
    original_stat = path.stat()
    if unchanged == "size":
        pq.write_table(ACCOUNT_LOG_TABLE.rename_columns({"amount": "amoumt"}), path)
        assert path.stat().st_size == original_stat.st_size
    else:
        pq.write_table(ACCOUNT_LOG_TABLE.drop("amount"), path)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    for _ in range(2):
        with pytest.raises(SchemaMismatchError, match="old%2007: amount"):
            inputs.check("account_log", record=store.checked)


def test_executors_group_hadoop_only_files_by_schema(spark, ledger, read_by_spark):
    inputs = Inputs(spark, make_hadoop_only_uri(spark, ledger.parent))
    inputs.check("account_log")
    assert read_by_spark == ["old%2000"]
    pq.write_table(ACCOUNT_LOG_TABLE.drop("amount"), ledger / "wrong")
    with pytest.raises(SchemaMismatchError, match="wrong: amount"):
        inputs.check("account_log")
