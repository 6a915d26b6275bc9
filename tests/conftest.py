"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallyhouse import Inputs, Store
from tallyhouse.session import build_session
from tests.support.example import EXAMPLE_TABLES
from tests.support.messy import generate_messy_tables
from tests.support.spark import MANY_PARTITIONS, configured
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_home = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={derby_home}",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # DST starts here on 2020-03-08, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Keep small test data spread across all partitions to simulate a large dataset."""
    with configured(spark, MANY_PARTITIONS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample dataset of about 500 members."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy():
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy):
    return write_tables(tmp_path_factory.mktemp("messy"), messy)


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), EXAMPLE_TABLES)


@pytest.fixture
def example(spark, example_dir):
    return Inputs(spark, example_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
