"""Tests that intermediate results use the shared checkpoint directory and survive executor loss."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallyhouse.errors import ReconciliationError
from tallyhouse.session import materialize, new_scratch_path, get_checkpoint_dir
from tests.support.tables import bag


def session(master, checkpoint_dir=None):
    """A stand-in session; its cluster and folder are made up for the test."""
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path.startswith("hdfs:///shared/tallyhouse-")
    assert first_path != second_path
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(get_checkpoint_dir(session("local[2]"))).parent == tmp_path
    with pytest.raises(ReconciliationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session("yarn"))


def test_materialized_df_is_unchanged_after_shuffle_output_loss(spark):
    # The UUIDs are nondeterministic, so any recomputation would change the values.
    df = spark.range(50).selectExpr("reflect('java.util.UUID', 'randomUUID') AS drawn")
    materialized_df = materialize(df.repartition(3))
    expected = bag(materialized_df)

    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert bag(materialized_df) == expected
    assert list(Path(urlparse(sc.getCheckpointDir()).path).glob("rdd-*/part-*"))
