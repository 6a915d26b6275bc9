"""Test helpers for Spark session configuration, query plan inspection and fault injection."""

import io
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

from pyspark.sql.functions import assert_true, isnull, udf

from tallyhouse.operators.sizing import ROWS_PER_TASK_CONF

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def configured(spark, settings):
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_rows_per_task(spark, rows_per_task):
    """Temporarily set the target rows per task so that small datasets behave like large ones."""
    min_size_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    return configured(
        spark,
        {**NO_AUTO_BROADCAST, **min_size_conf, ROWS_PER_TASK_CONF: str(rows_per_task)},
    )


def get_physical_plan(df, mode="simple"):
    """Return the physical plan as text (the final AQE plan if ``df`` was already collected)."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().split("== Initial Plan ==")[0]


def fail_on_read(df, column):
    """Wrap ``df`` so that any job fails when it reads a row with a non-null ``column``."""
    return df.filter(
        assert_true(isnull(column), "failure made up for the test").isNull()
    )


def with_read_counter(df):
    """Return an instrumented ``df`` and an accumulator of the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    return df.filter(udf(count_row, "boolean").asNondeterministic()()), rows_read


def run_checks_concurrently(request, check):
    """Run ``check(name)`` concurrently for all selected tests that use the requesting fixture.

    Jobs on small datasets leave most cores idle when run sequentially. Returns futures keyed by
    ``name`` so that each test can report its own result.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def count_scanned_rows(df):
    """Execute a scan-and-filter query and return the output row count of its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def make_hadoop_only_uri(spark, directory):
    """Return a URI for a local directory that only the session's Hadoop config can resolve."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, Path(directory).as_uri())
    return f"viewfs://{mount_table}/data"


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
