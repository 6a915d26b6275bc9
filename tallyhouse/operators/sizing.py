"""Size shuffles so that per-task sort memory stays bounded as a table grows.

The session's shuffle partition count is fixed. Adaptive query execution (AQE) only ever lowers it,
based on compressed shuffle sizes measured before any row fan-out.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_CONF = "spark.tallyhouse.rowsPerTask"
# Sorting this many rows of keys, timestamps and amounts takes 100 to 200 MB.
DEFAULT_ROWS_PER_TASK = 1_000_000
# Approximate minimum size of such a row in a compressed shuffle.
SHUFFLED_ROW_BYTES = 8
# The second setting, if set, overrides the first.
PARTITION_COUNT_CONFS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

_CONF_LOCK = RLock()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Return the task count for ``rows`` rows, rounded up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(ceil(rows / (num_cores * get_rows_per_task(spark))), 1)


def repartition_if_large(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` for a window or join on ``keys``, unless they fit in one task.

    This triggers a count, so the input should be materialized or cheap to compute.
    """
    spark, row_count = rows.sparkSession, rows.count()
    if row_count <= get_rows_per_task(spark):
        return rows
    return rows.repartition(tasks_for(spark, row_count), *keys)


@contextmanager
def sized_shuffles(spark: SparkSession, rows: int) -> Iterator[bool]:
    """Temporarily configure shuffles with enough partitions for ``rows`` rows.

    Use this for data with hot keys, where ``repartition_if_large`` would prevent both map-side
    aggregation and skew join splitting. Yields whether the row count exceeds the per-task target.
    If so, the result must be computed inside the ``with`` block; otherwise no settings are changed.
    """
    rows_per_task = get_rows_per_task(spark)
    if rows <= rows_per_task:
        yield False
        return
    # Settings are session-wide, so lock to prevent one thread from restoring another's values.
    with _CONF_LOCK:
        configured_counts = (
            int(spark.conf.get(name) or 0) for name in PARTITION_COUNT_CONFS
        )
        bytes_per_task = rows_per_task * SHUFFLED_ROW_BYTES
        settings = {
            **dict.fromkeys(
                PARTITION_COUNT_CONFS, max(tasks_for(spark, rows), *configured_counts)
            ),
            # By default, AQE coalesces the partitions again and only splits skewed ones over 256 MB.
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_task,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": bytes_per_task,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
        with _override_conf(spark, settings):
            yield True


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
