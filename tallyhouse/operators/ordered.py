"""Running sums and lookbacks over ordered sequences that may be too large for one task.

A regular window sends all rows for a key to one task, and a single automated player can account
for a large share of the table. Skewed rows are range-partitioned by key and sort order into
*blocks* of similar size, so a long sequence spans many blocks. Window functions run within each
block, and the small amount of state that crosses a boundary (the *carry*) is computed from
per-block aggregates and passed to the next block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.sizing import get_rows_per_task, tasks_for
from tallyhouse.session import materialize

BLOCK_COLUMN = "_block"
# Number of key hash buckets used for row counts; each task reports at most about 100 KB.
NUM_HASH_BUCKETS = 4096
# A bucket is skewed if its row count exceeds this multiple of the mean rows per task.
SKEW_FACTOR = 2


@dataclass(frozen=True)
class Accumulator:
    """A cumulative calculation, defined in three steps so it can be evaluated block by block.

    Attributes:
        of_block: Aggregates one key's rows within a block, given their sort key as a struct.
        across_blocks: Combines the per-block aggregates, in block order, into a carry.
        at_row: Computes a row's result from its block's ordered window and the carry.
    """

    of_block: Callable[[Column], Column]
    across_blocks: Callable[[Column], Column]
    at_row: Callable[[WindowSpec, Column], Column]


def running_sum(value: Column) -> Accumulator:
    """Sum a non-null ``value`` from the key's first row through the current row."""
    return Accumulator(
        of_block=lambda sort_key: F.sum(value),
        across_blocks=F.sum,
        at_row=lambda window, carry: F.sum(value).over(_cumulative_window(window, 0))
        + coalesce_zero(carry),
    )


def running_row_number() -> Accumulator:
    """Number the rows within each key, starting at 1."""
    return running_sum(lit(1))


def previous_non_null(value: Column) -> Accumulator:
    """Look up the last non-null ``value`` among the key's preceding rows.

    A struct is never null, so passing one yields the fields of the previous row.
    """
    return Accumulator(
        of_block=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across_blocks=_last_non_null,
        at_row=lambda window, carry: coalesce(
            _last_non_null(value).over(_cumulative_window(window, -1)), carry
        ),
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned into ordered blocks. Create with ``split`` and finish with ``to_frame``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    tasks: int | None = None

    @classmethod
    def split(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        cut_on: Sequence[str] | None = None,
        tasks: int | None = None,
    ) -> "Sequences":
        """Range-partition ``rows`` into blocks, ascending by ``keys`` and then ``order``.

        By default a boundary may fall anywhere, even between duplicate rows, which are
        distinguished by their source partition. ``cut_on``, a prefix of ``order``, keeps rows with
        equal values for those columns in the same block. Boundaries are sampled, so the blocks are
        materialized to keep them stable. If ``tasks`` is set, each task gets one block; otherwise
        Spark chooses the number of blocks.
        """
        range_columns = (
            [*keys, *order, BLOCK_COLUMN] if cut_on is None else [*keys, *cut_on]
        )
        repartition_args = [tasks, *range_columns] if tasks else range_columns
        partitioned = rows.withColumn(
            BLOCK_COLUMN, spark_partition_id()
        ).repartitionByRange(*repartition_args)
        blocks = materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))
        return cls(blocks, keys, order, tasks)

    @property
    def within_block(self) -> WindowSpec:
        """The ordered window partitioned by key and block."""
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    def accumulate(self, **columns: Accumulator) -> "Sequences":
        """Add one column per accumulator. Subsequent calls can reference these columns."""
        # Each boundary splits at most one key, so there are fewer carries than partitions.
        return self._continued(columns, broadcast(self._carries(columns)))

    def to_frame(self) -> DataFrame:
        """Return the rows with all accumulated columns, dropping the block column."""
        return self.rows.drop(BLOCK_COLUMN)

    def _continued(
        self, columns: Mapping[str, Accumulator], carries: DataFrame
    ) -> "Sequences":
        window = self.within_block
        result_columns = {
            name: accumulator.at_row(window, col(f"_carry.{name}"))
            for name, accumulator in columns.items()
        }
        rows = self._dealt() if self.tasks else self.rows
        rows = rows.join(carries, self._part() == col("_part"), "left")
        return replace(
            self, rows=rows.withColumns(result_columns).drop("_part", "_carry")
        )

    def _dealt(self) -> DataFrame:
        """Repartition the rows into ``tasks`` partitions so the windows need no further shuffle."""
        return self.rows.repartitionById(self.tasks, BLOCK_COLUMN)

    def _part(self) -> Column:
        """Return the join key for one key's rows in one block. A struct makes it null-safe."""
        return struct(BLOCK_COLUMN, *self.keys)

    def _carries(self, columns: Mapping[str, Accumulator]) -> DataFrame:
        """Compute each key's carry from preceding blocks, for every block after its first."""
        sort_key = struct(*self.order)
        block_aggregates = self.rows.groupBy(*self.keys, BLOCK_COLUMN).agg(
            *(
                accumulator.of_block(sort_key).alias(name)
                for name, accumulator in columns.items()
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        carry_columns = [
            accumulator.across_blocks(col(name))
            .over(_cumulative_window(key_window, -1))
            .alias(name)
            for name, accumulator in columns.items()
        ]
        carries = block_aggregates.select(
            self._part().alias("_part"),
            struct(*carry_columns).alias("_carry"),
            row_number().over(key_window).alias("_part_no"),
        )
        return carries.filter("_part_no > 1").drop("_part_no")


class _SingleBlockSequences(Sequences):
    """Sequences in which each key's rows fit in a single block."""

    def accumulate(self, **columns: Accumulator) -> Sequences:
        # Spark optimizes away the empty join. It only aligns result types with the multi-block case.
        return self._continued(columns, self._carries(columns).limit(0))

    def _dealt(self) -> DataFrame:
        return self.rows.repartition(self.tasks, *self.keys)


def accumulate(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **columns: Accumulator
) -> DataFrame:
    """Add one column per accumulator, computed over each key's rows in ascending ``order``.

    Rows are first counted by key hash, and only skewed keys are split into blocks. All other rows
    are shuffled once and never materialized. ``rows`` is read several times, so it should be a scan
    or already materialized; otherwise use ``store_and_accumulate``. The count also determines the
    number of tasks, so the rows per task stay bounded as the table grows.
    """
    bucket_counts = dict(rows.groupBy(_hash_bucket(keys)).count().collect())
    return _accumulate_with_sizes(
        rows, bucket_counts, sum(bucket_counts.values()), keys, order, columns
    )


def store_and_accumulate(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **columns: Accumulator
) -> DataFrame:
    """Like ``accumulate``, but materialize expensive ``rows`` and count them in the same pass."""
    top_buckets = call_function(
        "approx_top_k", _hash_bucket(keys), lit(NUM_HASH_BUCKETS), lit(NUM_HASH_BUCKETS)
    )
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, top_buckets.alias("sizes"), F.count("*").alias("total")
        )
    )
    metrics = observation.get
    return _accumulate_with_sizes(
        materialized, dict(metrics["sizes"]), metrics["total"], keys, order, columns
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(F.hash(*keys), lit(NUM_HASH_BUCKETS))


def _accumulate_with_sizes(
    rows: DataFrame,
    bucket_counts: Mapping[int, int],
    total_rows: int,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, Accumulator],
) -> DataFrame:
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        tasks_for(spark, total_rows),
    )
    skewed_buckets = sorted(
        bucket
        for bucket, count in bucket_counts.items()
        if count > SKEW_FACTOR * total_rows / num_partitions
    )
    is_skewed = _hash_bucket(keys).isin(skewed_buckets)
    # If the rows fit in one task, leave partitioning to Spark, which coalesces small partitions.
    tasks = num_partitions if total_rows > get_rows_per_task(spark) else None
    unskewed_rows = rows.filter(~is_skewed).withColumn(BLOCK_COLUMN, lit(0))
    result = (
        _SingleBlockSequences(unskewed_rows, keys, order, tasks)
        .accumulate(**columns)
        .to_frame()
    )
    if not skewed_buckets:
        return result
    tasks = tasks and tasks_for(
        spark, sum(bucket_counts[bucket] for bucket in skewed_buckets)
    )
    blocks = Sequences.split(rows.filter(is_skewed), keys, order, tasks=tasks)
    return result.unionByName(blocks.accumulate(**columns).to_frame())


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)
