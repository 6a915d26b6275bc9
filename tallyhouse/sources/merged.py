"""Partitioned Parquet tables that support upserts by rewriting the affected partitions."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, lit, pmod, to_date
from pyspark.sql.types import StructField, StructType

from tallyhouse.operators.grouping import last_per_key, union_by_name
from tallyhouse.operators.joins import semi_join_filter
from tallyhouse.operators.sizing import tasks_for
from tallyhouse.schemas import DATE, TEXT, TIME, extended
from tallyhouse.session import collect_to_local_df
from tallyhouse.sources.parquet import PartitionedTable

PARTITION_COLUMN = "filed_under"
NULL_DATE_PARTITION = "none"
ROW_COUNT_COLUMN = "row_count"
TASK_COLUMN = "task"
IDS_PER_PARTITION = 1 << 16
# ID ranges map to partitions round-robin, so sparse IDs cannot create one partition each.
MAX_ID_PARTITIONS = 1 << 14
# Consecutive IDs are assigned to tasks in blocks of this size, as similar rows compress better.
IDS_PER_BLOCK = 1 << 8


class MergedTable:
    """A table with one row per non-null key, partitioned by the date or ID range of ``filed_by``.

    Late rows belong to recent dates and IDs increase over time, so an upsert touches few
    partitions. Any Parquet reader can read the table, but must retry if a partition is overwritten
    during the read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        filed_by: str,
        ids_per_folder: int = IDS_PER_PARTITION,
    ):
        self.path = path
        self.schema = schema.toNullable()
        self.keys = list(keys)
        self._filed_by = filed_by
        self._ids_per_folder = ids_per_folder
        self._partition = _get_partition_value(schema[filed_by], ids_per_folder).alias(
            PARTITION_COLUMN
        )
        storage_schema = extended(self.schema, **{PARTITION_COLUMN: TEXT})
        self._files = PartitionedTable(spark, path, storage_schema, PARTITION_COLUMN)

    def partitions(self) -> set[str]:
        """Return the existing partition values. Dates are in ISO format."""
        return set(self._files.partitions())

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions of ``rows``: at most one per date, or ``MAX_ID_PARTITIONS``."""
        return {
            partition
            for (partition,) in rows.select(self._partition).distinct().collect()
        }

    def filed_in(self, rows: DataFrame, partitions: Iterable[str]) -> DataFrame:
        """Filter ``rows`` to the given partitions."""
        return rows.filter(self._partition.isin(sorted(partitions)))

    def outline(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Compute per-partition statistics: the row count and the maximum of each of ``columns``.

        Each result row maps to the partition it describes, so the result can be passed to
        ``partitions_of`` and ``filed_in`` instead of ``rows`` to avoid another scan.
        """
        max_exprs = (
            F.max(name).alias(name)
            for name in dict.fromkeys([self._filed_by, *columns])
        )
        return collect_to_local_df(
            rows.groupBy(self._partition).agg(
                F.count("*").alias(ROW_COUNT_COLUMN), *max_exprs
            )
        )

    def topped_by(
        self, new_stats: DataFrame, stored_stats: DataFrame, columns: Sequence[str]
    ) -> set[str]:
        """Return the partitions in ``new_stats`` that are new or exceed any stored maximum."""
        joined_df = new_stats.alias("given").join(
            stored_stats.alias("held"), PARTITION_COLUMN, "left"
        )
        conditions = (f"given.{name} > held.{name}" for name in columns)
        changed_df = joined_df.filter(
            " OR ".join([f"held.{ROW_COUNT_COLUMN} IS NULL", *conditions])
        )
        return {
            partition for (partition,) in changed_df.select(PARTITION_COLUMN).collect()
        }

    def rows_in(self, partitions: set[str], *stats_dfs: DataFrame) -> dict[str, int]:
        """Sum the row counts in ``stats_dfs`` for each of the given partitions."""
        row_counts = Counter()
        for partition, count in (
            union_by_name(*stats_dfs)
            .select(PARTITION_COLUMN, ROW_COUNT_COLUMN)
            .collect()
        ):
            if partition in partitions:
                row_counts[partition] += count
        return row_counts

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self._files.read_partitions(self._stored(partitions)).drop(
            PARTITION_COLUMN
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table to ``keys_df`` on all columns of ``keys_df``.

        Partitions are pruned if ``filed_by`` is one of those columns.
        """
        if not self.partitions():
            return self.read()
        partitions = (
            self.partitions_of(keys_df) if self._filed_by in keys_df.columns else None
        )
        return self.read(partitions).transform(semi_join_filter(keys_df))

    def merge(self, rows: DataFrame, removals: DataFrame | None = None) -> None:
        """Delete the keys in ``removals`` and upsert ``rows``.

        Both DataFrames are evaluated more than once, so they should be materialized or cheap to
        compute. The merge is idempotent, and a failure leaves the table unchanged.
        """
        changes_df = rows if removals is None else union_by_name(rows, removals)
        if affected_partitions := self.partitions_of(changes_df):
            unchanged_df = self.read(affected_partitions).join(
                changes_df, self.keys, "left_anti"
            )
            self.replace(
                unchanged_df.unionByName(rows.to(self.schema)), affected_partitions
            )

    def keep_greatest(self, rows: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert ``rows``, keeping the greatest existing or new row per key by ``order_by``."""
        if affected_partitions := self.partitions_of(rows):
            combined_df = self.read(affected_partitions).unionByName(
                rows.to(self.schema)
            )
            self.replace(
                last_per_key(combined_df, self.keys, order_by), affected_partitions
            )

    def merge_versions(
        self, rows: DataFrame, order_by: Sequence[str], row_counts: Mapping[str, int]
    ) -> None:
        """Like ``keep_greatest``, for ID-partitioned tables and large inputs with few duplicates.

        Map-side aggregation does not help with such inputs. A single shuffle both colocates the
        versions of each key and sets the file layout. ``row_counts`` maps each partition to merge
        to its count of existing plus new rows, so tasks can be balanced without sampling.
        """
        if not row_counts:
            return
        combined_df = self.read(row_counts).unionByName(
            self.filed_in(rows.to(self.schema), row_counts)
        )
        num_tasks = tasks_for(rows.sparkSession, sum(row_counts.values()))
        partition = _get_id_partition(self._filed_by, self._ids_per_folder)
        task_id = _assign_task(self._filed_by, partition, row_counts, num_tasks)
        shuffled_df = combined_df.withColumns(
            {PARTITION_COLUMN: partition, TASK_COLUMN: task_id}
        ).repartitionById(num_tasks, TASK_COLUMN)
        latest_df = last_per_key(
            shuffled_df, [PARTITION_COLUMN, *self.keys, TASK_COLUMN], order_by
        )
        self._files.replace_partitions(latest_df, self._stored(row_counts))

    def replace(self, rows: DataFrame, partitions: Iterable[str] | None = None) -> None:
        """Overwrite the partitions in ``rows`` and clear the other ``partitions`` (default all)."""
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced_df = (
            rows.to(self.schema)
            .select("*", self._partition)
            .hint("rebalance", PARTITION_COLUMN)
        )
        sorted_df = rebalanced_df.sortWithinPartitions(PARTITION_COLUMN, *self.keys)
        self._files.replace_partitions(sorted_df, self._stored(partitions))

    def _stored(self, partitions: Iterable[str] | None) -> list[str]:
        existing = self.partitions()
        return sorted(
            existing if partitions is None else existing.intersection(partitions)
        )


def _get_partition_value(field: StructField, ids_per_folder: int) -> Column:
    if field.dataType in (DATE, TIME):
        return coalesce(to_date(field.name).cast(TEXT), lit(NULL_DATE_PARTITION))
    return _get_id_partition(field.name, ids_per_folder).cast(TEXT)


def _get_id_partition(id_column: str, ids_per_folder: int) -> Column:
    return expr(f"int(pmod({id_column} DIV {ids_per_folder}, {MAX_ID_PARTITIONS}))")


def _assign_task(
    id_column: str, partition: Column, row_counts: Mapping[str, int], num_tasks: int
) -> Column:
    """Assign task IDs by splitting the cumulative row counts into ``num_tasks`` equal ranges.

    A row's offset within its partition is a hash of its ID block, so tasks stay balanced for any ID
    distribution. Each task writes only adjacent partitions, which keeps the file count low.
    """
    max_partition = max(
        (int(name) for name in row_counts if name is not None), default=0
    )
    counts = [row_counts.get(str(index), 0) for index in range(max_partition + 1)]
    offsets = expr(f"array({', '.join(map(str, accumulate(counts, initial=0)))})")
    start = offsets[partition]
    end = offsets[partition + 1]
    position = start + pmod(
        expr(f"xxhash64({id_column} DIV {IDS_PER_BLOCK})"), end - start
    )
    return floor(position * (num_tasks / sum(row_counts.values()))).cast("int")
