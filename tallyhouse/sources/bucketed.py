"""A date-partitioned table with Spark bucketing, so joins on the bucket key avoid a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Location
from tallyhouse.sources.parquet import DatePartitionedTable

BUCKET_COUNT_MARKER = "_BUCKETS"


class BucketedTable(DatePartitionedTable):
    """Hash-buckets each date partition by ``key``, or writes unbucketed if ``buckets`` is ``None``.

    Each partition records its own bucket count, so the count can be changed at any time. The files
    remain plain Parquet. Spark only supports bucketing through its catalog, so a directory is
    registered as an external table just long enough to set up a read or write. No persistent
    metastore is required.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        buckets: int | None,
    ):
        super().__init__(spark, path, schema, schema.names[0])
        self.key = key
        self.buckets = buckets

    def buckets_of(self, day: date) -> int | None:
        """Return the bucket count of the ``day`` partition, or ``None`` if none is recorded."""
        marker = self._note(day)
        return int(marker.read_text()) if marker.exists() else None

    def read(self, *days: date) -> DataFrame:
        """Read the given date partitions. Bucketing is preserved only for a single date."""
        buckets = self.buckets_of(*days) if len(days) == 1 and self.has(*days) else None
        if buckets is None:
            return super().read(*days)
        data_schema = StructType(
            [field for field in self.schema if field.name != self.column]
        )
        with self._registered(self.folder(*days), data_schema, buckets) as table_name:
            # Re-alias the columns to drop the table qualifier, which hides bucketing from a union.
            df = self.spark.table(table_name).toDF(*data_schema.names)
        return df.withColumn(self.column, lit(*days)).select(*self.schema.names)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df``, with no shuffle if it already matches the buckets."""
        if self.buckets is None:
            super().overwrite_partitions(df)
            return
        partition_clause = f"PARTITIONED BY ({self.column})"
        with self._registered(
            self.path, self.schema, self.buckets, partition_clause
        ) as table_name:
            bucketed_df = df.repartition(self.buckets, self.key)
            bucketed_df.select(*self.spark.table(table_name).columns).write.insertInto(
                table_name, overwrite=True
            )

    def finish(self, day: date, has_rows: bool) -> None:
        if self.buckets and has_rows:
            self._note(day).write_text(str(self.buckets))
        super().finish(day, has_rows)

    def _note(self, day: date) -> Location:
        return Location(self.spark, f"{self.folder(day)}/{BUCKET_COUNT_MARKER}")

    @contextmanager
    def _registered(
        self,
        directory: str,
        schema: StructType,
        buckets: int,
        partition_clause: str = "",
    ) -> Iterator[str]:
        """Yield the name of a temporary external table. Dropping it does not delete its files."""
        table_name = f"tallyhouse_{uuid.uuid4().hex}"
        location = (
            Location(self.spark, directory)
            .qualified()
            .replace("\\", r"\\")
            .replace("'", r"\'")
        )
        self.spark.sql(f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
            OPTIONS (partitionOverwriteMode 'DYNAMIC') {partition_clause}
            CLUSTERED BY ({self.key}) INTO {buckets} BUCKETS LOCATION '{location}'""")
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
