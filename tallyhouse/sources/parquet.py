"""Full-overwrite, partitioned and date-partitioned Parquet tables.

Each table assumes a single writer. Overwrites use Spark's dynamic partition overwrite, which writes
the data once to a staging directory and commits it only after every task has succeeded. A failed
job therefore leaves the table unchanged, and a job can overwrite the table it reads from.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingInputError, SchemaMismatchError
from tallyhouse.schemas import TEXT, extended
from tallyhouse.sources.files import Location

# Column and value of the single partition in a full-overwrite table.
WHOLE_COLUMN, WHOLE_VALUE = "table_part", "whole"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def require_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in found}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in declared
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


class Table:
    """A table that is fully overwritten on every write.

    Spark only stages partitioned overwrites, so the data is stored in a single constant partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.folder = f"{path}/{WHOLE_COLUMN}={WHOLE_VALUE}"

    def completed_at(self) -> int | None:
        """Return the last completion time, or ``None`` if the table is missing or incomplete."""
        return Location(self.spark, self.folder).completed_at()

    def read(self) -> DataFrame:
        """Read the table, raising ``MissingInputError`` if no write has completed."""
        if self.completed_at() is None:
            raise MissingInputError(f"there is no finished table at {self.path}")
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(self.folder)

    def replace(
        self, rows: DataFrame, max_records_per_file: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read the result back."""
        Location(self.spark, self.path).require_replaceable(f"{WHOLE_COLUMN}=")
        storage_schema = extended(rows.schema, **{WHOLE_COLUMN: TEXT})
        options = (
            {}
            if max_records_per_file is None
            else {"maxRecordsPerFile": max_records_per_file}
        )
        table = PartitionedTable(
            self.spark, self.path, storage_schema, WHOLE_COLUMN, **options
        )
        table.replace_partitions(
            rows.withColumn(WHOLE_COLUMN, lit(WHOLE_VALUE)), [WHOLE_VALUE]
        )
        Location(self.spark, self.folder).mark_complete()
        return self.spark.read.schema(rows.schema).parquet(self.folder)


class PartitionedTable:
    """A table partitioned by ``column``. Reads list files only in the requested partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        **options: object,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.column = column
        self._write_options = options

    def folder(self, value: object) -> str:
        """Return the path of a partition."""
        return f"{self.path}/{self.column}={value}"

    def partitions(self) -> list[str]:
        """Return the existing partition values in ascending order."""
        prefix = f"{self.column}="
        return [
            name.removeprefix(prefix)
            for name in Location(self.spark, self.path).names(prefix)
        ]

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions, all of which must exist."""
        paths = [self.folder(value) for value in values]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``."""
        writer = self._writer(rows).option("partitionOverwriteMode", "DYNAMIC")
        writer.mode("overwrite").parquet(self.path)

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[object]
    ) -> list[object]:
        """Overwrite the partitions present in ``rows``; truncate and return the other ``values``.

        Dynamic partition overwrite skips partitions with no output rows. These are detected by
        their unchanged file listing and truncated so that no stale rows remain.
        """
        files_before = {value: self._location(value).names() for value in values}
        self.overwrite_partitions(rows)
        stale_partitions = [
            value
            for value, files in files_before.items()
            if self._location(value).names() == files
        ]
        for value in stale_partitions:
            self._location(value).require_replaceable()
            empty_df = create_empty_df(self.spark, self.schema).drop(self.column)
            empty_df.write.mode("overwrite").parquet(self.folder(value))
        return stale_partitions

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their partitions."""
        self._writer(rows).mode("append").parquet(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.select(*(f"`{name}`" for name in self.schema.names)).write
        return writer.partitionBy(self.column).options(**self._write_options)

    def _location(self, value: object) -> Location:
        return Location(self.spark, self.folder(value))


class DatePartitionedTable(PartitionedTable):
    """A date-partitioned table in which a partition is visible only once it is marked complete."""

    def completed_at(self, day: date) -> int | None:
        """Return the last completion time of ``day``, or ``None`` if missing or incomplete."""
        return self._location(day).completed_at()

    def has(self, day: date) -> bool:
        """Return whether the partition for ``day`` is complete."""
        return self._location(day).is_complete()

    def days(self) -> list[date]:
        """Return the dates of the complete partitions in ascending order."""
        return [
            day for day in map(date.fromisoformat, self.partitions()) if self.has(day)
        ]

    def read(self, *days: date) -> DataFrame:
        """Read ``days``, or all complete dates by default. Raise if one is missing or incomplete."""
        missing_days = [str(day) for day in days if not self.has(day)]
        if missing_days:
            raise MissingInputError(
                f"{self.path} has nothing finished for {', '.join(missing_days)}"
            )
        return self.read_partitions(days or self.days())

    def replace(self, rows: DataFrame, days: Sequence[date]) -> DataFrame:
        """Overwrite the partitions for ``days`` with ``rows`` and read the result back."""
        empty_days = self.replace_partitions(
            rows.filter(col(self.column).isin(*days)), days
        )
        for day in days:
            self.finish(day, has_rows=day not in empty_days)
        return self.read_partitions(days)

    def finish(self, day: date, has_rows: bool) -> None:
        """Mark a newly overwritten partition as complete."""
        self._location(day).mark_complete()

    def add_distinct(self, rows: DataFrame, day: date) -> None:
        """Append the distinct ``rows`` not yet stored for ``day``, leaving existing files as is."""
        location = self._location(day)
        existing_df = self.read_partitions([day] if location.exists() else [])
        self.append(rows.select(*self.schema.names).subtract(existing_df))
        location.mark_complete()
