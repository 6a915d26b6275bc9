"""The ledger archive, partitioned by month so that time range queries can prune partitions.

Within a partition, files are clustered by time. Spark can skip row groups on a date column but not
on a TIMESTAMP_NTZ column, so each entry is also stored with its date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, to_date

from tallyhouse.functions.clock import (
    MICROSECOND,
    as_datetime,
    month_key,
    in_time_range,
)
from tallyhouse.schemas import ACCOUNT_LOG, DATE, MONTHLY_LOG, extended
from tallyhouse.session import materialize
from tallyhouse.sources.parquet import PartitionedTable

MONTH_COLUMN = "log_month"
UNKNOWN_MONTH = "unknown"
DAY_COLUMN = "log_day"


def month_name(day: date) -> str:
    """Return the ``log_month`` partition value for a date, such as ``202002``."""
    return f"{day.year:04}{day.month:02}"


def add_month_and_day(log_df: DataFrame) -> DataFrame:
    """Add month and day columns based on each entry's event time, regardless of its load time."""
    month = coalesce(month_key("added_at"), lit(UNKNOWN_MONTH))
    return log_df.withColumns({MONTH_COLUMN: month, DAY_COLUMN: to_date("added_at")})


def filter_entries_between(
    log_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to entries with ``start <= added_at < end``, pruning by month and day if possible."""
    first_day, last_day = _get_date_bounds(start, end)
    if MONTH_COLUMN in log_df.columns:
        log_df = log_df.filter(
            col(MONTH_COLUMN).between(month_name(first_day), month_name(last_day))
        )
    if DAY_COLUMN in log_df.columns:
        bounds = (expr(f"DATE '{day}'") for day in (first_day, last_day))
        log_df = log_df.filter(isnull(DAY_COLUMN) | col(DAY_COLUMN).between(*bounds))
    return log_df.filter(in_time_range("added_at", start, end))


class LedgerArchive(PartitionedTable):
    """Ledger entries partitioned by month. Entries with a null timestamp go under ``unknown``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, extended(MONTHLY_LOG, **{DAY_COLUMN: DATE}), MONTH_COLUMN
        )

    def store(self, log_df: DataFrame) -> None:
        """Overwrite only the month partitions present in ``log_df``."""
        self.overwrite_partitions(_repartition_by_time(log_df))

    def add(self, log_df: DataFrame) -> None:
        """Append entries to their month partitions."""
        self.append(_repartition_by_time(log_df))

    def extend(self, log_df: DataFrame, load_filter: Column) -> None:
        """Idempotently append the entries of ``log_df`` that match ``load_filter``.

        A multiset difference preserves duplicates and appends only the copies not yet stored, so
        a rerun neither loses nor duplicates rows, even after a partial write. Only the affected
        month partitions and days are scanned.
        """
        entries_df = log_df.select(*ACCOUNT_LOG.names).filter(load_filter)
        if not self.partitions():
            # The initial load is the full history, and there is no stored data to compare against.
            self.add(entries_df)
            return
        entries_df = materialize(entries_df)
        affected_dates = (
            add_month_and_day(entries_df)
            .select(MONTH_COLUMN, DAY_COLUMN)
            .distinct()
            .collect()
        )
        months = {month for month, _ in affected_dates}.intersection(self.partitions())
        days = [expr(f"DATE '{day}'") for _, day in affected_dates if day]
        existing_df = self.read_partitions(months).filter(
            isnull(DAY_COLUMN) | col(DAY_COLUMN).isin(days)
        )
        self.add(
            entries_df.exceptAll(
                existing_df.select(*ACCOUNT_LOG.names).filter(load_filter)
            )
        )

    def months(self) -> list[date]:
        """Return the first day of each month that has a partition."""
        month_keys = filter(str.isdigit, self.partitions())
        return [date(int(key[:-2]), int(key[-2:]), 1) for key in month_keys]

    def read(self) -> DataFrame:
        """Read all entries, including those with a null timestamp."""
        return self.read_partitions(self.partitions()).drop(DAY_COLUMN)

    def between(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the entries with ``start <= added_at < end``."""
        first_month, last_month = map(month_name, _get_date_bounds(start, end))
        months = [
            month for month in self.partitions() if first_month <= month <= last_month
        ]
        return filter_entries_between(self.read_partitions(months), start, end).drop(
            DAY_COLUMN
        )


def _repartition_by_time(log_df: DataFrame) -> DataFrame:
    """Range-partition and sort by time. The entry ID lets a skewed timestamp span several tasks."""
    sort_columns = MONTH_COLUMN, "added_at", "entry_id"
    return (
        add_month_and_day(log_df)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )


def _get_date_bounds(start: date | None, end: date | None) -> tuple[date, date]:
    last_day = (as_datetime(end) - MICROSECOND).date() if end else date.max
    return as_datetime(start or date.min).date(), last_day
