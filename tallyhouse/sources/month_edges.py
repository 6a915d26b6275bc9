"""A small table of month boundaries: each member's first and last ledger entry of every month.

For a timestamp outside a month, that month's nearest entry is always one of these two. A central
balance lookup therefore reads at most two rows per member and month, regardless of ledger volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, regexp_extract, xxhash64

from tallyhouse.operators.central import month_edges
from tallyhouse.schemas import ACCOUNT_LOG
from tallyhouse.sources.files import Location
from tallyhouse.sources.ledger_archive import (
    MONTH_COLUMN,
    LedgerArchive,
    month_name,
    add_month_and_day,
)

# Marker file with a checksum of the paths, sizes and modification times of a month's source files.
SOURCE_MARKER = "_source"


class MonthBoundaries(LedgerArchive):
    """Monthly boundary entries, computed on first use and refreshed when the source changes."""

    def cover(
        self, ledger: LedgerArchive, months: Sequence[date], is_visible: Column
    ) -> list[date]:
        """Refresh ``months`` from ``ledger`` and return those whose boundary entries are usable.

        A month is unusable if ``is_visible`` is false for any of its boundary entries.
        """
        if not months:
            return []
        self._refresh(ledger, [month_name(month) for month in months])
        unusable_df = (
            add_month_and_day(self.of_months(months).filter(~is_visible))
            .select(MONTH_COLUMN)
            .distinct()
        )
        unusable_months = {partition for (partition,) in unusable_df.collect()}
        return [month for month in months if month_name(month) not in unusable_months]

    def of_months(self, months: Sequence[date]) -> DataFrame:
        """Read the boundary entries for ``months`` with the ledger schema."""
        return self.read_partitions(map(month_name, months)).select(*ACCOUNT_LOG.names)

    def _refresh(self, ledger: LedgerArchive, partitions: Sequence[str]) -> None:
        # Compute checksums first, so a file that arrives during the read is detected next time.
        checksums = _compute_month_checksums(ledger, partitions)
        if stale_partitions := [
            name for name in partitions if self._source_of(name) != checksums[name]
        ]:
            ledger_df = ledger.read_partitions(stale_partitions).select(
                *ACCOUNT_LOG.names
            )
            self.replace_partitions(
                add_month_and_day(month_edges(ledger_df)).hint(
                    "rebalance", MONTH_COLUMN
                ),
                stale_partitions,
            )
            for name in stale_partitions:
                self._marker(name).write_text(checksums[name])

    def _source_of(self, partition: str) -> str | None:
        marker = self._marker(partition)
        return marker.read_text() if marker.exists() else None

    def _marker(self, partition: str) -> Location:
        return Location(self.spark, f"{self.folder(partition)}/{SOURCE_MARKER}")


def _compute_month_checksums(
    ledger: LedgerArchive, partitions: Sequence[str]
) -> dict[str, str]:
    """Compute a checksum of each month's file metadata without reading file contents."""
    paths = [ledger.folder(name) for name in partitions]
    files_df = ledger.spark.read.format("binaryFile").load(
        paths, recursiveFileLookup=True
    )
    month = regexp_extract("_metadata.file_path", rf".*/{MONTH_COLUMN}=(\d+)/", 1)
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    checksums = dict(
        files_df.groupBy(month).agg(bit_xor(xxhash64(*metadata_columns))).collect()
    )
    return {name: str(checksums.get(name, 0)) for name in partitions}
