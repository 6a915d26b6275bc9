"""Output tables and their storage layout."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.bucketed import BucketedTable
from tallyhouse.sources.ledger_archive import LedgerArchive
from tallyhouse.sources.merged import MergedTable
from tallyhouse.sources.month_edges import MonthBoundaries
from tallyhouse.sources.parquet import DatePartitionedTable, Table

BETS_PER_PARTITION = 1 << 24


class Store:
    """The output tables under a root directory.

    Jobs write only to named subdirectories, so other data under the root is left untouched.

    If ``buckets`` is set, snapshots are bucketed by member into that many files, and the daily job
    shuffles only that day's changes. Aim for a few million wallets per bucket.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.checked = self.path("checked_files")
        self.readings = Table(spark, self.path("wallet_readings"), schemas.READINGS)
        self.unmapped_bets = Table(spark, self.path("unmapped_bets"), schemas.BETS)
        self.snapshots = BucketedTable(
            spark, self.path("balances"), schemas.SNAPSHOT, "member_id", buckets
        )
        self.adjustments = self._dated("adjustments", schemas.ADJUSTMENTS)
        self.first_closings = self._dated("first_closings", schemas.FIRST_CLOSINGS)
        self.reports = self._dated("gap_reports", schemas.GAP_REPORT)
        self.report_history = self._dated("gap_report_history", schemas.GAP_REPORT)
        self.central_openings = self._dated(
            "central_openings", schemas.CENTRAL_OPENINGS
        )
        self.statements = self._dated("funds_statements", schemas.FUNDS_STATEMENT)
        self.replays = self._dated("replays", schemas.REPLAY)
        self.watchlists = self._dated("watchlists", schemas.WATCHLISTS)
        self.ledger = LedgerArchive(spark, self.path("monthly_ledger"))
        self.month_edges = MonthBoundaries(spark, self.path("month_edges"))
        self.current_bets = MergedTable(
            spark,
            self.path("current_bets"),
            schemas.BETS,
            ["bet_id"],
            "bet_id",
            BETS_PER_PARTITION,
        )
        self.balance_history = MergedTable(
            spark,
            self.path("balance_history"),
            schemas.BALANCE_PERIODS,
            [*schemas.WALLET_KEY_COLUMNS, "valid_from"],
            filed_by="valid_to",
        )

    @classmethod
    def scratch(cls, spark: SparkSession, buckets: int | None = None) -> "Store":
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark), buckets)

    def path(self, name: str) -> str:
        """Return a table's path, rejecting names that could resolve to the root or outside it."""
        if not name or "/" in name or name.startswith((".", "_")):
            raise ValueError(f"{name!r} cannot name a table")
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return an ad hoc full-overwrite table."""
        return Table(self.spark, self.path(name))

    def input_table(self, name: str) -> Table:
        """Return an imported table, named so the root can be used as the ``Inputs`` directory."""
        return self.table(f"{name}.parquet")

    def audit(self, snapshot_date: date) -> "Store":
        """Return the store for a snapshot's audit tables."""
        return Store(self.spark, f"{self.path('audits')}/{snapshot_date}")

    def _dated(self, name: str, schema: StructType) -> DatePartitionedTable:
        """Return a table partitioned by its first column, which must be a date."""
        return DatePartitionedTable(
            self.spark, self.path(name), schema, schema.names[0]
        )
