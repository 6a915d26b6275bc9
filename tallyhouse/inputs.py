"""Access to the platform's input tables, read with their declared schemas."""

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from datetime import date
from functools import cached_property, reduce
from operator import and_

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.errors import MissingInputError
from tallyhouse.functions.clock import in_date_range, in_time_range
from tallyhouse.functions.ids import isin_ids
from tallyhouse.operators.activity import void_bets
from tallyhouse.operators.catalog import Catalog
from tallyhouse.schemas import INPUT_SCHEMAS
from tallyhouse.settings import Settings
from tallyhouse.sources.files import Location, escape_glob, spark_path
from tallyhouse.sources.footers import (
    CHECKED_FILES,
    validate_file_schemas,
    check_new_files,
)
from tallyhouse.sources.ledger_archive import LedgerArchive, filter_entries_between
from tallyhouse.sources.parquet import Table, require_schema


class Inputs:
    """The input tables under one directory, each a file or directory named ``<name>.parquet``.

    Look up tables by name: ``inputs["bets"]``. Tables are loaded lazily, so a job requires only
    the tables it reads. ``frames`` overrides tables with data from other sources, such as a
    database, a CSV file or the monthly ledger archive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings | None = None,
        frames: Mapping[str, DataFrame | LedgerArchive] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.settings = settings or Settings()
        self._given = dict(frames or {})
        self._filters: tuple[tuple[str, Column], ...] = ()
        self._opened: dict[str, DataFrame] = {}
        self._sound_files: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        return _select_declared_columns(name, self._open(name))

    @cached_property
    def catalog(self) -> Catalog:
        """The product catalog, including product rules and game types."""
        return Catalog(self.__getitem__)

    @cached_property
    def archive(self) -> LedgerArchive | None:
        """The ledger archive, if one was supplied or the ledger is partitioned by month."""
        if "account_log" in self._given:
            override = self._given["account_log"]
            return override if isinstance(override, LedgerArchive) else None
        archive = LedgerArchive(self.spark, self.path("account_log"))
        return archive if archive.partitions() else None

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def ledger(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return the ledger entries with ``start <= added_at < end``."""
        if archive := self.archive:
            entries_df = self._filtered("account_log", archive.between(start, end))
        else:
            entries_df = filter_entries_between(self._open("account_log"), start, end)
        return _select_declared_columns("account_log", entries_df)

    def ledger_months(self) -> list[date]:
        """Return the first day of each ledger month, or ``[]`` if not partitioned by month."""
        return self.archive.months() if self.archive else []

    def bets_paid(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Return the bets with ``start <= payout_time < end``."""
        return self["bets"].filter(in_time_range("payout_time", start, end))

    def void_bets(self) -> DataFrame:
        """Return the ``void_bets`` override, or else the feed's void bets for the capture."""
        if "void_bets" in self._given:
            return self._given["void_bets"]
        return void_bets(
            self["sport_feed"], self.settings.rebuild_start, self.settings.captured_to
        )

    def summary(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return the daily revenue summary rows with ``start <= summary_date < end``."""
        return self["daily_summary"].filter(in_date_range("summary_date", start, end))

    def size_of(self, name: str, subset_df: DataFrame | None = None) -> int:
        """Estimate the row count of a table, or of ``subset_df``, for choosing a task count.

        A DataFrame override may be expensive, so it is not evaluated. Its estimate is the total
        row count in the footers of its underlying Parquet files, or zero if there are none.
        """
        df = self[name] if subset_df is None else subset_df
        if not isinstance(self._given.get(name), DataFrame):
            return df.count()
        files = [
            spark_path(file) for file in df.inputFiles() if file.endswith(".parquet")
        ]
        return (
            self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(*files).count()
            if files
            else 0
        )

    def replacing(self, **frames: DataFrame | LedgerArchive) -> "Inputs":
        """Return a copy with the tables in ``frames`` overridden."""
        updated = Inputs(
            self.spark, self.folder, self.settings, {**self._given, **frames}
        )
        updated._filters, updated._sound_files = self._filters, self._sound_files
        return updated

    def refreshed(self) -> "Inputs":
        """Return a copy with fresh file listings, so that newly added files are picked up."""
        return self.replacing()

    def as_known_at(self, as_of: date) -> "Inputs":
        """Return a point-in-time view containing only rows loaded before ``as_of``."""
        return self._narrowed("loaded_at", in_time_range("loaded_at", end=as_of))

    def is_known(self) -> Column:
        """Return a predicate for rows that pass these inputs' ``loaded_at`` filters."""
        conditions = (
            condition for column, condition in self._filters if column == "loaded_at"
        )
        return reduce(and_, conditions, lit(True))

    def for_members(self, member_ids: Iterable[int]) -> "Inputs":
        """Return a copy filtered to ``member_ids``. Bets are filtered by their join to members."""
        return self._narrowed("member_id", isin_ids("member_id", member_ids))

    def stream(
        self, name: str, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Read a table as a file stream, passing ``options`` to Spark's file source.

        An override must already be a streaming DataFrame, for example from a message queue.
        """
        if name in self._given:
            return self[name]
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).options(
            **(options or {})
        )
        if not Location(self.spark, self.path(name)).is_file():
            reader = reader.option("basePath", self.path(name))
        # The file source only accepts a single-file table if its path is a glob pattern.
        stream_df = reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")
        return _select_declared_columns(name, self._filtered(name, stream_df))

    def check(self, *names: str, record: str | None = None) -> None:
        """Raise unless each named table exists and all its files match the declared schema.

        Once all tables pass, manifests of their files (path, size and modification time) are
        written under ``record``. Later checks using that directory, in any process, only open
        new or changed files.
        """
        manifests = {
            name: (
                Table(self.spark, f"{record}/{name}", CHECKED_FILES) if record else None
            )
            for name in names
        }
        with ThreadPoolExecutor() as pool:
            check_table = inheritable_thread_target(self.spark)(self._check_table)
            listings = list(pool.map(check_table, manifests, manifests.values()))
        for manifest, files_df in zip(manifests.values(), listings):
            if manifest is not None and files_df is not None:
                manifest.replace(files_df.hint("rebalance"))

    def _check_table(self, name: str, manifest: Table | None) -> DataFrame | None:
        if name in self._given:
            require_schema(name, self._given[name].schema, INPUT_SCHEMAS[name])
            return None
        location = Location(self.spark, self.path(name))
        if not location.exists():
            raise MissingInputError(f"there is no table {name} in {self.folder}")
        if not location.is_file():
            return check_new_files(
                self.spark, name, self.path(name), INPUT_SCHEMAS[name], manifest
            )
        # For a single-file table, a manifest would cost more than it saves.
        if name not in self._sound_files:
            validate_file_schemas(
                self.spark, name, self._open(name).inputFiles(), INPUT_SCHEMAS[name]
            )
            self._sound_files.add(name)
        return None

    def _narrowed(self, column: str, condition: Column) -> "Inputs":
        """Return a copy with ``condition`` applied to every table that has ``column``."""
        filtered = copy(self)
        filtered._filters += ((column, condition),)
        return filtered

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            source = self._given.get(name)
            if source is None:
                source = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                    self.path(name)
                )
            self._opened[name] = (
                source.read() if isinstance(source, LedgerArchive) else source
            )
        return self._filtered(name, self._opened[name])

    def _filtered(self, name: str, df: DataFrame) -> DataFrame:
        for column, condition in self._filters:
            if column in INPUT_SCHEMAS[name].names:
                df = df.filter(condition)
        return df


def _select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    declared_columns = INPUT_SCHEMAS[name].names
    return df if df.columns == declared_columns else df.select(*declared_columns)
