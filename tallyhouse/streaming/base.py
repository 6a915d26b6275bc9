"""Base classes for streaming jobs: query startup, backlog processing and micro-batch upserts."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.errors import OutOfOrderError
from tallyhouse.functions.clock import floor_time
from tallyhouse.inputs import Inputs
from tallyhouse.operators.activity import with_member_id
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.schemas import COUNT, ID, TEXT, TIME, columns, extended
from tallyhouse.session import materialize
from tallyhouse.sources.files import Location
from tallyhouse.sources.merged import MergedTable
from tallyhouse.sources.parquet import Table
from tallyhouse.store import Store

# Split a large backlog into micro-batches of this size to limit the work lost on failure.
MAX_BYTES_PER_TRIGGER = 256 << 30
# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A job that streams input files and maintains a result in ``<store>/<name>``.

    The result and the checkpoint share that directory, so a new job on the same store resumes where
    the previous one stopped.
    """

    name: ClassVar[str]

    def __init__(
        self,
        inputs: Inputs,
        store: Store,
        max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
    ):
        self.spark = inputs.spark
        self.inputs = inputs
        self.store = store
        self.folder = store.path(self.name)
        self._source_options = {
            "maxBytesPerTrigger": max_bytes_per_trigger,
            "maxFileAge": MAX_FILE_AGE,
        }
        self._sources: set[str] = set()

    @abstractmethod
    def events(self) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows are passed to ``process``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. On restart, Spark may replay the last batch with the same ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last written micro-batch."""

    def source(self, table_name: str) -> DataFrame:
        """Validate an input table and read it as a stream."""
        self._check(table_name)
        self._sources.add(table_name)
        return self.inputs.stream(table_name, self._source_options)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or run it once."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.events()
            .writeStream.outputMode("update")
            .foreachBatch(self._check_and_process)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the result."""
        self.start().awaitTermination()
        return self.read()

    def _check(self, *table_names: str) -> None:
        """Validate input schemas. Jobs run concurrently, so each tracks its own validated files."""
        self.inputs.check(*table_names, record=f"{self.folder}/checked_files")

    def _check_and_process(self, batch: DataFrame, batch_id: int) -> None:
        """Validate the schemas of files that arrived after startup, then process the batch."""
        self._check(*self._sources)
        self.process(batch, batch_id)


class StatefulJob(StreamJob):
    """A job that keeps running aggregates in Spark's state store and its result in a table.

    Each micro-batch contains the current values of the updated keys, never deltas. The merge is
    therefore idempotent when a batch is replayed after a restart.
    """

    schema: ClassVar[StructType]
    keys: ClassVar[Sequence[str]]
    filed_by: ClassVar[str]

    @cached_property
    def table(self) -> MergedTable:
        """The result table."""
        return self.own_table("result", self.schema, self.keys, self.filed_by)

    def own_table(
        self, name: str, schema: StructType, keys: Sequence[str], partition_by: str
    ) -> MergedTable:
        """Return a table in this job's directory."""
        return MergedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, partition_by
        )

    def apply(self, batch: DataFrame) -> None:
        """Update the result table. By default, upsert the rows of the batch."""
        self.table.merge(batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        result_location = Location(self.spark, self.table.path)
        if batch_id > 0 and not result_location.is_complete():
            raise OutOfOrderError(
                f"{self.table.path} lacks the batches before number {batch_id}"
            )
        # Staging the batch runs its stateful operator only once. It also moves the data out of the
        # streaming query's session, where Spark disables adaptive query execution.
        self.apply(Table(self.spark, f"{self.folder}/last_batch").replace(batch))
        result_location.mark_complete()

    def read(self) -> DataFrame:
        return self.table.read()


class BetSlotJob(StatefulJob):
    """A job that aggregates bets by player, product and tumbling window (slot).

    Aggregating by player name reduces a high-volume player to a few rows before the members join.
    Slots with no matching member are buffered in a table until the profile arrives on the members
    stream.
    """

    slot_length: ClassVar[timedelta]
    slot_schema: ClassVar[StructType] = columns(
        product_id=ID,
        slot=TIME,
        bet_count=COUNT,
        first_bet_time=TIME,
        last_bet_time=TIME,
    )

    def slots_and_profiles(self, *agg_exprs: Column) -> DataFrame:
        """Stream the updated slots, with any extra ``agg_exprs``, unioned with new member names."""
        bets_df = self.source("bets").dropna(subset=["player_name", "bet_time"])
        slot = floor_time(col("bet_time"), self.slot_length).alias("slot")
        slots_df = (
            bets_df.join(self.inputs.catalog.wallet_of_game, "game_type")
            .groupBy("player_name", "product_id", slot)
            .agg(
                count("*").alias("bet_count"),
                F.min("bet_time").alias("first_bet_time"),
                F.max("bet_time").alias("last_bet_time"),
                *agg_exprs,
            )
        )
        profiles_df = self.source("members").select("member_name")
        if not profiles_df.isStreaming:
            return slots_df.withColumn("member_name", lit(None).cast(TEXT))
        return union_by_name(slots_df, profiles_df)

    @contextmanager
    def member_slots(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Yield the batch's slots and any buffered slots its profiles match, by ``member_id``.

        A buffered slot may be stale. The version with the higher bet count is the more recent.
        """
        pending_schema = extended(self.slot_schema, player_name=TEXT)
        pending_table = self.own_table(
            "waiting", pending_schema, ["player_name", "product_id", "slot"], "slot"
        )
        profiles_df = batch.filter("member_name IS NOT NULL").selectExpr(
            "member_name AS player_name"
        )
        can_resolve = pending_table.partitions() and not profiles_df.isEmpty()
        resolved_df = (
            materialize(pending_table.matching(profiles_df))
            if can_resolve
            else pending_table.read([])
        )

        slots_df = (
            batch.filter("player_name IS NOT NULL")
            .select(*pending_schema.names)
            .unionByName(resolved_df)
        )
        joined_df = materialize(
            with_member_id(slots_df, self.inputs.refreshed()["members"], "left")
        )
        yield joined_df.filter("member_id IS NOT NULL").drop("player_name")
        pending_table.merge(joined_df.filter("member_id IS NULL"), removals=resolved_df)
