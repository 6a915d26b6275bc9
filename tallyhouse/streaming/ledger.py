"""Streaming jobs for the central wallet ledger."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    struct,
    to_date,
    window,
)

from tallyhouse.audits.ledger import (
    CHAIN_COLUMNS,
    ENTRY_ORDER,
    find_broken_links,
    with_previous_entry,
)
from tallyhouse.functions.clock import DAY
from tallyhouse.functions.labels import CASH_KINDS
from tallyhouse.operators.grouping import last_per_key, union_by_name
from tallyhouse.operators.revenue import cash_entries, total_of_kind
from tallyhouse.schemas import COUNT, DATE, ID, MONEY, TIME, TOTAL, columns, extended
from tallyhouse.session import materialize
from tallyhouse.sources.ledger_archive import LedgerArchive
from tallyhouse.streaming.base import StatefulJob, StreamJob

MEMBER_DAY_KEY = ["member_id", "day"]


class LedgerIngest(StreamJob):
    """Ingest ledger files into the monthly ledger table, deduplicating by entry ID.

    Duplicates share a timestamp, so each batch is compared only with the date range it spans.
    Deduplicating against the target table itself also makes batch replays idempotent.
    """

    name = "ledger_ingest"

    @cached_property
    def quarantine(self) -> LedgerArchive:
        """The quarantine table for entries with a null timestamp."""
        return LedgerArchive(self.spark, f"{self.folder}/quarantine")

    def quarantined(self) -> DataFrame:
        """Read the deduplicated quarantined entries."""
        return self.quarantine.read()

    def events(self) -> DataFrame:
        return self.source("account_log")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        day = to_date("added_at")
        min_date, max_date, null_count = batch.agg(
            F.min(day), F.max(day), count_if(day.isNull())
        ).first()
        if min_date is not None:
            ledger = self.store.ledger
            existing_df = ledger.between(
                min_date, max_date + DAY if max_date < date.max else None
            )
            self._land(batch.filter(day.isNotNull()), existing_df, ledger)
        if null_count:
            self._land(batch.filter(day.isNull()), self.quarantined(), self.quarantine)

    def read(self) -> DataFrame:
        return self.store.ledger.between()

    @staticmethod
    def _land(
        entries_df: DataFrame, existing_df: DataFrame, table: LedgerArchive
    ) -> None:
        table.add(
            entries_df.dropDuplicates(["entry_id"]).join(
                existing_df, "entry_id", "left_anti"
            )
        )


class CentralBalances(StatefulJob):
    """Track each member's balance as of the latest ledger entry. State is one entry per member."""

    name = "central_balances"
    schema = columns(member_id=ID, entry_id=ID, added_at=TIME, central_balance=MONEY)
    keys = ("member_id",)
    filed_by = "member_id"

    def events(self) -> DataFrame:
        entries_df = self.source("account_log").selectExpr(
            "member_id", "entry_id", "added_at", "new_balance AS central_balance"
        )
        return last_per_key(entries_df.dropna(), self.keys, ENTRY_ORDER)


class CashFlowWindows(StatefulJob):
    """Sum deposits, withdrawals and bonuses over a one-hour sliding window.

    State grows by 96 rows per day.
    """

    name = "cash_flow_windows"
    schema = columns(
        window_start=TIME,
        window_end=TIME,
        entry_count=COUNT,
        deposit=TOTAL,
        withdrawal=TOTAL,
        bonus=TOTAL,
    )
    keys = ("window_start",)
    filed_by = "window_start"

    def events(self) -> DataFrame:
        return (
            cash_entries(self.source("account_log"))
            .groupBy(window("added_at", "1 hour", "15 minutes"))
            .agg(count("*").alias("entry_count"), *map(total_of_kind, CASH_KINDS))
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "entry_count",
                *CASH_KINDS,
            )
        )


class LedgerGapAlerts(StatefulJob):
    """Alert on open ledger gaps, updating or retracting an alert when a late entry falls in a gap.

    A new entry affects only its own gap check and that of the next entry. Processed entries are
    stored with their predecessors in a date-partitioned table, and state holds each member's active
    days. However late an entry arrives, at most two partitions are read for it: its own day and the
    member's next active day. A predecessor from any other day is either recorded on one of those
    entries or is the member's latest entry.
    """

    name = "ledger_gap_alerts"
    schema = columns(
        entry_id=ID,
        member_id=ID,
        added_at=TIME,
        previous_entry_id=ID,
        expected_balance=MONEY,
        old_balance=MONEY,
        missing_amount=TOTAL,
    )
    keys = ("entry_id",)
    filed_by = "added_at"

    _PREDECESSOR = columns(added_at=TIME, entry_id=ID, new_balance=MONEY)
    _LATEST = extended(_PREDECESSOR, member_id=ID)
    _LINKED = extended(_LATEST, day=DATE, old_balance=MONEY, previous=_PREDECESSOR)

    def events(self) -> DataFrame:
        timestamped_df = self.source("account_log").filter("added_at IS NOT NULL")
        entries_df = timestamped_df.select(
            *CHAIN_COLUMNS, to_date("added_at").alias("day")
        )
        return union_by_name(
            entries_df.groupBy("member_id").agg(collect_set("day").alias("days")),
            entries_df,
        )

    def apply(self, batch: DataFrame) -> None:
        links_table = self.own_table(
            "links", self._LINKED, ["member_id", "entry_id"], "day"
        )
        latest_table = self.own_table(
            "latest", self._LATEST, ["member_id"], "member_id"
        )
        entries_df = batch.filter("days IS NULL").drop("days")
        active_days_df = batch.filter("days IS NOT NULL").select("member_id", "days")

        next_day = array_min(
            F.filter("days", lambda active_day: active_day > col("day"))
        )
        affected_day = explode(array_compact(array("day", next_day))).alias("day")
        batch_days_df = (
            entries_df.select(*MEMBER_DAY_KEY)
            .distinct()
            .join(active_days_df, "member_id")
        )
        affected_days_df = materialize(batch_days_df.select("member_id", affected_day))
        new_links_df = _get_changed_predecessors(
            entries_df,
            affected_days_df,
            links_table.matching(affected_days_df),
            latest_table.matching(active_days_df.select("member_id")),
        )
        # Write order matters: a replayed batch finds the same new links until they are stored.
        self.table.merge(find_broken_links(new_links_df), removals=new_links_df)
        links_table.merge(new_links_df)
        latest_table.keep_greatest(entries_df, ENTRY_ORDER)


def _get_changed_predecessors(
    entries_df: DataFrame,
    affected_days_df: DataFrame,
    existing_df: DataFrame,
    latest_df: DataFrame,
) -> DataFrame:
    """Return new entries with their predecessors, and existing ones whose predecessor changed."""
    predecessors_df = existing_df.filter("to_date(previous.added_at) < day").select(
        "member_id", "previous.*"
    )
    candidates_df = predecessors_df.unionByName(latest_df).withColumn(
        "day", to_date("added_at")
    )
    # Entries outside the affected days are only used as predecessors; a null day marks them.
    lookback_df = candidates_df.join(
        affected_days_df, MEMBER_DAY_KEY, "left_anti"
    ).drop("day")
    linked_df = with_previous_entry(
        materialize(
            union_by_name(entries_df, existing_df.drop("previous"), lookback_df)
        )
    )

    link_key = struct(
        "entry_id", col("previous.entry_id").alias("previous_entry_id")
    ).alias("link")
    affected_links_df = linked_df.filter("day IS NOT NULL").select("*", link_key)
    return materialize(
        affected_links_df.join(existing_df.select(link_key), "link", "left_anti")
    )
