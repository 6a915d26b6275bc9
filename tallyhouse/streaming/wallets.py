"""Streaming jobs that track wallet balances and play sessions."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.clock import interval, in_time_range
from tallyhouse.functions.money import cast_to_total, coalesce_zero, total
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.daily import load_closing_balances
from tallyhouse.operators.activity import classify_transfers, with_member_name
from tallyhouse.operators.grouping import last_per_key, union_by_name
from tallyhouse.schemas import (
    COUNT,
    ID,
    TEXT,
    TIME,
    TOTAL,
    WALLET_KEY_COLUMNS,
    columns,
    extended,
)
from tallyhouse.session import materialize
from tallyhouse.sources.parquet import Table
from tallyhouse.store import Store
from tallyhouse.streaming.base import MAX_BYTES_PER_TRIGGER, BetSlotJob, StatefulJob

# An inactivity gap longer than this ends a play session.
SESSION_GAP = timedelta(minutes=30)

OPENINGS = columns(member_id=ID, product_id=ID, player_name=TEXT, opening=TOTAL)
BALANCES = columns(
    member_id=ID, product_id=ID, balance=TOTAL, event_count=COUNT, last_event_at=TIME
)
# The event count is the first field, so max() over this struct picks the latest version.
EVENT_TOTALS = columns(events=COUNT, change=TOTAL, latest=TIME)


class WalletBalances(StatefulJob):
    """Maintain the balance of each wallet in a snapshot by applying subsequent bets and transfers.

    ``snapshot_date`` selects the snapshot and defaults to ``settings.carried_date``. Each date uses
    a separate directory, so the job can start with fresh state from any daily run.

    The state has two rows per wallet: bets are aggregated by player name and transfers by member
    ID. The opening balance is streamed into both rows once, so later micro-batches read neither
    the snapshot nor the members table. The output table only stores wallets with activity.
    """

    name = "wallet_balances"
    schema = extended(BALANCES, bets=EVENT_TOTALS, transfers=EVENT_TOTALS)
    keys = WALLET_KEY_COLUMNS
    filed_by = "member_id"

    def __init__(
        self,
        inputs: Inputs,
        store: Store,
        batch_bytes: int = MAX_BYTES_PER_TRIGGER,
        snapshot_date: date | None = None,
    ):
        super().__init__(inputs, store, batch_bytes)
        self.snapshot_date = snapshot_date or inputs.settings.carried_date
        self.folder += f"/{self.snapshot_date}"
        self._snapshot = load_closing_balances(inputs, store, self.snapshot_date)

    def events(self) -> DataFrame:
        start_date = self.snapshot_date
        catalog = self.inputs.catalog
        bets_df = self.source("bets").filter(
            in_time_range("payout_time", start_date) & isnotnull("player_name")
        )
        account_log_df = self.source("account_log").filter(
            in_time_range("added_at", start_date)
        )
        events_df = union_by_name(
            bets_df.join(catalog.wallet_of_game, "game_type").selectExpr(
                "player_name",
                "product_id",
                "net_amount AS change",
                "payout_time AS time",
            ),
            classify_transfers(account_log_df, catalog).selectExpr(
                *WALLET_KEY_COLUMNS, "wallet_change AS change", "added_at AS time"
            ),
            self._opening_rows(),
        )
        account_key = when(isnull("player_name"), col("member_id")).alias("account")
        event_totals = struct(count("time"), total("change"), F.max("time")).cast(
            EVENT_TOTALS
        )
        totals_df = events_df.groupBy("player_name", account_key, "product_id").agg(
            *(F.max(name).alias(name) for name in ("member_id", "opening")),
            event_totals.alias("sums"),
        )
        return totals_df.filter("sums.events > 0 AND opening IS NOT NULL").selectExpr(
            *WALLET_KEY_COLUMNS,
            "opening",
            "IF(account IS NULL, sums, NULL) AS bets",
            "IF(account IS NULL, NULL, sums) AS transfers",
        )

    def apply(self, batch_df: DataFrame) -> None:
        versions_df = union_by_name(
            batch_df, self.table.matching(batch_df.select(*WALLET_KEY_COLUMNS))
        )
        latest_aggs = [
            F.max(name).alias(name) for name in ("opening", "bets", "transfers")
        ]
        metrics = {
            "balance": cast_to_total(
                col("opening") + _sum_bets_and_transfers("change")
            ),
            "event_count": _sum_bets_and_transfers("events"),
            "last_event_at": greatest("bets.latest", "transfers.latest"),
        }
        self.table.merge(
            versions_df.groupBy(*WALLET_KEY_COLUMNS)
            .agg(*latest_aggs)
            .withColumns(metrics)
        )

    def read(self) -> DataFrame:
        wallets_df = self._openings.read().join(
            self.table.read(), WALLET_KEY_COLUMNS, "left"
        )
        metrics = {
            "balance": coalesce("balance", "opening"),
            "event_count": coalesce_zero("event_count"),
        }
        return wallets_df.withColumns(metrics).select(*BALANCES.names)

    @cached_property
    def _openings(self) -> Table:
        """Return the table of opening balances and member names as of the job's first run."""
        table = Table(self.spark, f"{self.folder}/openings", OPENINGS)
        if table.completed_at() is None:
            snapshot_df = with_member_name(self._snapshot, self.inputs["members"])
            opening_columns = {
                "player_name": col("member_name"),
                "opening": coalesce_zero("closing"),
            }
            table.replace(snapshot_df.withColumns(opening_columns).to(OPENINGS))
        return table

    def _opening_rows(self) -> DataFrame:
        """Stream each wallet's opening row with a null player name and, once a profile exists, with its name."""
        profiles_df = self.source("members").selectExpr(
            "member_id", "member_name AS player_name"
        )
        wallets_df = self.spark.readStream.schema(OPENINGS).parquet(
            self._openings.folder
        )
        player_names = explode(array_distinct(array(lit(None), "player_name")))
        openings_df = wallets_df.withColumn("player_name", player_names)
        if not profiles_df.isStreaming:
            return openings_df
        missing_name_df = materialize(
            self._openings.read().filter("player_name IS NULL")
        )
        return openings_df.unionByName(
            profiles_df.join(missing_name_df.drop("player_name"), "member_id")
        )


class PlaySessions(BetSlotJob):
    """Sessionize each wallet's bets. A late-arriving bet can extend a session or merge two.

    Bets in the same time slot of length ``SESSION_GAP`` always belong to one session, so the state
    has one row per slot. This leaves at most 48 rows to sort per wallet per day, regardless of bet
    volume. A stored session includes its slots and is recomputed when a slot in or near it changes.
    """

    name = "play_sessions"
    slot_length = SESSION_GAP
    slot_schema = extended(BetSlotJob.slot_schema, settled_at=TIME, net_total=TOTAL)
    schema = columns(
        member_id=ID,
        product_id=ID,
        first_bet_time=TIME,
        last_bet_time=TIME,
        settled_at=TIME,
        bet_count=COUNT,
        net_total=TOTAL,
        slots=ArrayType(slot_schema),
    )
    keys = (*WALLET_KEY_COLUMNS, "last_bet_time")
    filed_by = "last_bet_time"

    def events(self) -> DataFrame:
        return self.slots_and_profiles(
            F.max("payout_time").alias("settled_at"),
            total("net_amount").alias("net_total"),
        )

    def apply(self, batch_df: DataFrame) -> None:
        with self.member_slots(batch_df) as changed_slots_df:
            nearby_sessions_df = self._sessions_near(changed_slots_df)
            versions_df = changed_slots_df.unionByName(
                nearby_sessions_df.select("member_id", inline("slots"))
            )
            slots_df = last_per_key(
                versions_df, [*WALLET_KEY_COLUMNS, "slot"], ["bet_count"]
            )
            self.table.merge(
                materialize(self._united(slots_df)), removals=nearby_sessions_df
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("slots")

    def _sessions_near(self, slots_df: DataFrame) -> DataFrame:
        """Return the stored sessions that the slots may affect, pruning earlier date partitions."""
        max_gap = interval(SESSION_GAP)
        bounds_df = slots_df.groupBy(*WALLET_KEY_COLUMNS).agg(
            (F.min("first_bet_time") - max_gap).alias("earliest"),
            (F.max("last_bet_time") + max_gap).alias("latest"),
        )
        (min_date,) = bounds_df.agg(to_date(F.min("earliest")).cast(TEXT)).first()
        partition_dates = [
            day for day in self.table.partitions() if min_date and day >= min_date
        ]
        return (
            self.table.read(partition_dates)
            .join(bounds_df, WALLET_KEY_COLUMNS)
            .filter("last_bet_time >= earliest AND first_bet_time <= latest")
            .select(*self.schema.names)
        )

    def _united(self, slots_df: DataFrame) -> DataFrame:
        wallet_window = Window.partitionBy(*WALLET_KEY_COLUMNS).orderBy("slot")
        gap = col("first_bet_time") - lag("last_bet_time").over(wallet_window)
        flagged_df = slots_df.withColumn("after_pause", gap > interval(SESSION_GAP))
        sessionized_df = flagged_df.withColumn(
            "session", count_if("after_pause").over(wallet_window)
        )
        return sessionized_df.groupBy(*WALLET_KEY_COLUMNS, "session").agg(
            F.min("first_bet_time").alias("first_bet_time"),
            F.max("last_bet_time").alias("last_bet_time"),
            F.max("settled_at").alias("settled_at"),
            F.sum("bet_count").alias("bet_count"),
            total("net_total").alias("net_total"),
            collect_list(struct(*self.slot_schema.names)).alias("slots"),
        )


def _sum_bets_and_transfers(field: str) -> Column:
    return coalesce_zero(f"bets.{field}") + coalesce_zero(f"transfers.{field}")
