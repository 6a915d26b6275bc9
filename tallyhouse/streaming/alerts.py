"""Streaming jobs that monitor the providers' bet feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from tallyhouse.audits.duplicates import PAYOUT_KEY
from tallyhouse.functions.clock import floor_time, interval
from tallyhouse.functions.money import total
from tallyhouse.operators.activity import classify_transfers
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.schemas import (
    COUNT,
    ID,
    MONEY,
    TEXT,
    TIME,
    TOTAL,
    WALLET_KEY_COLUMNS,
    columns,
    extended,
)
from tallyhouse.session import materialize
from tallyhouse.streaming.base import BetSlotJob, StatefulJob

# A transfer into a wallet is expected to be followed by a bet within this interval.
PLAY_TIMEOUT = timedelta(minutes=30)


class DuplicatePayoutAlerts(StatefulJob):
    """Emit one alert per player, game type and payout time that has multiple payouts.

    State holds a row for every payout key, since a duplicate can arrive arbitrarily late.
    """

    name = "duplicate_payout_alerts"
    schema = columns(
        player_name=TEXT,
        game_type=TEXT,
        payout_time=TIME,
        bet_count=COUNT,
        first_bet_id=ID,
        last_bet_id=ID,
        net_total=TOTAL,
    )
    keys = PAYOUT_KEY
    filed_by = "payout_time"

    def events(self) -> DataFrame:
        grouped_payouts = (
            self.source("bets").dropna(subset=PAYOUT_KEY).groupBy(*PAYOUT_KEY)
        )
        return grouped_payouts.agg(
            count("*").alias("bet_count"),
            F.min("bet_id").alias("first_bet_id"),
            F.max("bet_id").alias("last_bet_id"),
            total("net_amount").alias("net_total"),
        ).filter("bet_count > 1")


class UnplayedTransferAlerts(BetSlotJob):
    """Alert on inbound transfers with no bet within the timeout; a late-arriving bet retracts it.

    Bets are grouped into tumbling windows (slots) of ``PLAY_TIMEOUT``. If any bet matches a
    transfer, so does the last bet in the transfer's slot or the first bet in the next slot. Only
    the first and last bet times are stored per wallet and slot, which avoids joining a transfer to
    every bet of a high-volume wallet.
    """

    name = "unplayed_transfer_alerts"
    schema = columns(
        entry_id=ID, member_id=ID, product_id=ID, added_at=TIME, wallet_change=MONEY
    )
    keys = ("entry_id",)
    filed_by = "added_at"
    slot_length = PLAY_TIMEOUT

    def events(self) -> DataFrame:
        transfers_df = classify_transfers(
            self.source("account_log"), self.inputs.catalog
        ).filter("direction = 'in' AND product_id IS NOT NULL AND added_at IS NOT NULL")
        return union_by_name(
            self.slots_and_profiles(), transfers_df.select(*self.schema.names)
        )

    def apply(self, batch: DataFrame) -> None:
        transfers_df = (
            batch.filter("entry_id IS NOT NULL").select(*self.schema.names).distinct()
        )
        slots_schema = extended(self.slot_schema, member_id=ID)
        slots_table = self.own_table(
            "slots", slots_schema, [*WALLET_KEY_COLUMNS, "slot"], "slot"
        )
        timeout = interval(PLAY_TIMEOUT)
        transfer_slot = floor_time(col("added_at"), PLAY_TIMEOUT)
        candidate_slot = explode(array(transfer_slot, transfer_slot + timeout)).alias(
            "slot"
        )
        affected_time = explode(array("slot", col("slot") - timeout)).alias("added_at")
        with self.member_slots(batch) as updated_slots_df:
            slots_table.keep_greatest(updated_slots_df, ["bet_count"])
            candidates_df = slots_table.matching(
                transfers_df.select("member_id", candidate_slot)
            )
            alerts_df = self.table.read(
                self.table.partitions_of(updated_slots_df.select(affected_time))
            )
            self.table.merge(
                materialize(self._match(transfers_df, candidates_df, "left_anti")),
                removals=self._match(alerts_df, updated_slots_df, "left_semi"),
            )

    def _match(
        self, transfers_df: DataFrame, slots_df: DataFrame, how: str
    ) -> DataFrame:
        """Join transfers to bets placed from the same wallet within ``PLAY_TIMEOUT``."""
        timeout = interval(PLAY_TIMEOUT)
        bets_df = slots_df.withColumn("slot_before", col("slot") - timeout).selectExpr(
            *(f"{key} AS bet_{key}" for key in WALLET_KEY_COLUMNS),
            "stack(2, slot, last_bet_time, slot_before, first_bet_time) AS (slot, bet_time)",
        )
        added_at = col("added_at")
        join_conditions = [
            col("bet_member_id") == col("member_id"),
            col("bet_product_id") == coalesce("shares_with", "product_id"),
            col("slot") == floor_time(added_at, PLAY_TIMEOUT),
            col("bet_time").between(added_at, added_at + timeout),
        ]
        enriched_df = transfers_df.join(
            self.inputs.catalog.sharing_products, "product_id", "left"
        )
        return enriched_df.join(bets_df, join_conditions, how)
