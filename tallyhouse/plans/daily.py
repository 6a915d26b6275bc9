"""Roll balances forward from one daily snapshot to subsequent dates."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import DAY, date_range
from tallyhouse.inputs import Inputs
from tallyhouse.operators.activity import classify_transfers, map_bets_to_wallets
from tallyhouse.operators.balances import (
    new_member_wallets,
    roll_forward,
    roll_forward_range,
    tracked_wallets,
)
from tallyhouse.operators.deltas import daily_movements, daily_wallet_deltas
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.sizing import tasks_for
from tallyhouse.schemas import WALLET_KEY_COLUMNS


def load_wallet_movements(
    inputs: Inputs, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Load game results and transfers from ``start`` (inclusive) to ``end`` (exclusive)."""
    transfers = classify_transfers(inputs.ledger(start, end), inputs.catalog)
    return daily_movements(inputs.summary(start, end), transfers, inputs.catalog)


@dataclass(frozen=True)
class DailyRun:
    """A plan that derives the snapshots dated ``first`` to ``last`` from the ``previous`` snapshot.

    ``buckets`` is the bucket count of ``previous``, if it is bucketed by member.
    ``holders`` lists the members in ``previous``, which avoids scanning it a second time.
    """

    inputs: Inputs
    previous: DataFrame
    first: date
    last: date
    buckets: int | None = None
    holders: DataFrame | None = None

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def from_carried(cls, inputs: Inputs, last_date: date) -> "DailyRun":
        """Create a run that starts from the ``carried_balances`` input snapshot."""
        return cls(
            inputs,
            inputs["carried_balances"],
            inputs.settings.carried_date + DAY,
            last_date,
        )

    def wallets(self) -> DataFrame:
        """Return carried-forward and newly opened wallets, each with its first snapshot date."""
        members = self.inputs["members"]
        catalog = self.inputs.catalog
        existing_members = self.previous if self.holders is None else self.holders
        new_wallets = new_member_wallets(
            existing_members, members, catalog, self.first, self.last
        )
        if self.buckets:
            # Match the bucketing, since a union preserves partitioning shared by both sides.
            new_wallets = new_wallets.repartition(self.buckets, "member_id")
        return tracked_wallets(self.previous, new_wallets, self.first)

    def movements(self) -> DataFrame:
        """Return all game results and transfers that the snapshots must account for."""
        return load_wallet_movements(self.inputs, self.first - DAY, self.last)

    def deltas(self) -> DataFrame:
        """Sum the movements by day and wallet."""
        return daily_wallet_deltas(self.movements())

    def snapshots(self) -> DataFrame:
        """Return one row per snapshot date and tracked wallet."""
        wallets, deltas = self.wallets(), self.deltas()
        if self.first == self.last and self.buckets:
            # Hash join the single day's deltas to avoid sorting all wallets in each bucket.
            deltas = deltas.hint("shuffle_hash")
        if self.first < self.last and not self.buckets:
            # Each wallet explodes to one row per date after its last shuffle, and the writer sorts
            # those rows, so size the partitions for the output.
            output_row_count = wallets.count() * len(date_range(self.first, self.last))
            wallets = wallets.repartition(
                tasks_for(self.inputs.spark, output_row_count), "member_id"
            )
        roll_forward_fn = (
            roll_forward if self.first == self.last else roll_forward_range
        )
        return roll_forward_fn(wallets, deltas, self.inputs.catalog, self.last)

    def bets(self) -> DataFrame:
        """Return the individual bets underlying this run's summary that map to a tracked wallet."""
        inputs = self.inputs
        paid_bets = inputs.bets_paid(self.first - DAY, self.last)
        return self._tracked(
            map_bets_to_wallets(paid_bets, inputs["members"], inputs.catalog),
            "payout_time",
        )

    def transfers(self) -> DataFrame:
        """Return this run's transfers that map to a tracked wallet."""
        ledger = self.inputs.ledger(self.first - DAY, self.last)
        return self._tracked(
            classify_transfers(ledger, self.inputs.catalog), "added_at"
        )

    def _tracked(self, events: DataFrame, timestamp_column: str) -> DataFrame:
        joined = skew_join(events, self.wallets(), WALLET_KEY_COLUMNS)
        return joined.filter(f"first_date <= date_add(to_date({timestamp_column}), 1)")
