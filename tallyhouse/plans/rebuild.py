"""Rebuild wallet balances from each wallet's capture time to a common cutoff date."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.functions.clock import as_datetime
from tallyhouse.functions.money import cast_to_total
from tallyhouse.inputs import Inputs
from tallyhouse.operators import activity, deltas
from tallyhouse.operators.balances import (
    to_snapshot,
    attach_deltas,
    rebuild_from_daily_deltas,
    rebuilt_balance_columns,
)
from tallyhouse.operators.sizing import sized_shuffles, repartition_if_large
from tallyhouse.operators.wallets import (
    fill_missing_wallets,
    get_latest_readings,
    build_starting_wallets,
    apply_top_ups,
    get_period_readings,
)
from tallyhouse.plans.daily import load_wallet_movements
from tallyhouse.schemas import BETS, WALLET_KEY_COLUMNS
from tallyhouse.session import materialize, get_observed_metrics


def load_uncorrected_readings(inputs: Inputs) -> DataFrame:
    """Load the readings in the configured capture period, deduplicated by ID."""
    settings = inputs.settings
    return get_period_readings(
        inputs["wallet_snapshot"], settings.captured_from, settings.captured_to
    )


def load_latest_corrected_readings(inputs: Inputs) -> DataFrame:
    """Load each wallet's latest reading in the capture period, with corrections applied."""
    return get_latest_readings(
        load_uncorrected_readings(inputs), inputs["balance_corrections"]
    )


@dataclass(frozen=True)
class Rebuild:
    """Plan for rebuilding the balances of ``wallets`` up to ``cutoff`` (exclusive).

    ``sums`` is set by ``summed`` and holds the aggregated balance terms of wallets with events.
    When their input is too large for a single task, wallets and sums are materialized eagerly,
    with the shuffle partition count sized to the input row count.
    """

    inputs: Inputs
    cutoff: date
    wallets: DataFrame
    sums: DataFrame | None = None
    is_pinned: bool = False

    @classmethod
    def of(
        cls, inputs: Inputs, cutoff: date, readings: DataFrame | None = None
    ) -> "Rebuild":
        """Create a rebuild from stored ``readings``, or from the raw capture if omitted."""
        settings = inputs.settings
        if as_datetime(cutoff) < settings.captured_to:
            raise ValueError(
                f"{cutoff} precedes the last capture at {settings.captured_to}"
            )
        if readings is None:
            latest_readings = load_latest_corrected_readings(inputs)
            row_count = inputs.size_of("wallet_snapshot")
        else:
            latest_readings = get_latest_readings(readings)
            row_count = readings.count()
        members = inputs["members"]
        start = settings.rebuild_start
        wallets = build_starting_wallets(
            latest_readings, members, inputs.catalog, start, cutoff
        )
        rebuild = cls(inputs, cutoff, wallets)
        with sized_shuffles(inputs.spark, row_count) as is_large:
            return rebuild.pinned() if is_large else rebuild

    def pinned(self) -> "Rebuild":
        """Return the rebuild with ``wallets`` materialized for reuse across multiple joins."""
        if self.is_pinned:
            return self
        return replace(self, wallets=materialize(self.wallets), is_pinned=True)

    def with_missing_wallets(self) -> "Rebuild":
        """Return a copy with a zero-balance wallet for each product missing from the capture."""
        catalog = self.inputs.catalog
        seeded_wallets = (
            fill_missing_wallets(self.wallets, catalog)
            .filter("was_added")
            .withColumnRenamed("was_added", "seeded")
            .join(catalog.key_of_product, "product_id", "left")
        )
        return replace(
            self, wallets=self.wallets.unionByName(seeded_wallets), is_pinned=False
        )

    def topped_up(self, top_ups: DataFrame) -> "Rebuild":
        """Return a copy with each ``add_amount`` added to its wallet's starting balance."""
        return replace(
            self, wallets=apply_top_ups(self.wallets, top_ups), is_pinned=False
        )

    def summed(self) -> tuple["Rebuild", DataFrame]:
        """Aggregate events and return the updated rebuild and the bets with unmapped game types.

        Metrics observed during aggregation let us skip the scan for unmapped bets when they
        confirm that every bet was mapped. Apply any changes to the wallets before calling this.
        """
        observation = Observation()
        with sized_shuffles(self.inputs.spark, self._joined_rows()):
            sums = materialize(self._event_sums(self._void_bets(), observation))
        metrics = get_observed_metrics(observation)
        game_mapping = self.inputs.catalog.wallet_of_game
        unmapped_bets = (
            self.period_bets().join(game_mapping, "game_type", "left_anti").to(BETS)
        )
        all_mapped = metrics is not None and metrics["mapped"] == metrics["bets"] > 0
        return replace(self, sums=sums), (
            unmapped_bets.limit(0) if all_mapped else unmapped_bets
        )

    def period_bets(self) -> DataFrame:
        """Return all bets paid in the rebuild period."""
        return self.inputs.bets_paid(self.inputs.settings.rebuild_start, self.cutoff)

    def bets(self) -> DataFrame:
        """Return the bets paid in the rebuild period that match a wallet."""
        return self._attributed(self.period_bets())

    def bets_since_capture(self) -> DataFrame:
        """Return the matched bets whose payout is not yet included in the wallet's reading."""
        return self.bets().filter("payout_time >= captured_at")

    def bets_after_cutoff(self) -> DataFrame:
        """Return the bets that match a wallet but were paid on or after the cutoff."""
        return self._attributed(self.inputs.bets_paid(self.cutoff))

    def ledger(self) -> DataFrame:
        """Return the ledger entries in the rebuild period."""
        return self.inputs.ledger(self.inputs.settings.first_rebuilt_day, self.cutoff)

    def transfers(self) -> DataFrame:
        """Return the transfers between each wallet's capture time and the cutoff."""
        transfers = activity.classify_transfers(self.ledger(), self.inputs.catalog)
        return activity.transfers_since_capture(transfers, self.wallets)

    def refunds(self) -> DataFrame:
        """Return the refunded stakes of void bets that were open at their wallet's capture time."""
        return deltas.void_bet_refunds(self._void_bets(), self.wallets)

    def terms(self) -> DataFrame:
        """Return each wallet with all terms of its rebuilt balance, including the refund."""
        return self._with_terms(self._void_bets())

    def closings(self) -> DataFrame:
        """Return each wallet's reported ``closing``, which does not require reading refunds."""
        return self._with_terms(voided=None).select(
            *self.wallets.columns, rebuilt_balance_columns()["closing"].alias("closing")
        )

    def snapshot(
        self, count_once: bool = False, carry_refunds: bool = False
    ) -> DataFrame:
        """Build the snapshot dated ``cutoff``. See ``rebuilt_balance_columns`` for the flags."""
        balances = self.terms().withColumns(
            rebuilt_balance_columns(count_once, carry_refunds)
        )
        return to_snapshot(balances, lit(self.cutoff))

    def corrected(self) -> DataFrame:
        """Return balances with double counting removed and refunds carried forward.

        ``difference`` is the corrected closing balance minus the reported one.
        """
        corrected_columns = rebuilt_balance_columns(count_once=True, carry_refunds=True)
        corrected_columns["difference"] = cast_to_total(
            corrected_columns["closing"] - rebuilt_balance_columns()["closing"]
        )
        return (
            self.terms()
            .withColumns(corrected_columns)
            .select(*WALLET_KEY_COLUMNS, *corrected_columns)
        )

    def from_summary(self) -> DataFrame:
        """Estimate balances cheaply from the daily revenue summary instead of individual bets."""
        first_day = self.inputs.settings.first_rebuilt_day
        movements = load_wallet_movements(self.inputs, first_day, self.cutoff)
        return rebuild_from_daily_deltas(
            self.wallets, deltas.daily_wallet_deltas(movements)
        )

    def _with_terms(self, voided: DataFrame | None) -> DataFrame:
        sums = self.sums
        if sums is None:
            sums = self._event_sums(voided)
            with sized_shuffles(self.inputs.spark, self._joined_rows()) as is_large:
                sums = materialize(sums) if is_large else sums
        return attach_deltas(
            repartition_if_large(self.wallets, WALLET_KEY_COLUMNS), sums
        )

    def _joined_rows(self) -> int:
        """Estimate the input row count of the wallet-event join. Void bets are negligible."""
        bet_count = self.inputs.size_of("bets", self.period_bets())
        return (
            self.wallets.count()
            + bet_count
            + self.inputs.size_of("account_log", self.ledger())
        )

    def _event_sums(
        self, voided: DataFrame | None, observation: Observation | None = None
    ) -> DataFrame:
        inputs, bets = self.inputs, self.period_bets()
        if self._condensing_pays():
            bets = activity.preaggregate_bets(
                bets, self.wallets.agg(F.max("captured_at")).scalar()
            )
        mapped_bets = activity.map_bets_to_wallets(
            bets, inputs["members"], inputs.catalog, observation
        )
        transfers = activity.classify_transfers(self.ledger(), inputs.catalog)
        return deltas.aggregate_rebuild_terms(
            self.wallets, mapped_bets, transfers, voided
        )

    def _condensing_pays(self) -> bool:
        """Return whether pre-aggregating bets is expected to reduce shuffle volume.

        Pre-aggregation saves two shuffles for bets placed after the capture, but adds one for
        all other bets.
        """
        settings = self.inputs.settings
        time_since_capture = as_datetime(self.cutoff) - settings.captured_to
        return 2 * time_since_capture > settings.captured_to - as_datetime(
            settings.rebuild_start
        )

    def _void_bets(self) -> DataFrame:
        inputs = self.inputs
        voided = inputs.void_bets()
        offset_hours = inputs.settings.feed_offset_hours
        return activity.map_void_bets_to_wallets(
            voided, inputs["members"], inputs.catalog, offset_hours
        )

    def _attributed(self, bets: DataFrame) -> DataFrame:
        inputs = self.inputs
        return activity.attribute_bets(
            bets, inputs["members"], inputs.catalog, self.wallets
        )
