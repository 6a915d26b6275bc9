"""Negative balance audits. Wallets cannot be overdrawn, so a negative means missing or bad data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_sub,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.audits.ledger import find_ledger_gaps_for_members
from tallyhouse.functions.clock import in_time_range
from tallyhouse.functions.ids import isin_ids
from tallyhouse.functions.money import cast_to_total, coalesce_zero, total
from tallyhouse.operators.balances import attach_deltas
from tallyhouse.operators.catalog import Catalog
from tallyhouse.operators.grouping import top_n_rows
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import Sequences, running_row_number
from tallyhouse.schemas import WALLET_KEY_COLUMNS
from tallyhouse.session import materialize

WORST_FIRST_ORDER = ["closing", *WALLET_KEY_COLUMNS]
WATCHLIST_COLUMNS = [
    *WALLET_KEY_COLUMNS,
    "wallet_key",
    "opening",
    "change_total",
    "closing",
]
# SQL filter for each watchlist reason, applied to wallets with a negative closing balance.
REASON_FILTERS = {"newly": "opening >= 0", "active": "change_total != 0"}


@dataclass(frozen=True)
class Watchlist:
    """Selection criteria for a list of negative wallets to investigate.

    Attributes:
        name: Name the watchlist is stored under.
        reason: A key of ``REASON_FILTERS``.
        excluded: Product ids to exclude before the limit is applied.
        without_exempt: Whether to also exclude products that pay unrecorded prizes.
        limit: Maximum number of wallets to keep, most negative first; unlimited by default.
    """

    name: str
    reason: str
    excluded: Sequence[int] = ()
    without_exempt: bool = False
    limit: int | None = None

    def __post_init__(self):
        if self.reason not in REASON_FILTERS:
            raise ValueError(
                f"the reason of a watchlist is one of {', '.join(REASON_FILTERS)}"
            )

    def takes(self) -> Column:
        """Return this watchlist's filter for negative wallets joined to the exempt products."""
        condition = expr(REASON_FILTERS[self.reason]) & ~isin_ids(
            "product_id", self.excluded
        )
        return condition & isnull("audit_exempt") if self.without_exempt else condition


STANDARD_WATCHLISTS = (
    Watchlist("newly_negative", "newly"),
    Watchlist("active_negative", "active", without_exempt=True, limit=100),
)


def filter_newly_negative(snapshot: DataFrame) -> DataFrame:
    """Return the wallets that opened at zero or more and closed below zero."""
    return snapshot.filter("opening >= 0 AND closing < 0")


def without_exempt(snapshot: DataFrame, catalog: Catalog) -> DataFrame:
    """Exclude products where negative balances are expected because of unrecorded prizes."""
    return snapshot.join(catalog.exempt_products, "product_id", "left_anti")


def rank_newly_negative_wallets(snapshot: DataFrame) -> DataFrame:
    """Rank all wallets that turned negative in a snapshot, most negative first."""
    wallets = filter_newly_negative(snapshot).select(
        "snapshot_date", *WATCHLIST_COLUMNS
    )
    return _with_worst_rank(wallets, ["snapshot_date"]).drop("snapshot_date")


def rank_active_negative_wallets(snapshot: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most negative wallets among those with a non-zero change."""
    wallets = snapshot.filter("change_total != 0 AND closing < 0").select(
        *WATCHLIST_COLUMNS
    )
    return top_n_rows(wallets, WORST_FIRST_ORDER, limit, "worst_rank")


def watchlists(
    snapshots: DataFrame, specs: Sequence[Watchlist], catalog: Catalog
) -> DataFrame:
    """Build each watchlist per snapshot, most negative first, with its size before the limit."""
    if len({spec.name for spec in specs}) < max(len(specs), 1):
        raise ValueError("there must be at least one watchlist, and no name twice")

    def build_membership(spec: Watchlist) -> Column:
        fields = lit(spec.name).alias("list_name"), lit(spec.limit).cast("long").alias(
            "most"
        )
        return when(spec.takes(), struct(*fields))

    keys = ["snapshot_date", "list_name"]
    negative_wallets = snapshots.filter("closing < 0").join(
        catalog.exempt_products, "product_id", "left"
    )
    memberships = inline(array_compact(array(*map(build_membership, specs))))
    qualifying = negative_wallets.select(
        "snapshot_date", *WATCHLIST_COLUMNS, memberships
    )
    ranked = _with_worst_rank(qualifying, keys)
    qualifying_counts = ranked.groupBy(*keys).agg(count("*").alias("qualifying_count"))
    top_ranked = ranked.filter("most IS NULL OR worst_rank <= most").drop("most")
    return skew_join(top_ranked, qualifying_counts, keys)


def build_negative_wallet_report(
    snapshot: DataFrame,
    deltas: DataFrame,
    bets: DataFrame,
    ledger: DataFrame,
    day: date,
) -> DataFrame:
    """Report every source's totals for ``day`` for each wallet that turned negative that day.

    ``deltas`` and the wallet ``bets`` must already be filtered to ``day``. If the summary and bets
    disagree, the summary is suspect; a gap in the member's ledger suggests a missing transfer.
    """
    negative_wallets = materialize(
        filter_newly_negative(snapshot).select(
            *WALLET_KEY_COLUMNS, "opening", "closing"
        )
    )
    changes = deltas.select(
        *WALLET_KEY_COLUMNS,
        col("game_change").alias("summary_change"),
        cast_to_total(expr("inflow + outflow")).alias("transfer_change"),
    )
    bet_totals = bets.groupBy(*WALLET_KEY_COLUMNS).agg(
        count("*").alias("bet_count"), total("net_amount").alias("bet_change")
    )
    gap_totals = (
        find_ledger_gaps_for_members(negative_wallets, ledger)
        .filter(in_time_range("added_at", day))
        .groupBy("member_id")
        .agg(count("*").alias("gap_count"), total("missing_amount").alias("gap_amount"))
    )
    return (
        attach_deltas(negative_wallets, changes, bet_totals)
        .join(gap_totals, "member_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("gap_count", "gap_amount")}
        )
    )


def find_negative_streaks(snapshots: DataFrame, end_date: date) -> DataFrame:
    """Return each streak of consecutive snapshots in which a wallet closed below zero."""
    # Gaps and islands: date minus row number is constant per streak (one row per wallet per day).
    row_number = F.row_number().over(
        Window.partitionBy(*WALLET_KEY_COLUMNS).orderBy("snapshot_date")
    )
    return (
        snapshots.filter("closing < 0")
        .withColumn("spell", date_sub("snapshot_date", row_number))
        .groupBy(*WALLET_KEY_COLUMNS, "spell")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.min("closing").alias("lowest_closing"),
            (F.max("snapshot_date") == end_date).alias("still_open"),
        )
        .drop("spell")
    )


def _with_worst_rank(wallets: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``worst_rank`` per group. Groups are few and large, so all are split into chunks."""
    sequences = Sequences.split(wallets, keys, WORST_FIRST_ORDER)
    return sequences.accumulate(worst_rank=running_row_number()).to_frame()
