"""Apply deltas to wallet balances. A snapshot dated T includes all activity before T."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    to_date,
    when,
)

from tallyhouse.functions.clock import DAY, end_of_previous_day
from tallyhouse.functions.money import cast_to_total, coalesce_zero, total
from tallyhouse.operators.catalog import Catalog
from tallyhouse.operators.wallets import find_new_members, create_empty_wallets
from tallyhouse.schemas import TIME, WALLET_KEY_COLUMNS


def attach_deltas(wallets: DataFrame, *deltas: DataFrame) -> DataFrame:
    """Left join ``deltas`` to wallets, filling nulls with zero. Unmatched deltas are dropped."""
    measures = [
        name
        for delta in deltas
        for name in delta.columns
        if name not in WALLET_KEY_COLUMNS
    ]
    for delta in deltas:
        wallets = wallets.join(delta, WALLET_KEY_COLUMNS, "left")
    return wallets.withColumns({name: coalesce_zero(name) for name in measures})


def rebuilt_balance_columns(
    count_once: bool = False, carry_refunds: bool = False
) -> dict[str, Column]:
    """Build the ``opening``, ``change_total`` and ``closing`` expressions from the rebuild terms.

    The defaults reproduce the platform's legacy figures, including two known bugs: the net amount
    of a bet placed exactly at capture time is double-counted, and refunds are added to the opening
    balance but not the closing one. ``count_once`` and ``carry_refunds`` fix these, respectively.
    """
    change = expr("straddle_change + later_change + net_transfer")
    if count_once:
        change -= col("counted_twice")
    opening = expr("balance + refund")
    closing = (opening if carry_refunds else col("balance")) + change
    return {
        "opening": cast_to_total(opening),
        "change_total": cast_to_total(change),
        "closing": cast_to_total(closing),
    }


def to_snapshot(balances: DataFrame, snapshot_date: Column) -> DataFrame:
    """Project wallet balances to the snapshot schema, adding ``snapshot_date`` and ``as_of``."""
    return balances.select(
        snapshot_date.alias("snapshot_date"),
        *WALLET_KEY_COLUMNS,
        "wallet_key",
        "captured_at",
        *(
            cast_to_total(col(name)).alias(name)
            for name in ("opening", "change_total", "closing")
        ),
        end_of_previous_day(snapshot_date).alias("as_of"),
    )


def rebuild_from_daily_deltas(wallets: DataFrame, deltas: DataFrame) -> DataFrame:
    """Rebuild each wallet's balance by adding its daily deltas from the capture date onward.

    This needs no bet-level data, but double-counts activity from earlier on the capture date.
    """
    openings = wallets.selectExpr(
        *WALLET_KEY_COLUMNS,
        "to_date(captured_at) AS capture_date",
        "balance AS opening",
    )
    since_capture = expr("activity_date >= capture_date")
    change = total("change_total", since_capture)
    opening = col("opening")
    return (
        openings.join(deltas, WALLET_KEY_COLUMNS, "left")
        .groupBy(*openings.columns)
        .agg(
            change.alias("change_total"),
            cast_to_total(opening + change).alias("closing"),
            cast_to_total(opening + total("change_by_bet", since_capture)).alias(
                "closing_by_bet"
            ),
        )
    )


def new_member_wallets(
    previous_snapshot: DataFrame,
    members: DataFrame,
    catalog: Catalog,
    first: date,
    last: date,
) -> DataFrame:
    """Create empty wallets for new members, effective from the snapshot after registration."""
    new_members = find_new_members(members, previous_snapshot, first - DAY, last)
    new_wallets = create_empty_wallets(
        new_members.withColumn("captured_at", col("reg_date").cast(TIME)), catalog
    )
    return new_wallets.withColumn("first_date", date_add(to_date("captured_at"), 1))


def tracked_wallets(
    previous_snapshot: DataFrame, new_wallets: DataFrame, first: date
) -> DataFrame:
    """Union the previous snapshot's wallets with new ones, for snapshots from ``first`` onward.

    ``first_date`` is the date of a wallet's first snapshot, and ``balance`` its opening balance.
    """
    existing_wallets = previous_snapshot.select(
        *WALLET_KEY_COLUMNS,
        "captured_at",
        cast_to_total(coalesce_zero("closing")).alias("balance"),
        lit(first).alias("first_date"),
    )
    return existing_wallets.unionByName(new_wallets)


def roll_forward(
    wallets: DataFrame, deltas: DataFrame, catalog: Catalog, day: date
) -> DataFrame:
    """Build the snapshot for ``day`` from its tracked wallets and the previous day's deltas."""
    joined = _join_changes(wallets, deltas).withColumn(
        "change_total", coalesce_zero("change")
    )
    balances = joined.join(catalog.key_of_product, "product_id", "left").selectExpr(
        "*", "balance AS opening", "balance + change_total AS closing"
    )
    return to_snapshot(balances, lit(day))


def roll_forward_range(
    wallets: DataFrame, deltas: DataFrame, catalog: Catalog, last: date
) -> DataFrame:
    """Build all snapshots through ``last`` in one pass, equivalent to rolling forward daily.

    Most wallets are inactive on most days, so the running sum covers only days with a change. Each
    of those rows is then forward-filled up to the next change, so the dense result is never
    shuffled. A wallet's window partition has at most one row per day.
    """
    wallet_changes = _join_changes(wallets, deltas)
    wallet_window = Window.partitionBy(*WALLET_KEY_COLUMNS).orderBy("changed_on")
    running_window = wallet_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_first = row_number().over(wallet_window) == 1
    intervals = wallet_changes.withColumns(
        {
            "running_change": F.sum("change").over(running_window),
            "since": when(is_first, col("first_date")).otherwise(col("changed_on")),
            "until": coalesce(
                date_sub(lead("changed_on").over(wallet_window), 1), lit(last)
            ),
        }
    ).join(catalog.key_of_product, "product_id", "left")
    balances = intervals.withColumn(
        "day", explode(sequence("since", "until"))
    ).selectExpr(
        "*",
        "IF(day = changed_on, change, 0) AS change_total",
        "balance + IF(day >= changed_on, running_change, 0) AS closing",
    )
    return to_snapshot(
        balances.withColumn("opening", expr("closing - change_total")), col("day")
    )


def _join_changes(wallets: DataFrame, deltas: DataFrame) -> DataFrame:
    """Left join each wallet to every ``change`` from its first snapshot onward.

    Matching the product with a range predicate leaves the member as the only equi-join key, so
    wallets bucketed by member are not shuffled. A member has at most one change per product and day.
    """
    changes = deltas.selectExpr(
        "member_id AS changed_member",
        "product_id AS changed_product",
        "date_add(activity_date, 1) AS changed_on",
        "change_total AS change",
    )
    join_condition = """member_id = changed_member AND changed_on >= first_date
        AND product_id >= changed_product AND product_id <= changed_product"""
    return wallets.join(changes, expr(join_condition), "left").drop(
        "changed_member", "changed_product"
    )
