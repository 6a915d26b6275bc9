"""Liability, settlement and exposure aggregates per game provider."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    to_date,
    trunc,
)

from tallyhouse.functions.clock import (
    HOUR,
    MICROSECOND,
    floor_time,
    instant,
    interval,
    month_key,
)
from tallyhouse.functions.money import cast_to_total, total
from tallyhouse.operators.catalog import Catalog


def compute_product_liability(snapshots: DataFrame) -> DataFrame:
    """Aggregate positive and negative member balances per day and product."""
    is_overdrawn = expr("closing < 0")
    return snapshots.groupBy("snapshot_date", "product_id").agg(
        count("*").alias("wallet_count"),
        count_if(expr("change_total != 0")).alias("active_count"),
        count_if(is_overdrawn).alias("negative_count"),
        total("opening", expr("opening > 0")).alias("positive_opening"),
        total("closing", expr("closing > 0")).alias("positive_closing"),
        total("closing", is_overdrawn).alias("negative_closing"),
        total("change_total").alias("net_change"),
    )


def provider_settlement(bets: DataFrame, catalog: Catalog) -> DataFrame:
    """Aggregate stakes, house win and players per month and provider, with ``all`` subtotals."""
    month = trunc(to_date("payout_time"), "month").alias("month")
    provider = coalesce(col("product_id").cast("string"), lit("unmapped"))
    # Pre-aggregate per player, because the cube expands each input row into four.
    player_totals = (
        bets.filter("payout_time IS NOT NULL")
        .join(catalog.provider_of_game, "game_type", "left")
        .groupBy(month, "product_id", "player_name")
        .agg(
            count("*").alias("bets"),
            F.sum("stake").alias("stake"),
            F.sum("net_amount").alias("net_amount"),
        )
        .withColumns({"payout_month": month_key("month"), "provider": provider})
    )
    return (
        player_totals.cube("payout_month", "provider")
        .agg(
            F.sum("bets").alias("bet_count"),
            count_distinct("player_name").alias("player_count"),
            total("stake").alias("stake_total"),
            (-total("net_amount")).alias("house_win"),
        )
        .fillna("all")
    )


def compute_open_stake_exposure(
    bets: DataFrame, catalog: Catalog, start_date: date, end_date: date
) -> DataFrame:
    """Compute open bets per wallet product at each hour from ``start_date`` to ``end_date``.

    Each bet emits one delta when it opens and one when it closes, regardless of its duration. The
    running sum of those deltas has at most one row per product and hour.
    """
    one_hour = interval(HOUR)
    open_hour = (
        floor_time(
            greatest("bet_time", instant(start_date)) - interval(MICROSECOND), HOUR
        )
        + one_hour
    )
    close_hour = floor_time(least("payout_time", instant(end_date)), HOUR) + one_hour
    deltas = (
        bets.filter(
            (col("bet_time") <= instant(end_date))
            & (col("payout_time") >= instant(start_date))
        )
        .withColumns({"opens": open_hour, "closes": close_hour})
        .filter("opens < closes")
        .join(catalog.wallet_of_game, "game_type")
        .selectExpr(
            "product_id",
            "stack(2, opens, 1, stake, closes, -1, -stake) AS (since, bets, stake)",
        )
        .groupBy("product_id", "since")
        .agg(F.sum("bets").alias("bets"), total("stake").alias("stake"))
    )
    product_window = Window.partitionBy("product_id").orderBy("since")
    running_totals = deltas.withColumns(
        {
            "open_bets": F.sum("bets").over(product_window),
            "open_stake": cast_to_total(F.sum("stake").over(product_window)),
            "until": lead("since").over(product_window) - one_hour,
        }
    )
    return running_totals.filter("open_bets > 0").select(
        explode(sequence("since", "until", one_hour)).alias("hour_mark"),
        "product_id",
        "open_bets",
        "open_stake",
    )
