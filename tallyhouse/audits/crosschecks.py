"""Reconciliation checks that compare the same amounts across two sources."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    isnotnull,
    lit,
    to_date,
)

from tallyhouse.functions.money import cast_to_total, coalesce_zero, total
from tallyhouse.functions.text import lower_case
from tallyhouse.operators.activity import (
    normalize_provider_feed,
    with_member_id,
    with_member_name,
)
from tallyhouse.operators.catalog import Catalog
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.schemas import WALLET_KEY_COLUMNS

# A day's activity is applied to the next day's snapshot, if the wallet is tracked by then.
_IS_TRACKED = "(first_date <= date_add(activity_date, 1)) IS TRUE"


def orphan_activity(
    deltas: DataFrame, wallets: DataFrame, members: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the daily deltas that match none of the tracked ``wallets``, each with a reason."""
    member_first_dates = wallets.groupBy("member_id").agg(
        F.min("first_date").alias("first_date")
    )
    reason = f"""CASE
        WHEN shares_with IS NOT NULL THEN 'shared_product'
        WHEN member_name IS NULL THEN 'unknown_member'
        WHEN NOT {_IS_TRACKED} THEN 'untracked_member'
        ELSE 'missing_product'
    END AS reason"""
    orphans = (
        deltas.join(
            wallets.select(*WALLET_KEY_COLUMNS, "first_date"),
            WALLET_KEY_COLUMNS,
            "left",
        )
        .filter(f"NOT {_IS_TRACKED}")
        .drop("first_date")
    )
    return (
        with_member_name(orphans, members)
        .join(member_first_dates, "member_id", "left")
        .join(catalog.sharing_products, "product_id", "left")
        .selectExpr("activity_date", *WALLET_KEY_COLUMNS, "change_total", reason)
    )


def compute_control_totals(
    movements: DataFrame, wallets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Split each day's movements into applied, unmapped and no-wallet totals.

    The result covers every activity date from ``start_date`` to ``end_date`` inclusive, so a day
    on which a source delivered no data shows as zero instead of going unnoticed.
    """
    wallet_totals = movements.groupBy("activity_date", "kind", *WALLET_KEY_COLUMNS).agg(
        count("*").alias("row_count"), F.sum("wallet_change").alias("change")
    )
    date_spine = (
        movements.sparkSession.range(
            0, (end_date - start_date).days + 1, numPartitions=1
        )
        .select(date_add(lit(start_date), col("id").cast("int")).alias("activity_date"))
        .withColumn("kind", explode(lit(["game", "transfer"])))
    )
    is_mapped = isnotnull("product_id")
    is_tracked = expr(_IS_TRACKED)
    return (
        union_by_name(
            wallet_totals.join(
                wallets.select(*WALLET_KEY_COLUMNS, "first_date"),
                WALLET_KEY_COLUMNS,
                "left",
            ),
            date_spine,
        )
        .groupBy("activity_date", "kind")
        .agg(
            coalesce_zero(F.sum("row_count")).alias("row_count"),
            total("change").alias("total_change"),
            total("change", is_tracked).alias("applied"),
            total("change", ~is_mapped).alias("unmapped"),
            total("change", is_mapped & ~is_tracked).alias("no_wallet"),
        )
    )


def summary_vs_bets(
    summary: DataFrame, bets: DataFrame, members: DataFrame
) -> DataFrame:
    """Return revenue mismatches between the summary and the bets, by day, member and game type."""
    keys = ["activity_date", "member_id", "game_type"]
    bet_revenue = bets.groupBy(
        to_date("payout_time").alias("activity_date"), "player_name", "game_type"
    ).agg((-total("net_amount")).alias("bet_revenue"))
    summary_revenue = summary.select(
        col("summary_date").alias("activity_date"),
        "member_id",
        "game_type",
        coalesce_zero("house_revenue").alias("summary_revenue"),
    )
    difference = cast_to_total(
        coalesce_zero("summary_revenue") - coalesce_zero("bet_revenue")
    )
    return (
        union_by_name(summary_revenue, with_member_id(bet_revenue, members))
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            *(
                cast_to_total(F.sum(name)).alias(name)
                for name in ("summary_revenue", "bet_revenue")
            )
        )
        .withColumn("difference", difference)
        .filter("difference != 0")
    )


def compare_feed_to_bets(
    feed: DataFrame, bets: DataFrame, catalog: Catalog, offset_hours: int
) -> DataFrame:
    """Return the bets whose versions differ between the sports provider's feed and the platform.

    Void bets are excluded, since the platform is known not to record them.
    """
    version_columns = ["bet_id", "player_name", "payout_time", "stake", "net_amount"]
    sport_games = catalog.as_lookup(
        catalog.wallet_of_game.join(
            catalog.refunding_products, "product_id", "left_semi"
        )
    )
    feed_bets = normalize_provider_feed(
        feed.filter("is_settled AND net_amount != 0"), offset_hours
    )
    platform_bets = bets.join(sport_games, "game_type", "left_semi").withColumn(
        "player_name", lower_case("player_name")
    )
    versions = (
        feed_bets.selectExpr(*version_columns, "true AS from_feed")
        .unionByName(platform_bets.selectExpr(*version_columns, "false AS from_feed"))
        .groupBy(*version_columns)
        .agg(
            F.max("from_feed").alias("in_feed"), (~F.min("from_feed")).alias("in_bets")
        )
    )
    in_feed = col("in_feed")
    in_bets = col("in_bets")
    net_difference = cast_to_total(
        total("net_amount", in_bets) - total("net_amount", in_feed)
    )
    status = """CASE
        WHEN platform_versions = 0 THEN 'missing_in_bets'
        WHEN feed_versions = 0 THEN 'missing_in_feed'
        ELSE 'differs'
    END AS status"""
    return (
        versions.groupBy("bet_id")
        .agg(
            bool_and(in_feed & in_bets).alias("agreed"),
            count_if(in_feed).alias("feed_versions"),
            count_if(in_bets).alias("platform_versions"),
            net_difference.alias("net_difference"),
        )
        .filter("NOT agreed")
        .selectExpr(
            "bet_id", status, "feed_versions", "platform_versions", "net_difference"
        )
    )


def find_balance_drift(rebuilt: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the wallets whose rebuilt and daily closing balances differ for the same date."""
    status = """CASE
        WHEN in_daily IS NULL THEN 'only_rebuilt'
        WHEN in_rebuilt IS NULL THEN 'only_daily'
        ELSE 'differs'
    END"""
    join_sides = [
        df.selectExpr(
            *WALLET_KEY_COLUMNS, f"closing AS {source}_closing", f"true AS in_{source}"
        )
        for source, df in (("rebuilt", rebuilt), ("daily", daily))
    ]
    return (
        join_sides[0]
        .join(join_sides[1], WALLET_KEY_COLUMNS, "full")
        .filter("(rebuilt_closing = daily_closing) IS NOT TRUE")
        .select(
            *WALLET_KEY_COLUMNS,
            expr(status).alias("status"),
            "rebuilt_closing",
            "daily_closing",
            cast_to_total(expr("daily_closing - rebuilt_closing")).alias("drift"),
        )
    )
