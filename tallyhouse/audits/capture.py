"""Audits of the one-off capture of wallet balances, the baseline for all later balances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    isnotnull,
    max_by,
    size,
    struct,
    to_date,
    when,
)

from tallyhouse.audits.replay import with_bet_effect
from tallyhouse.functions.clock import abs_diff_micros
from tallyhouse.functions.money import cast_to_total, coalesce_zero, total
from tallyhouse.operators.activity import transfers_since_capture
from tallyhouse.operators.catalog import Catalog
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import Sequences, previous_non_null, running_sum
from tallyhouse.operators.wallets import collect_member_products
from tallyhouse.schemas import WALLET_KEY_COLUMNS
from tallyhouse.session import materialize


def compute_wallet_coverage(snapshot: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each member's captured products and the live products missing from the capture."""
    return collect_member_products(snapshot).select(
        "member_id",
        "product_ids",
        size("product_ids").cast("long").alias("product_count"),
        array_except(catalog.live_ids(), "product_ids").alias("missing_product_ids"),
        "first_captured_at",
    )


def find_snapshot_conflicts(snapshot: DataFrame) -> DataFrame:
    """Find wallets with multiple readings and classify them as exact duplicates or conflicts."""
    row_counts = snapshot.groupBy(*WALLET_KEY_COLUMNS).agg(
        count("*").alias("row_count")
    )
    kind_expr = """CASE
        WHEN id_count > 1 THEN 'several_ids'
        WHEN distinct_rows > 1 THEN 'changed_row'
        ELSE 'repeated_row'
    END AS kind"""
    # Distinct counts are expensive, so compute them only for the few duplicated wallet keys.
    return (
        skew_join(snapshot, row_counts.filter("row_count > 1"), WALLET_KEY_COLUMNS)
        .groupBy(*WALLET_KEY_COLUMNS, "row_count")
        .agg(
            count_distinct(struct(*snapshot.columns)).alias("distinct_rows"),
            count_distinct("wallet_id").alias("id_count"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
        )
        .selectExpr(
            *WALLET_KEY_COLUMNS,
            "row_count",
            "distinct_rows",
            "id_count",
            kind_expr,
            "min_balance",
            "max_balance",
        )
    )


def check_shared_wallets(latest_readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Compare each sharing product's reading with that of its configured primary wallet."""
    product_id = explode(array("product_id", "shares_with")).alias("product_id")
    products = catalog.sharing_products.select(product_id)
    latest_readings = materialize(
        latest_readings.join(products, "product_id", "left_semi")
    )
    sharing_readings = latest_readings.join(catalog.sharing_products, "product_id")
    primary_readings = latest_readings.selectExpr(
        "member_id",
        "product_id AS shares_with",
        "balance AS primary_balance",
        "captured_at AS primary_captured_at",
    )
    status = expr("""CASE
            WHEN primary_captured_at IS NULL THEN 'no_primary'
            WHEN balance = primary_balance THEN 'same'
            WHEN balance != primary_balance THEN 'differs'
            ELSE 'unknown'
        END""")
    return sharing_readings.join(
        primary_readings, ["member_id", "shares_with"], "left"
    ).select(
        *WALLET_KEY_COLUMNS,
        col("shares_with").alias("primary_product_id"),
        "balance",
        "primary_balance",
        abs_diff_micros(col("captured_at"), col("primary_captured_at")).alias(
            "apart_micros"
        ),
        status.alias("status"),
    )


def shared_wallet_activity(
    bets: DataFrame, transfers: DataFrame, wallets: DataFrame, catalog: Catalog
) -> DataFrame:
    """Summarize activity moved to the shared wallet or dropped, per member and sharing product.

    ``bets`` are the attributed bets since the capture. Bets on the product's games are applied to
    the shared wallet, but transfers that reference the product are not applied to any wallet. The
    shared wallet's reading already includes pre-capture transfers, so its balance is off by
    ``dropped_change``, the sum of the transfers since the capture.
    """
    sharing_products = catalog.sharing_products.selectExpr(
        "product_id AS sharer", "shares_with"
    )
    games = catalog.provider_of_game.withColumnRenamed("product_id", "sharer")
    moved_bets = with_bet_effect(bets).join(
        catalog.as_lookup(games.join(sharing_products, "sharer")), "game_type"
    )
    sharing_transfers = transfers.withColumnRenamed("product_id", "sharer").join(
        sharing_products, "sharer"
    )
    dropped_transfers = transfers_since_capture(
        sharing_transfers.withColumn("product_id", col("shares_with")), wallets
    )
    return (
        union_by_name(moved_bets, dropped_transfers)
        .groupBy("member_id", "sharer", "shares_with")
        .agg(
            count("bet_id").alias("moved_bets"),
            total("effect").alias("moved_change"),
            count("entry_id").alias("dropped_transfers"),
            total("wallet_change").alias("dropped_change"),
        )
        .withColumnsRenamed(
            {"sharer": "product_id", "shares_with": "primary_product_id"}
        )
    )


def correction_audit(raw_readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the balance of each wallet's latest reading before and after each correction.

    The balance is a base plus the running sum of ``add_amount``. The base starts as the reading. A
    ``set_to`` correction resets it to a value that offsets the earlier additions.
    """
    add_amount = coalesce_zero("add_amount")
    added_before = col("added_so_far") - add_amount
    new_base = col("set_to") - added_before
    running_totals = (
        Sequences.split(
            corrections.drop("reason"), WALLET_KEY_COLUMNS, ["correction_id"]
        )
        .accumulate(added_so_far=running_sum(add_amount))
        .accumulate(base=previous_non_null(new_base))
        .to_frame()
    )
    reading_stats = raw_readings.groupBy(*WALLET_KEY_COLUMNS).agg(
        count("*").alias("readings"),
        max_by("balance", struct("captured_at", "wallet_id")).alias("reading"),
    )

    def null_if_unmatched(balance: Column) -> Column:
        return cast_to_total(when(isnotnull("readings"), balance))

    return skew_join(running_totals, reading_stats, WALLET_KEY_COLUMNS, "left").select(
        "correction_id",
        *WALLET_KEY_COLUMNS,
        coalesce_zero("readings").alias("readings_hit"),
        null_if_unmatched(coalesce("base", "reading") + added_before).alias(
            "balance_before"
        ),
        null_if_unmatched(
            coalesce(new_base, "base", "reading") + col("added_so_far")
        ).alias("balance_after"),
    )


def find_stakes_open_past_cutoff(late_bets: DataFrame) -> DataFrame:
    """Summarize bets placed at or before the capture but paid out after the rebuild cutoff.

    No job credits their stakes back. ``safe_cutoff`` is the earliest cutoff that includes them all.
    """
    return (
        late_bets.filter("bet_time <= captured_at")
        .groupBy(*WALLET_KEY_COLUMNS)
        .agg(
            count("*").alias("bet_count"),
            total("stake").alias("stake_total"),
            date_add(to_date(F.max("payout_time")), 1).alias("safe_cutoff"),
        )
    )
