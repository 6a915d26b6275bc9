"""Data quality checks for input the balance jobs would drop, double-count, misread or get late."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.clock import DAY, HOUR, interval
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.functions.text import normalize_text
from tallyhouse.inputs import Inputs
from tallyhouse.operators.activity import with_member_id
from tallyhouse.operators.catalog import Catalog
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.schemas import TIME


def run_input_checks(inputs: Inputs) -> DataFrame:
    """Count ``failed_rows`` and ``total_rows`` for each table and check.

    Rows are pre-aggregated by member and check result before the join to members, so the largest
    tables are never shuffled for that join.
    """
    members = inputs["members"]
    game_lookup = inputs.catalog.wallet_of_game
    member_names = members.select("member_id", "member_name")
    bet_counts = _count_by(
        inputs["bets"].join(game_lookup, "game_type", "left"),
        "player_name",
        "product_id IS NULL AS unmapped_game",
        "(bet_time <= payout_time) IS NOT TRUE AS bad_times",
        "stake IS NULL OR net_amount IS NULL AS null_money",
    )
    ledger_counts = _count_by(
        inputs["account_log"], "member_id", "added_at IS NULL AS null_time"
    )
    snapshot_counts = _count_by(inputs["wallet_snapshot"], "product_id")
    summary_counts = _count_by(
        inputs["daily_summary"].join(game_lookup, "game_type", "left"),
        "member_id",
        "product_id IS NULL AS unmapped_game",
    )
    counts_by_table = {
        "bets": with_member_id(bet_counts, members, "left").selectExpr(
            "count",
            "member_id IS NULL AS unknown_player",
            "unmapped_game",
            "bad_times",
            "null_money",
        ),
        "account_log": ledger_counts.join(member_names, "member_id", "left").selectExpr(
            "count", "member_name IS NULL AS unknown_member", "null_time"
        ),
        "wallet_snapshot": snapshot_counts.join(
            inputs["products"], "product_id", "left"
        ).selectExpr("count", "product_name IS NULL AS unknown_product"),
        "daily_summary": summary_counts.join(
            member_names, "member_id", "left"
        ).selectExpr("count", "member_name IS NULL AS unknown_member", "unmapped_game"),
    }
    id_columns = {
        "bets": "bet_id",
        "account_log": "entry_id",
        "wallet_snapshot": "wallet_id",
    }
    return union_by_name(
        *(
            _count_flagged_rows(table, counts)
            for table, counts in counts_by_table.items()
        ),
        *(
            _count_duplicate_ids(table, inputs[table], column)
            for table, column in id_columns.items()
        ),
    )


def normalize_bets(bets: DataFrame) -> DataFrame:
    """Map bets to house revenue for ``find_unmapped_game_types`` and ``summarize_late_arrivals``."""
    return _dated("bets", bets, "to_date(payout_time)", "-net_amount", "game_type")


def normalize_summary(summary: DataFrame) -> DataFrame:
    """Map summary rows to the output schema of ``normalize_bets``."""
    return _dated(
        "daily_summary", summary, "summary_date", "house_revenue", "game_type"
    )


def normalize_ledger(ledger: DataFrame) -> DataFrame:
    """Map ledger entries to the output schema of ``normalize_bets``, without ``game_type``."""
    return _dated("account_log", ledger, "to_date(added_at)", "amount")


def find_unmapped_game_types(activity: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the game types that map to no wallet, with their unbooked revenue."""
    return (
        activity.filter("game_type IS NOT NULL")
        .join(catalog.wallet_of_game, "game_type", "left_anti")
        .groupBy("source_table", "game_type")
        .agg(
            count("*").alias("row_count"),
            total("amount").alias("house_win"),
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
        )
    )


def find_unmatched_players(bets: DataFrame, members: DataFrame) -> DataFrame:
    """Return player names that match no member, with a suggested match by normalized name."""
    player_totals = (
        bets.filter("player_name IS NOT NULL")
        .groupBy("player_name")
        .agg(
            count("*").alias("bet_count"),
            total("stake").alias("stake_total"),
            total("net_amount").alias("net_total"),
        )
    )
    suggestions = members.selectExpr("member_name", "member_id AS suggested_member_id")
    return (
        with_member_id(player_totals, members, "left_anti")
        .join(suggestions, normalize_text("player_name") == col("member_name"), "left")
        .drop("member_name")
    )


def summarize_late_arrivals(activity: DataFrame, run_hour: int) -> DataFrame:
    """Count rows loaded too late for the next morning's run and its rerun, per source and day."""
    delay = col("loaded_at") - col("activity_date").cast(TIME)
    missed_daily = delay >= interval(DAY + run_hour * HOUR)
    missed_rerun = delay >= interval(2 * DAY + run_hour * HOUR)
    return (
        activity.filter("activity_date IS NOT NULL")
        .groupBy("source_table", "activity_date")
        .agg(
            count("*").alias("row_count"),
            count_if(missed_daily).alias("missed_daily"),
            count_if(missed_rerun).alias("missed_rerun"),
            total(F.abs("amount"), missed_rerun).alias("missed_amount"),
            F.max("loaded_at").alias("complete_at"),
        )
    )


def _dated(
    table: str, df: DataFrame, date_expr: str, amount_expr: str, *extra_columns: str
) -> DataFrame:
    return df.selectExpr(
        f"'{table}' AS source_table",
        f"{date_expr} AS activity_date",
        f"{amount_expr} AS amount",
        "loaded_at",
        *extra_columns,
    )


def _count_by(df: DataFrame, *expressions: str) -> DataFrame:
    return df.groupBy(*map(expr, expressions)).count()


def _count_flagged_rows(table: str, counts: DataFrame) -> DataFrame:
    """Count failures for each boolean column of ``counts``, weighting each row by ``count``."""
    failure_counts = {
        name: F.sum(when(col(name), col("count")))
        for name in counts.drop("count").columns
    }
    return _aggregate_checks(table, counts, failure_counts, F.sum("count"))


def _count_duplicate_ids(table: str, df: DataFrame, id_column: str) -> DataFrame:
    duplicate_count = count("*") - count_distinct(id_column)
    return _aggregate_checks(table, df, {"repeated_id": duplicate_count}, count("*"))


def _aggregate_checks(
    table: str, df: DataFrame, failure_counts: Mapping[str, Column], total_rows: Column
) -> DataFrame:
    check_results = [
        struct(
            lit(name).alias("check_name"),
            coalesce_zero(failed_rows).alias("failed_rows"),
        )
        for name, failed_rows in failure_counts.items()
    ]
    aggregated = df.agg(
        array(*check_results).alias("outcomes"),
        coalesce_zero(total_rows).alias("total_rows"),
    )
    return aggregated.select(
        lit(table).alias("table_name"), inline("outcomes"), "total_rows"
    )
