"""Compare members' cash flow with their losses.

The *gap* is net deposits minus house win. A large negative gap means that a member lost or
withdrew money that was not deposited during the period, which warrants review.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    when,
)

from tallyhouse.functions.labels import CASH_KINDS, classify_cash_kind
from tallyhouse.functions.money import cast_to_total, total
from tallyhouse.functions.text import lower_case
from tallyhouse.operators.activity import with_member_name
from tallyhouse.operators.grouping import union_and_sum, top_n_per_group
from tallyhouse.schemas import GAP_REPORT

GAP_ORDER = ["gap", "member_id"]


def cash_entries(ledger: DataFrame) -> DataFrame:
    """Return the ledger's timestamped deposits, withdrawals and bonuses, classified by ``kind``."""
    kind = classify_cash_kind(col("label"), col("amount"))
    classified = ledger.withColumn("label", lower_case("entry_type")).withColumn(
        "kind", kind
    )
    return classified.drop("label").filter("kind IS NOT NULL AND added_at IS NOT NULL")


def total_of_kind(kind: str) -> Column:
    """Return the sum of ``amount`` over rows of the given ``kind``, aliased to that kind."""
    return total("amount", col("kind") == kind).alias(kind)


def with_gap(df: DataFrame) -> DataFrame:
    """Add ``net_deposit`` and ``gap``. Withdrawals are negative, so they are added."""
    net_deposit = expr("deposit + withdrawal")
    return df.withColumns(
        {
            "net_deposit": cast_to_total(net_deposit),
            "gap": cast_to_total(net_deposit - col("house_win")),
        }
    )


def cash_flow_summary(ledger: DataFrame) -> DataFrame:
    """Aggregate deposits, withdrawals and bonuses by member and day."""
    return (
        cash_entries(ledger)
        .groupBy(to_date("added_at").alias("activity_date"), "member_id")
        .agg(*map(total_of_kind, CASH_KINDS))
        .withColumn("net_deposit", cast_to_total(expr("deposit + withdrawal")))
    )


def house_win_loss(summary: DataFrame) -> DataFrame:
    """Compute daily and cumulative house win per member, across mapped and unmapped games."""
    daily_totals = (
        summary.filter("member_id IS NOT NULL")
        .groupBy("summary_date", "member_id")
        .agg(
            total("house_revenue").alias("house_win"),
            count_distinct("game_type").alias("game_count"),
        )
    )
    # A member has one row per day here, so the window size is bounded by the number of days.
    running_total = F.sum("house_win").over(
        Window.partitionBy("member_id").orderBy("summary_date")
    )
    return daily_totals.withColumn("house_win_to_date", cast_to_total(running_total))


def member_amounts(ledger: DataFrame, summary: DataFrame) -> DataFrame:
    """Union cash entries and summary rows as ``activity_date, member_id, kind, amount``."""
    cash_amounts = cash_entries(ledger).selectExpr(
        "to_date(added_at) AS activity_date", "member_id", "kind", "amount"
    )
    house_wins = summary.filter("member_id IS NOT NULL").selectExpr(
        "summary_date AS activity_date",
        "member_id",
        "'house_win' AS kind",
        "house_revenue AS amount",
    )
    return cash_amounts.unionByName(house_wins)


def member_totals(amounts: DataFrame, *group_columns: str) -> DataFrame:
    """Sum each kind in ``member_amounts`` by member and ``group_columns``, and add the gap."""
    aggregations = map(total_of_kind, (*CASH_KINDS, "house_win"))
    return with_gap(amounts.groupBy(*group_columns, "member_id").agg(*aggregations))


def sum_positive_openings(balances: DataFrame) -> DataFrame:
    """Sum each member's positive opening balances across product wallets."""
    positive_balances = balances.filter("opening > 0")
    return positive_balances.groupBy("member_id").agg(
        total("opening").alias("wallet_total")
    )


def build_gap_report(
    totals: DataFrame,
    balances: DataFrame,
    central_balances: DataFrame,
    members: DataFrame,
    day: date,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` members with the lowest gap in one day's ``member_totals``.

    Bonuses and opening balances may explain a gap, so they are included for context, but they do
    not affect its value.
    """
    measures = union_and_sum(
        ["member_id"],
        totals,
        sum_positive_openings(balances),
        central_balances.select("member_id", "central_opening"),
    )
    top_members = measures.orderBy(*GAP_ORDER).limit(top_n)
    report = with_member_name(top_members, members).withColumn("report_date", lit(day))
    return report.select(*GAP_REPORT.names)


def diff_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return the members who ``entered``, ``left`` or ``changed`` between two report versions."""
    join_keys = ["report_date", "member_id"]
    old_only = old_report.subtract(new_report).selectExpr(
        *join_keys, "gap AS earlier_gap"
    )
    new_only = new_report.subtract(old_report).selectExpr(
        *join_keys, "gap AS later_gap"
    )
    revision_expr = """CASE
        WHEN earlier_gap IS NULL THEN 'entered'
        WHEN later_gap IS NULL THEN 'left'
        ELSE 'changed'
    END AS revision"""
    return old_only.join(new_only, join_keys, "full").selectExpr(
        *join_keys, revision_expr, "earlier_gap", "later_gap"
    )


def gap_leaders(totals: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` members with the lowest gap per ``report_date``, with their rank."""
    return top_n_per_group(totals, ["report_date"], GAP_ORDER, top_n, "gap_rank")


def rank_by_rolling_gap(
    daily_totals: DataFrame,
    first_date: date,
    last_date: date,
    window_days: int,
    top_n: int,
) -> DataFrame:
    """Rank members by their trailing ``window_days`` gap, from ``first_date`` to ``last_date``.

    Money left in a wallet overnight distorts a single day's gap but nets out over the window.
    """
    report_dates = sequence("activity_date", date_add("activity_date", window_days - 1))
    measures = ["net_deposit", "house_win", "gap"]
    rolling_totals = (
        daily_totals.withColumn("report_date", explode(report_dates))
        .filter(col("report_date").between(first_date, last_date))
        .groupBy("report_date", "member_id")
        .agg(
            count("*").cast("int").alias("active_days"),
            *(total(name).alias(name) for name in measures),
        )
    )
    return gap_leaders(rolling_totals, top_n).select(
        "report_date", "member_id", "gap_rank", "active_days", *measures
    )


def build_funds_statement(
    amounts: DataFrame,
    balances: DataFrame,
    daily_central_balances: DataFrame,
    day: date,
) -> DataFrame:
    """Return each member's opening and closing funds for ``day``, and any unexplained change."""
    is_opening = col("balance_date") == day
    central_funds = daily_central_balances.select(
        "member_id",
        when(is_opening, col("central_opening")).alias("opening_funds"),
        when(~is_opening, col("central_opening")).alias("closing_funds"),
    )
    wallet_funds = balances.selectExpr(
        "member_id", "opening AS opening_funds", "closing AS closing_funds"
    )
    flows = member_totals(amounts).select(
        "member_id", "net_deposit", "bonus", "house_win"
    )
    unexplained = expr(
        "closing_funds - opening_funds - net_deposit - bonus + house_win"
    )
    statement = union_and_sum(["member_id"], central_funds, wallet_funds, flows)
    return statement.withColumn("unexplained", cast_to_total(unexplained))
