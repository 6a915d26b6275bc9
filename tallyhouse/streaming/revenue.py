"""Streaming jobs that maintain revenue metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions.clock import HOUR, floor_time
from tallyhouse.functions.money import total
from tallyhouse.operators.revenue import gap_leaders, member_amounts, member_totals
from tallyhouse.schemas import COUNT, DATE, ID, RANK, TIME, TOTAL, columns
from tallyhouse.streaming.base import StatefulJob

MEMBER_DAY_KEY = ["report_date", "member_id"]


class TopRevenueGaps(StatefulJob):
    """Track the top N revenue gaps per day. State is one row per member and active day.

    When a member drops out of the top N, the replacement may not be in the batch. Totals for all
    members are therefore also stored in a date-partitioned table, which each batch uses to re-rank
    the affected days.
    """

    name = "gap_leaders"
    schema = columns(
        report_date=DATE,
        member_id=ID,
        gap_rank=RANK,
        net_deposit=TOTAL,
        house_win=TOTAL,
        gap=TOTAL,
    )
    keys = MEMBER_DAY_KEY
    filed_by = "report_date"

    def events(self) -> DataFrame:
        amounts_df = member_amounts(
            self.source("account_log"), self.source("daily_summary")
        )
        daily_amounts_df = amounts_df.withColumnRenamed("activity_date", "report_date")
        totals_df = member_totals(daily_amounts_df, "report_date")
        return totals_df.select(*MEMBER_DAY_KEY, "net_deposit", "house_win", "gap")

    def apply(self, batch: DataFrame) -> None:
        totals_table = self.own_table(
            "member_days", batch.schema, MEMBER_DAY_KEY, self.filed_by
        )
        totals_table.merge(batch)
        affected_days = totals_table.partitions_of(batch)
        top_gaps_df = gap_leaders(
            totals_table.read(affected_days), self.inputs.settings.report_size
        )
        self.table.replace(top_gaps_df, affected_days)


class HourlyRevenue(StatefulJob):
    """Sum stakes and house profit by hour and wallet product, deduplicating redelivered bets.

    A duplicate can arrive arbitrarily late, so state holds a row for every distinct bet.
    """

    name = "hourly_revenue"
    schema = columns(
        hour_start=TIME,
        product_id=ID,
        bet_count=COUNT,
        stake_total=TOTAL,
        house_win=TOTAL,
    )
    keys = ("hour_start", "product_id")
    filed_by = "hour_start"

    def events(self) -> DataFrame:
        settled_bets_df = (
            self.source("bets").filter("payout_time IS NOT NULL").drop("loaded_at")
        )
        return (
            settled_bets_df.join(self.inputs.catalog.wallet_of_game, "game_type")
            .dropDuplicates(settled_bets_df.columns)
            .groupBy(
                floor_time(col("payout_time"), HOUR).alias("hour_start"), "product_id"
            )
            .agg(
                count("*").alias("bet_count"),
                total("stake").alias("stake_total"),
                total(-col("net_amount")).alias("house_win"),
            )
        )
