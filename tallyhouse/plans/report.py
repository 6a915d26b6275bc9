"""Plans for the daily revenue gap reports and member funds statements."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import DAY
from tallyhouse.functions.ids import isin_ids
from tallyhouse.inputs import Inputs
from tallyhouse.operators import revenue
from tallyhouse.plans.central import (
    load_central_balances,
    load_daily_central_balances,
    search_central_balances,
)
from tallyhouse.sources.month_edges import MonthBoundaries


def load_member_amounts(
    inputs: Inputs, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Load cash entries and game results from ``start`` (inclusive) to ``end`` (exclusive)."""
    return revenue.member_amounts(inputs.ledger(start, end), inputs.summary(start, end))


def gap_report(
    inputs: Inputs,
    balances: DataFrame,
    day: date,
    month_boundaries: MonthBoundaries | None = None,
) -> DataFrame:
    """Build the gap report for ``day``. ``balances`` holds each wallet's ``opening`` on that day.

    Only members active on ``day`` can have a negative gap. If there are enough of them to fill
    the report, as on any busy day, the lookups of balances, names and the nearest ledger months
    are filtered to those members. Otherwise any member in the ledger may qualify, so all months
    are needed. Pass ``month_boundaries`` to avoid rescanning them for each report.
    """
    report_size = inputs.settings.report_size
    totals = revenue.member_totals(load_member_amounts(inputs, day, day + DAY))
    top_gaps = (
        totals.filter("gap < 0")
        .orderBy(*revenue.GAP_ORDER)
        .limit(report_size)
        .toArrow()
    )
    if top_gaps.num_rows == report_size:
        member_ids = top_gaps["member_id"].to_pylist()
        totals = inputs.spark.createDataFrame(top_gaps)
        inputs = inputs.for_members(member_ids)
        balances = balances.filter(isin_ids("member_id", member_ids))
        central_balances = search_central_balances(
            inputs, totals, day, month_boundaries
        )
    else:
        central_balances = load_central_balances(inputs, day, month_boundaries)
    return revenue.build_gap_report(
        totals, balances, central_balances, inputs["members"], day, report_size
    )


def funds_statement(
    inputs: Inputs,
    balances: DataFrame,
    day: date,
    month_boundaries: MonthBoundaries | None = None,
) -> DataFrame:
    """Build the funds statement for ``day``. ``balances`` is the snapshot dated the next day."""
    central_balances = load_daily_central_balances(
        inputs, day, day + DAY, month_boundaries
    )
    return revenue.build_funds_statement(
        load_member_amounts(inputs, day, day + DAY), balances, central_balances, day
    )


def build_rolling_gap_report(
    inputs: Inputs, first_day: date, last_day: date, window_days: int = 7
) -> DataFrame:
    """Return the top members by trailing-window gap for each date, ``first_day`` to ``last_day``."""
    amounts = load_member_amounts(
        inputs, first_day - (window_days - 1) * DAY, last_day + DAY
    )
    daily_totals = revenue.member_totals(amounts, "activity_date")
    return revenue.rank_by_rolling_gap(
        daily_totals, first_day, last_day, window_days, inputs.settings.report_size
    )
