"""Reporting jobs: the daily gap report, the funds statement and members' central balances."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions.clock import DAY, date_range
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.daily import load_closing_balances
from tallyhouse.jobs.status import stage
from tallyhouse.plans.central import load_daily_central_balances
from tallyhouse.plans.report import funds_statement, gap_report
from tallyhouse.store import Store

REPORT_TABLES = ("members", "account_log", "daily_summary")


def run_report(
    inputs: Inputs, store: Store, report_date: date, balances: DataFrame | None = None
) -> DataFrame:
    """Write and return the gap report for ``report_date``.

    ``balances`` holds each wallet's ``opening`` on that day. It defaults to the closing balances
    of the snapshot with the same date, so the report does not depend on that day's roll-forward.

    ``store.reports`` holds the latest report for each day. ``store.report_history`` holds every
    distinct row ever reported, so a rerun on changed data keeps both versions.
    """
    with stage(f"report revenue gaps of {report_date}"):
        inputs.check(*REPORT_TABLES, record=store.checked)
        if balances is None:
            closings = load_closing_balances(inputs, store, report_date)
            balances = closings.selectExpr("member_id", "closing AS opening")
        gaps = gap_report(inputs, balances, report_date, store.month_edges)
        report = store.reports.replace(gaps, [report_date])
        store.report_history.add_distinct(report, report_date)
        return report


def run_central_openings(
    inputs: Inputs, store: Store, start_date: date, end_date: date
) -> DataFrame:
    """Write and return each member's central balance at every midnight in an inclusive date range.

    Partitions in the range are overwritten; all others are left unchanged.
    """
    days = date_range(start_date, end_date)
    with stage(f"find the central balances from {start_date} to {end_date}"):
        inputs.check("account_log", record=store.checked)
        openings = load_daily_central_balances(
            inputs, start_date, end_date, store.month_edges
        )
        return store.central_openings.replace(openings, days)


def run_funds_statement(inputs: Inputs, store: Store, day: date) -> DataFrame:
    """Write and return each member's opening funds, closing funds and unexplained change.

    ``day`` must already be rolled forward, as wallet balances come from the next day's snapshot.
    """
    with stage(f"state the funds of {day}"):
        snapshot = store.snapshots.read(day + DAY)
        inputs.check("account_log", "daily_summary", record=store.checked)
        statement = funds_statement(inputs, snapshot, day, store.month_edges)
        return store.statements.replace(
            statement.withColumn("statement_date", lit(day)), [day]
        )
