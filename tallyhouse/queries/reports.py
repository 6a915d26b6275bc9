"""Queries for member cash flow, losses and central balances, and the reports built on them."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import date_range
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.daily import run_daily
from tallyhouse.jobs.nightly import run_nightly
from tallyhouse.jobs.reconcile import run_reconciliation
from tallyhouse.jobs.report import run_report
from tallyhouse.operators import central, revenue
from tallyhouse.operators.sizing import tasks_for
from tallyhouse.plans.report import funds_statement, build_rolling_gap_report
from tallyhouse.queries.period import (
    FIRST_DAILY_RUN,
    FIRST_SNAPSHOT_DATE,
    LAST_SNAPSHOT_DATE,
    REBUILD_CUTOFF,
    REPORT_DATE,
    run_first_day,
)
from tallyhouse.session import materialize
from tallyhouse.store import Store


def cash_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deposits, withdrawals and bonuses by member and day."""
    return revenue.cash_flow_summary(Inputs(spark, data_dir).ledger())


def house_win_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative house profit per member."""
    return revenue.house_win_loss(Inputs(spark, data_dir).summary())


def positive_wallet_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each member's positive product wallet balances at the start of the report date."""
    carried_balances = Inputs(spark, data_dir)["carried_balances"]
    return revenue.sum_positive_openings(
        carried_balances.withColumnRenamed("closing", "opening")
    )


def central_balance_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's central balance at the start of the report date."""
    inputs = Inputs(spark, data_dir)
    return central.central_balance_at(
        inputs.ledger(inputs.settings.ledger_start), REPORT_DATE
    )


def nearest_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger entries that determine ``central_balance_at``, including ties."""
    inputs = Inputs(spark, data_dir)
    return central.nearest_entries(
        inputs.ledger(inputs.settings.ledger_start), REPORT_DATE
    )


def central_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's central balance at the start of each day, month to date."""
    inputs = Inputs(spark, data_dir)
    ledger = inputs.ledger(inputs.settings.ledger_start)
    return central.central_balance_daily(
        ledger, LAST_SNAPSHOT_DATE.replace(day=1), LAST_SNAPSHOT_DATE
    )


def revenue_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job to list members whose net deposits fall furthest below their losses."""
    return run_report(Inputs(spark, data_dir), Store.scratch(spark), REPORT_DATE)


def gap_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report history after a morning run, a rerun on all data and the next day's run."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    run_report(inputs.as_known_at(FIRST_DAILY_RUN), store, REPORT_DATE)
    run_report(inputs, store, REPORT_DATE)
    run_daily(inputs, store, FIRST_SNAPSHOT_DATE)
    run_report(inputs, store, FIRST_SNAPSHOT_DATE)
    return store.report_history.read()


def gap_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the morning run's report against a rerun that includes late-arriving data."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    initial_report = materialize(
        run_report(inputs.as_known_at(FIRST_DAILY_RUN), store, REPORT_DATE)
    )
    return revenue.diff_reports(initial_report, run_report(inputs, store, REPORT_DATE))


def reconcile_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract, rebuild, daily and report jobs in sequence and return the report."""
    return run_reconciliation(
        Inputs(spark, data_dir), Store.scratch(spark), REBUILD_CUTOFF
    )


def nightly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a week of nightly jobs and return each member's gaps and original and restated closings."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(
        spark, buckets=tasks_for(spark, inputs["carried_balances"].count())
    )
    return run_nightly(
        inputs, store, date_range(FIRST_SNAPSHOT_DATE, LAST_SNAPSHOT_DATE)
    )


def rolling_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members with the lowest rolling 7-day gap for each day."""
    inputs = Inputs(spark, data_dir)
    return build_rolling_gap_report(
        inputs, inputs.settings.rebuild_start, LAST_SNAPSHOT_DATE
    )


def member_funds_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's opening funds, closing funds and unexplained change on the report date."""
    daily_run = run_first_day(spark, data_dir)
    return funds_statement(daily_run.inputs, daily_run.snapshots(), REPORT_DATE)
