"""Queries that run each streaming job until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.inputs import Inputs
from tallyhouse.store import Store
from tallyhouse.streaming.alerts import DuplicatePayoutAlerts, UnplayedTransferAlerts
from tallyhouse.streaming.base import StreamJob
from tallyhouse.streaming.ledger import (
    CashFlowWindows,
    CentralBalances,
    LedgerGapAlerts,
    LedgerIngest,
)
from tallyhouse.streaming.revenue import TopRevenueGaps, HourlyRevenue
from tallyhouse.streaming.wallets import PlaySessions, WalletBalances


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all ledger files and return the deduplicated, month-partitioned ledger table."""
    return _run_stream_job(LedgerIngest, spark, data_dir).drop("loaded_at")


def stream_central_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's current central balance."""
    return _run_stream_job(CentralBalances, spark, data_dir)


def stream_ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger gaps that have not been resolved by late-arriving entries."""
    return _run_stream_job(LedgerGapAlerts, spark, data_dir)


def stream_cash_flow_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate platform-wide deposits, withdrawals and bonuses over a one-hour sliding window."""
    return _run_stream_job(CashFlowWindows, spark, data_dir)


def stream_gap_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest revenue gaps for each day."""
    return _run_stream_job(TopRevenueGaps, spark, data_dir)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stakes and house profit by hour and wallet product."""
    return _run_stream_job(HourlyRevenue, spark, data_dir)


def stream_wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current balance of each carried-over wallet."""
    return _run_stream_job(WalletBalances, spark, data_dir)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each wallet's bets. A wallet can be safely recaptured between sessions."""
    return _run_stream_job(PlaySessions, spark, data_dir)


def stream_duplicate_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for payouts that share a player, game type and timestamp."""
    return _run_stream_job(DuplicatePayoutAlerts, spark, data_dir)


def stream_unplayed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound wallet transfers with no subsequent bet, which may indicate missing bet data."""
    return _run_stream_job(UnplayedTransferAlerts, spark, data_dir)


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(Inputs(spark, data_dir), Store.scratch(spark)).catch_up()
