"""Structured Streaming jobs that read the input tables as file streams and update result tables.

Running aggregates are held in Spark's stateful operators. Results are stored as plain Parquet, and
each micro-batch rewrites the partitions it affects. Rows can arrive days late and must not be
dropped, so no job uses a watermark; each job documents how its state grows.
"""

from tallyhouse.streaming.alerts import DuplicatePayoutAlerts, UnplayedTransferAlerts
from tallyhouse.streaming.ledger import (
    CashFlowWindows,
    CentralBalances,
    LedgerGapAlerts,
    LedgerIngest,
)
from tallyhouse.streaming.revenue import TopRevenueGaps, HourlyRevenue
from tallyhouse.streaming.wallets import PlaySessions, WalletBalances

STREAM_JOBS = {
    job.name: job
    for job in (
        LedgerIngest,
        CentralBalances,
        CashFlowWindows,
        LedgerGapAlerts,
        TopRevenueGaps,
        HourlyRevenue,
        WalletBalances,
        PlaySessions,
        DuplicatePayoutAlerts,
        UnplayedTransferAlerts,
    )
}
