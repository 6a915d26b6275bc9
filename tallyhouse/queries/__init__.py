"""Predefined queries that run the jobs, audits and models for the standard reconciliation period.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
scratch store in the shared directory, so they never modify production tables. Where a result can
be expressed in plain SQL, ``sql/<name>.sql`` provides an independent reference implementation
that the tests compare against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    analytics,
    audits,
    balances,
    exchange,
    reports,
    streams,
    wallets,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (wallets, balances, reports, audits, exchange, streams, analytics)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
