"""Exact decimal arithmetic that treats null amounts as zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, signum, when

from tallyhouse.schemas import TOTAL

_TOTAL_SQL_TYPE = TOTAL.simpleString()


def cast_to_total(amount: Column) -> Column:
    """Cast an amount to the decimal type used for all sums and balances, preserving nulls."""
    return amount.cast(_TOTAL_SQL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount or count with zero, preserving its type."""
    return coalesce(amount, lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum an amount, optionally only over rows matching ``where``. An empty sum is zero."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return cast_to_total(coalesce_zero(F.sum(amount)))


def signed_log(amount: Column | str) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, so that very large amounts do not dominate a model."""
    return signum(amount) * log1p(F.abs(amount))
