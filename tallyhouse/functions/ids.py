"""Predicates on ID columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def isin_ids(column: str, ids: Iterable[int]) -> Column:
    """Like ``isin``, but builds the predicate in one JVM call instead of several per ID."""
    id_literals = ", ".join(f"{int(value)}L" for value in ids)
    return expr(f"{column} IN ({id_literals})") if id_literals else lit(False)
