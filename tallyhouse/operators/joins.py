"""Join helpers for skewed keys and inputs whose size is hard to estimate."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# At this limit, narrow rows of keys and amounts take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` that has few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both sides come
    directly from a shuffle and nothing downstream relies on the join's partitioning. Joining to an
    aggregate, or aggregating by the same keys afterwards, silently disables this optimization.
    Adding a hash of the keys to the join condition gives the join its own partitioning, so skew
    handling always applies.
    """
    # Cast the lookup keys, since equal numbers only have equal hashes if their types match.
    left_types = dict(df.dtypes)
    renamed_lookup = lookup.selectExpr(
        *(f"CAST({key} AS {left_types[key]}) AS _their_{key}" for key in keys),
        *(name for name in lookup.columns if name not in keys),
    )
    lookup_keys = [f"_their_{key}" for key in keys]
    hash_condition = f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(lookup_keys)})"
    key_condition = " AND ".join(f"{key} = _their_{key}" for key in keys)
    return df.join(
        renamed_lookup, expr(f"{hash_condition} AND {key_condition}"), how
    ).drop(*lookup_keys)


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``limit`` rows.

    Spark would detect the small size itself, but only after shuffling the large side. ``df`` is
    evaluated twice, so it should be materialized, cached or cheap to compute.
    """
    return broadcast(df) if df.count() <= limit else df


def semi_join_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows matching ``keys_df`` on all of its columns.

    A small key set is broadcast. For a larger one, hot keys are still split across tasks.
    """
    distinct_keys = broadcast_if_small(keys_df.distinct())
    return lambda df: skew_join(df, distinct_keys, keys_df.columns, "left_semi")
