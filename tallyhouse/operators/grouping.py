"""Grouping operations that reduce each key map-side, so that a hot key never overloads a task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tallyhouse.functions.money import total


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Nulls sort last."""
    sort_exprs = [f"{name} IS NULL, {name}" for name in order_by]
    return _deduplicate_by_key(
        df, keys, "min", [*sort_exprs, *_remaining_columns(df, keys, order_by)]
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Nulls sort first."""
    return _deduplicate_by_key(
        df, keys, "max", [*order_by, *_remaining_columns(df, keys, order_by)]
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1 in ``rank_col``.

    Each task emits only its local top rows, and only ``n`` rows are ever held in one place.
    """
    row_struct = struct(*order_by, *_remaining_columns(df, order_by))
    top_rows = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(row_struct)).alias("_rows"))
    )
    indexed = top_rows.select(posexplode("_rows").alias("_index", "_row"))
    rank = (col("_index") + 1).cast("long").alias(rank_col)
    return indexed.select(*(f"_row.{name}" for name in df.columns), rank)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark pushes a limit of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` rows down to
    every map task, so only each task's local top rows are shuffled.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum every non-key column per key, treating missing values as zero.

    This takes one shuffle, whereas a chain of full outer joins would take one per DataFrame.
    """
    unioned = union_by_name(*dfs)
    return unioned.groupBy(*keys).agg(
        *(total(name).alias(name) for name in _remaining_columns(unioned, keys))
    )


def _remaining_columns(df: DataFrame, *excluded: Sequence[str]) -> list[str]:
    return [name for name in df.columns if not any(name in names for names in excluded)]


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, fields: list[str]
) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(
        expr(f"{agg_func}(struct({', '.join(fields)})) AS _row")
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
