"""Derive each member's point-in-time central balance from the nearest ledger entry.

An entry's candidate balance is its new balance if it precedes the target time, and its old balance
otherwise. Ties on distance go to the smallest non-null balance. Each search is a ``min`` over
structs, which Spark aggregates map-side, so a member's full ledger is never shuffled to one task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.clock import (
    DAY,
    MICROSECOND,
    instant,
    month_key,
    count_whole_steps,
)
from tallyhouse.operators.joins import skew_join

_CANDIDATE_BALANCE_SQL = "IF(micros < 0, new_balance, old_balance)"


def central_balance_at(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return each member's ``central_opening`` at ``as_of`` and the distance to the entry used."""
    candidates = _with_time_offset(ledger, as_of).selectExpr(
        "member_id",
        f"{_CANDIDATE_BALANCE_SQL} AS central_opening",
        "abs(micros) AS distance_micros",
    )
    return merge_nearest_balances(candidates)


def merge_nearest_balances(candidates: DataFrame) -> DataFrame:
    """Merge ``central_balance_at`` results for the same ``as_of`` across subsets of the ledger."""
    nearest = F.min(_candidate_struct(col("distance_micros"), col("central_opening")))
    return (
        candidates.groupBy("member_id")
        .agg(nearest.alias("nearest"))
        .selectExpr(
            "member_id",
            "nearest.offer AS central_opening",
            "nearest.distance AS distance_micros",
        )
    )


def nearest_entries(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return all entries tied for nearest, flagging those used by ``central_balance_at``."""
    return (
        skew_join(
            _with_time_offset(ledger, as_of),
            central_balance_at(ledger, as_of),
            ["member_id"],
        )
        .filter("abs(micros) = distance_micros")
        .selectExpr(
            "entry_id",
            "member_id",
            "added_at",
            f"{_CANDIDATE_BALANCE_SQL} AS offered_balance",
            f"{_CANDIDATE_BALANCE_SQL} <=> central_opening AS was_used",
        )
        .distinct()
    )


def central_balance_daily(ledger: DataFrame, first: date, last: date) -> DataFrame:
    """Return each member's ``central_opening`` at every midnight from ``first`` to ``last``.

    Only a day's first and last entries can be nearest to a midnight, and dates outside the period
    are clamped to one day on each side. The ledger is reduced to those entries in a single pass;
    each member-day is then exploded to the midnights since the member's previous active day.
    """
    clamped_day = greatest(least(to_date("added_at"), lit(last)), lit(first - DAY))
    daily_bounds = (
        _with_time_offset(ledger, first)
        .groupBy("member_id", clamped_day.alias("day"))
        .agg(
            F.min(_candidate_struct(col("micros"), col("old_balance"))).alias(
                "earliest"
            ),
            F.min(_candidate_struct(-col("micros"), col("new_balance"))).alias(
                "latest"
            ),
        )
    )
    member_window = Window.partitionBy("member_id").orderBy("day")
    is_last = lead("day").over(member_window).isNull()
    intervals = daily_bounds.withColumns(
        {
            "previous": lag("latest").over(member_window),
            "since": coalesce(date_add(lag("day").over(member_window), 1), lit(first)),
            "until": when(is_last, lit(last)).otherwise(col("day")),
        }
    ).filter("since <= until")
    member_dates = intervals.withColumn(
        "balance_date", explode(sequence("since", "until"))
    )

    elapsed_micros = datediff("balance_date", lit(first)) * (DAY // MICROSECOND)
    before = _shift_candidate(
        expr("IF(balance_date > day, latest, previous)"), elapsed_micros
    )
    after = _shift_candidate(
        expr("IF(balance_date > day, NULL, earliest)"), -elapsed_micros
    )
    nearest = least(before, after)
    return member_dates.select(
        "balance_date", "member_id", nearest["offer"].alias("central_opening")
    )


def month_edges(ledger: DataFrame) -> DataFrame:
    """Return the first and last ledger entries per member and month.

    Only these one or two entries can be nearest to a time outside the month. Ties on both time and
    balance go to the entry that was loaded first.
    """
    entry = struct(*ledger.columns).alias("entry")
    micros = col("micros")

    def select_nearest(distance: Column, balance_col: str) -> Column:
        sort_key = _candidate_struct(distance, col(balance_col)).alias("rank")
        return F.min(struct(sort_key, "loaded_at", entry))["entry"]

    boundary_entries = array(
        select_nearest(micros, "old_balance"), select_nearest(-micros, "new_balance")
    )
    by_month = _with_time_offset(ledger, date(1970, 1, 1)).groupBy(
        "member_id", month_key("added_at")
    )
    return by_month.agg(array_distinct(boundary_entries).alias("edges")).select(
        inline("edges")
    )


def _with_time_offset(ledger: DataFrame, origin: date) -> DataFrame:
    micros = count_whole_steps(col("added_at") - instant(origin), MICROSECOND)
    return ledger.filter("added_at IS NOT NULL").withColumn("micros", micros)


def _candidate_struct(distance: Column, balance: Column) -> Column:
    """Build a struct that sorts by distance, then by balance with nulls last."""
    return struct(
        distance.alias("distance"),
        balance.isNull().alias("unknown"),
        balance.alias("offer"),
    )


def _shift_candidate(candidate: Column, micros: Column) -> Column:
    """Add ``micros`` to a candidate's distance. A null candidate stays null."""
    shifted = _candidate_struct(candidate["distance"] + micros, candidate["offer"])
    return when(candidate.isNotNull(), shifted)
