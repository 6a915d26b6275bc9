"""Look up members' central balances without scanning the full ledger history."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.clock import MICROSECOND, as_datetime, next_month_start
from tallyhouse.inputs import Inputs
from tallyhouse.operators.central import (
    central_balance_at,
    central_balance_daily,
    merge_nearest_balances,
)
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.joins import semi_join_filter
from tallyhouse.session import materialize
from tallyhouse.sources.month_edges import MonthBoundaries

# Sentinel distance for members with no ledger entry found yet.
MAX_DISTANCE_MICROS = 2**63 - 1


def load_central_balances(
    inputs: Inputs, as_of: date, boundaries: MonthBoundaries | None = None
) -> DataFrame:
    """Compute ``central_balance_at`` for all members, using entries from the ledger start onward.

    With a ``boundaries`` table, a month-partitioned ledger is scanned only for the month of
    ``as_of``, a partial first month, and months whose stored boundary entries cannot be used.
    """
    return central_balance_at(
        _load_all_candidate_entries(inputs, as_of, as_of, boundaries), as_of
    )


def load_daily_central_balances(
    inputs: Inputs,
    first_date: date,
    last_date: date,
    boundaries: MonthBoundaries | None = None,
) -> DataFrame:
    """Compute ``central_balance_daily`` for all members, from the ledger start onward.

    ``boundaries`` replaces scans of months outside the period, as in ``load_central_balances``.
    """
    return central_balance_daily(
        _load_all_candidate_entries(inputs, first_date, last_date, boundaries),
        first_date,
        last_date,
    )


def search_central_balances(
    inputs: Inputs,
    members: DataFrame,
    as_of: date,
    boundaries: MonthBoundaries | None = None,
) -> DataFrame:
    """Compute ``central_balance_at`` for the given ``members``, from the ledger start onward.

    A month-partitioned ledger is searched outward from ``as_of``. A month is scanned only if it
    could contain an entry at least as close as some member's nearest match so far, and only for
    those members. The batch of months doubles each iteration, so members with no entries add few
    iterations. Any other ledger is scanned once. ``boundaries`` replaces month scans as in
    ``load_central_balances``.
    """
    months = _list_ledger_months(inputs)
    member_ids = members.select("member_id")
    if not months:
        return load_central_balances(inputs, as_of).join(
            member_ids, "member_id", "semi"
        )

    remaining_months = sorted(
        (_min_distance_micros(month, as_of), month) for month in months
    )
    distance = col("distance_micros")
    nearest = member_ids.withColumn("distance_micros", lit(MAX_DISTANCE_MICROS))
    resolved = []
    batch_size = 1
    while remaining_months:
        batch, remaining_months = (
            remaining_months[:batch_size],
            remaining_months[batch_size:],
        )
        can_improve = distance >= batch[0][0]
        resolved.append(nearest.filter(~can_improve))
        unresolved = nearest.filter(can_improve)

        entries = _load_candidate_entries(
            inputs, [month for _, month in batch], as_of, as_of, boundaries
        )
        candidates = central_balance_at(
            entries.transform(semi_join_filter(unresolved.select("member_id"))), as_of
        )
        nearest = merge_nearest_balances(union_by_name(candidates, unresolved))
        if remaining_months:
            nearest = materialize(nearest)
            (search_radius,) = nearest.agg(coalesce(F.max(distance), lit(-1))).first()
            remaining_months = [
                (min_distance, month)
                for min_distance, month in remaining_months
                if min_distance <= search_radius
            ]
        batch_size *= 2
    return union_by_name(nearest, *resolved).filter(distance < MAX_DISTANCE_MICROS)


def _list_ledger_months(inputs: Inputs) -> list[date]:
    first_month = _month_start(inputs.settings.ledger_start)
    return [month for month in inputs.ledger_months() if month >= first_month]


def _month_start(day: date) -> date:
    return date(day.year, day.month, 1)


def _load_all_candidate_entries(
    inputs: Inputs,
    first_date: date,
    last_date: date,
    boundaries: MonthBoundaries | None,
) -> DataFrame:
    months = _list_ledger_months(inputs)
    if not months or boundaries is None:
        return inputs.ledger(inputs.settings.ledger_start)
    return _load_candidate_entries(inputs, months, first_date, last_date, boundaries)


def _load_candidate_entries(
    inputs: Inputs,
    months: list[date],
    first_date: date,
    last_date: date,
    boundaries: MonthBoundaries | None,
) -> DataFrame:
    """Load entries from ``months`` that give the same balances for the period as a full scan."""
    ledger_start, boundary_dfs, covered_months = inputs.settings.ledger_start, [], []
    if boundaries is not None:
        full_months = (month for month in months if month >= ledger_start)
        months_outside_period = [
            month
            for month in full_months
            if not _month_start(first_date) <= month <= _month_start(last_date)
        ]
        if covered_months := boundaries.cover(
            inputs.archive, months_outside_period, inputs.is_known()
        ):
            boundary_dfs.append(
                inputs.replacing(
                    account_log=boundaries.of_months(covered_months)
                ).ledger()
            )
    months_to_scan = (month for month in months if month not in covered_months)
    return union_by_name(
        *boundary_dfs,
        *(
            inputs.ledger(max(month, ledger_start), next_month_start(month))
            for month in months_to_scan
        ),
    )


def _min_distance_micros(month: date, as_of: date) -> int:
    """Return the minimum possible distance from ``as_of`` to an entry in ``month``."""
    as_of = as_datetime(as_of)
    next_month = next_month_start(month)
    month_end = as_datetime(next_month) - MICROSECOND if next_month else datetime.max
    return (
        max(as_datetime(month) - as_of, as_of - month_end, timedelta(0)) // MICROSECOND
    )
