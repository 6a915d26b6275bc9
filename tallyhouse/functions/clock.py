"""Timestamp arithmetic that is independent of the session time zone.

All timestamps are ``timestamp_ntz``. ``lit(datetime)``, ``date_trunc``, ``date_format`` and
``timestampdiff`` convert through the session time zone and give wrong results around daylight
saving transitions, so this module uses literals, dates and intervals instead.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    expr,
    lit,
    lpad,
    to_date,
    unix_micros,
)

from tallyhouse.schemas import TIME

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


def as_datetime(moment: date) -> datetime:
    """Convert a date to a datetime at the start of that day. Datetimes are returned unchanged."""
    return (
        moment if isinstance(moment, datetime) else datetime.combine(moment, time.min)
    )


def date_range(first_date: date, last_date: date) -> list[date]:
    """Return the dates from ``first_date`` to ``last_date``, inclusive."""
    if last_date < first_date:
        raise ValueError(
            f"the range ends on {last_date}, before it starts on {first_date}"
        )
    return [
        first_date + offset * DAY for offset in range((last_date - first_date).days + 1)
    ]


def next_month_start(day: date) -> date | None:
    """Return the first day of the next month, or ``None`` if it would exceed ``date.max``."""
    year, month = divmod(12 * day.year + day.month, 12)
    return date(year, month + 1, 1) if year <= date.max.year else None


def instant(moment: date) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{as_datetime(moment).isoformat(sep=' ')}'")


def interval(duration: timedelta) -> Column:
    """Return an interval literal with microsecond precision."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def in_time_range(
    column: str, start: date | None = None, end: date | None = None
) -> Column:
    """Return the predicate ``start <= column < end``. Bounds are optional; nulls never match."""
    return _in_half_open_range(col(column), start, end, instant)


def in_date_range(
    column: str, start: date | None = None, end: date | None = None
) -> Column:
    """Like ``in_time_range``, but for a date column, which is compared without a cast."""
    return _in_half_open_range(col(column), start, end, lit)


def slice_bounds(boundaries: Sequence[date]) -> list[tuple[datetime, datetime]]:
    """Return the start and end of each time slice between strictly increasing ``boundaries``."""
    bounds = list(pairwise(map(as_datetime, boundaries)))
    if not bounds or any(start >= end for start, end in bounds):
        raise ValueError("slices need two or more edges in rising order")
    return bounds


def to_local_time(moment: Column, time_zone: str) -> Column:
    """Convert a time-zone-aware timestamp to local time in ``time_zone``."""
    utc_time = instant(date(1970, 1, 1)) + interval(MICROSECOND) * unix_micros(moment)
    return convert_timezone(lit("UTC"), lit(time_zone), utc_time)


def shift_hours(column: str, hours: int) -> Column:
    """Add an offset of ``hours`` to a timestamp column."""
    return col(column) + interval(hours * HOUR)


def count_whole_steps(duration: Column, step: timedelta) -> Column:
    """Divide an interval by ``step``, truncating toward zero."""
    return call_function("div", duration, interval(step))


def abs_diff_micros(left: Column, right: Column) -> Column:
    """Return the absolute difference between two timestamps in microseconds."""
    return F.abs(count_whole_steps(left - right, MICROSECOND))


def floor_time(moment: Column, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``, measured from midnight."""
    midnight = to_date(moment).cast(TIME)
    return midnight + interval(step) * count_whole_steps(moment - midnight, step)


def end_of_previous_day(day: Column) -> Column:
    """Return 23:59:59 on the day before ``day``, the as-of time of the snapshot dated ``day``."""
    return day.cast(TIME) - interval(timedelta(seconds=1))


def month_key(column: str) -> Column:
    """Format a timestamp as a ``yyyyMM`` string, such as ``202002``."""
    day = to_date(column)
    return lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def _in_half_open_range(
    value: Column,
    start: date | None,
    end: date | None,
    to_literal: Callable[[date], Column],
) -> Column:
    condition = value.isNotNull() if start is None else value >= to_literal(start)
    return condition if end is None else condition & (value < to_literal(end))
