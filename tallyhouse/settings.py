"""Deployment settings that stay constant across runs."""

import json
from dataclasses import dataclass, fields
from datetime import date, datetime, time


@dataclass(frozen=True)
class Settings:
    """Fixed dates and conventions of the platform. Run dates are passed as job arguments.

    Attributes:
        captured_from: Start of the window in which wallet readings are trusted.
        captured_to: Inclusive end of that window. A rebuild must not end earlier.
        rebuild_start: First date of the payouts and registrations included in a rebuild.
        ledger_start: First ledger date searched for a central balance.
        carried_date: Date of the snapshot provided as the ``carried_balances`` table.
        feed_offset_hours: Hours by which the providers' clock lags the platform's.
        daily_run_hour: Hour of the day at which the daily job starts.
        report_size: Number of members listed in each daily gap report.
    """

    captured_from: datetime = datetime(2020, 2, 20)
    captured_to: datetime = datetime(2020, 3, 7)
    rebuild_start: date = date(2020, 2, 15)
    ledger_start: date = date(2020, 2, 1)
    carried_date: date = date(2020, 3, 9)
    feed_offset_hours: int = 8
    daily_run_hour: int = 6
    report_size: int = 100

    @property
    def first_rebuilt_day(self) -> date:
        """The earliest date on which a wallet could have been captured or opened."""
        return min(self.rebuild_start, self.captured_from.date())

    def run_start(self, run_date: date) -> datetime:
        """Return the start time of the daily job on ``run_date``."""
        return datetime.combine(run_date, time(self.daily_run_hour))

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse JSON overrides of the default settings. Dates and timestamps use ISO format."""
        field_types = {field.name: field.type for field in fields(cls)}
        overrides = json.loads(text)
        unknown_keys = sorted(overrides.keys() - field_types.keys())
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        parsers = {datetime: datetime.fromisoformat, date: date.fromisoformat, int: int}
        return cls(
            **{
                name: parsers[field_types[name]](value)
                for name, value in overrides.items()
            }
        )
