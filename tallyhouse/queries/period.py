"""Dates and plans for the standard reconciliation period."""

from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.functions.clock import DAY
from tallyhouse.inputs import Inputs
from tallyhouse.plans.daily import DailyRun
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.settings import Settings

REBUILD_CUTOFF = date(2020, 3, 7)
# The first activity date after the carried-over snapshot, and the snapshot dates that follow it.
REPORT_DATE = Settings.carried_date
FIRST_SNAPSHOT_DATE = REPORT_DATE + DAY
LAST_SNAPSHOT_DATE = date(2020, 3, 16)
FIRST_DAILY_RUN = Settings().run_start(FIRST_SNAPSHOT_DATE)
# Date range of the payouts disputed with the providers (end exclusive).
DISPUTED_PERIOD = (date(2020, 2, 23), date(2020, 3, 2))


def run_standard_rebuild(spark: SparkSession, data_dir: str) -> Rebuild:
    """Return the rebuild plan from the raw capture up to ``REBUILD_CUTOFF``."""
    return Rebuild.of(Inputs(spark, data_dir), REBUILD_CUTOFF)


def run_first_day(spark: SparkSession, data_dir: str) -> DailyRun:
    """Return the daily run from the carried-over snapshot to ``FIRST_SNAPSHOT_DATE``."""
    return DailyRun.from_carried(Inputs(spark, data_dir), FIRST_SNAPSHOT_DATE)


def run_first_week(spark: SparkSession, data_dir: str) -> DailyRun:
    """Return the multi-day run from the carried-over snapshot to ``LAST_SNAPSHOT_DATE``."""
    return DailyRun.from_carried(Inputs(spark, data_dir), LAST_SNAPSHOT_DATE)
