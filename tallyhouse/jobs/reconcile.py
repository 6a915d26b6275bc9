"""Resumable reconciliation pipeline: extract, rebuild, first daily step and report."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import DAY
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.daily import DAILY_TABLES, run_daily
from tallyhouse.jobs.extract import EXTRACT_TABLES, run_extract
from tallyhouse.jobs.rebuild import REBUILD_TABLES, run_rebuild
from tallyhouse.jobs.report import run_report
from tallyhouse.jobs.status import logger
from tallyhouse.store import Store


class _Stage(NamedTuple):
    name: str
    completed_at: Callable[[], int | None]
    run: Callable[[], object]


def run_reconciliation(
    inputs: Inputs, store: Store, cutoff: date, start_over: bool = False
) -> DataFrame:
    """Run the pipeline from the raw tables to the stored report for ``cutoff``.

    Each stage reads the previous stage's output. A stage is up to date if its output is complete
    and no older than the previous stage's, and the run resumes at the first stage that is not.
    ``start_over`` reruns every stage, which is required after the inputs or settings change.

    Returns the report, with each member's total wallet closing balance at the end of the day.
    """
    settings, next_day = inputs.settings, cutoff + DAY
    inputs.check(*EXTRACT_TABLES, *REBUILD_TABLES, *DAILY_TABLES, record=store.checked)
    stages = [
        _Stage(
            "extract",
            store.readings.completed_at,
            lambda: run_extract(
                inputs, store, settings.captured_from, settings.captured_to
            ),
        ),
        _Stage(
            "rebuild",
            lambda: store.snapshots.completed_at(cutoff),
            lambda: run_rebuild(inputs, store, cutoff, store.readings.read()),
        ),
        _Stage(
            "daily step",
            lambda: store.snapshots.completed_at(next_day),
            lambda: run_daily(inputs, store, next_day),
        ),
        _Stage(
            "report",
            lambda: store.report_history.completed_at(cutoff),
            lambda: run_report(inputs, store, cutoff, store.snapshots.read(next_day)),
        ),
    ]
    for stage in stages if start_over else _get_pending_stages(stages):
        stage.run()
    return _with_wallet_closing(
        store.reports.read(cutoff), store.snapshots.read(next_day)
    )


def _get_pending_stages(stages: list[_Stage]) -> list[_Stage]:
    upstream_completed_at = 0
    for index, stage in enumerate(stages):
        completed_at = stage.completed_at()
        if completed_at is None or completed_at < upstream_completed_at:
            return stages[index:]
        logger.info("%s: already finished", stage.name)
        upstream_completed_at = completed_at
    return []


def _with_wallet_closing(report: DataFrame, snapshot: DataFrame) -> DataFrame:
    closings = (
        snapshot.join(report, "member_id", "left_semi")
        .groupBy("member_id")
        .agg(total("closing").alias("wallet_closing"))
    )
    return report.join(closings, "member_id", "left").select(
        *report.columns, coalesce_zero("wallet_closing").alias("wallet_closing")
    )
