"""Nightly pipeline: append to the ledger, recompute yesterday, compute today, then report."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.clock import DAY, in_time_range
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.inputs import Inputs
from tallyhouse.jobs.daily import DAILY_TABLES, load_closing_balances, run_daily
from tallyhouse.jobs.exchange import with_monthly_ledger
from tallyhouse.jobs.report import run_report
from tallyhouse.jobs.status import logger, stage
from tallyhouse.operators.catalog import CachedCatalog
from tallyhouse.operators.grouping import union_by_name, union_and_sum
from tallyhouse.schemas import DAILY_SUMMARY
from tallyhouse.session import materialize, new_scratch_path
from tallyhouse.sources.files import Location
from tallyhouse.sources.parquet import PartitionedTable
from tallyhouse.store import Store

MEMBER_DAY_KEY = ["snapshot_date", "member_id"]


class _NightlyContext:
    """Lazily computed state shared by all run dates of one ``run_nightly`` call."""

    def __init__(self, inputs: Inputs, store: Store, run_dates: Sequence[date]):
        self.inputs = inputs.refreshed()
        self.store = store
        self.run_dates = sorted(run_dates)
        self._first_sums: dict[date, DataFrame] = {}
        self._sums: dict[date, DataFrame] = {}

    @cached_property
    def step_inputs(self) -> Inputs:
        """The monthly ledger and other daily inputs, with files validated and listed only once."""
        self.inputs.check(*DAILY_TABLES, record=self.store.checked)
        resolved = self.inputs.replacing(
            **{name: self.inputs[name] for name in DAILY_TABLES}
        )
        if len(self.run_dates) > 1:
            resolved = resolved.replacing(daily_summary=self._summary_by_day(resolved))
        inputs = with_monthly_ledger(resolved, self.store)
        inputs.catalog = CachedCatalog(inputs.__getitem__)
        return inputs

    @cached_property
    def new_entries(self) -> DataFrame:
        """The ledger entries loaded for these run dates. Requires a full scan of the ledger."""
        settings = self.inputs.settings
        first = self.run_dates[0]
        last = self.run_dates[-1]
        in_range = in_time_range(
            "loaded_at", settings.run_start(first - DAY), settings.run_start(last)
        )
        entries = self.inputs["account_log"].filter(in_range)
        return materialize(entries) if first < last else entries

    def _summary_by_day(self, inputs: Inputs) -> DataFrame:
        """Return the daily summary for these runs, partitioned by date for partition pruning.

        Otherwise three steps per run would each scan every date that shares a row group with the
        one they need.
        """
        spark = inputs.spark
        first = self.run_dates[0]
        last = self.run_dates[-1]
        table = PartitionedTable(
            spark, new_scratch_path(spark), DAILY_SUMMARY, "summary_date"
        )
        # The first run recomputes the previous day's snapshot, which needs the day before that.
        table.append(inputs.summary(first - 2 * DAY, last))
        return table.read_partitions(table.partitions())

    def first_sums(self, day: date) -> DataFrame:
        """Return closing totals per member for a snapshot that has just been computed.

        Its opening balances are the previous day's final closing balances, so the same aggregation
        also yields that day's totals.
        """
        totals = _sum_by_member(
            self.store.snapshots.read(day), day, "opening", "closing"
        )
        # A snapshot with merged readings no longer derives solely from the previous one.
        if not self.store.adjustments.has(day):
            self._first_sums[day] = totals
            if day - DAY in self._first_sums:
                # New members have no opening balance and must not appear in the previous day.
                existing_members = totals.filter("opening <> 0 OR funded > 0")
                self._sums[day - DAY] = existing_members.withColumns(
                    {"snapshot_date": lit(day - DAY), "closing": col("opening")}
                )
        return totals

    def holders(self, day: date) -> DataFrame:
        """Return a snapshot's members. Recomputing it in the same call changes only amounts."""
        return (
            self._first_sums[day] if day in self._first_sums else self.member_sums(day)
        )

    def member_sums(self, day: date) -> DataFrame:
        """Return net and positive-only closing totals per member for a finalized snapshot."""
        if day not in self._sums:
            wallets = load_closing_balances(self.inputs, self.store, day)
            self._sums[day] = _sum_by_member(wallets, day, "closing")
        return self._sums[day]

    def closings(self) -> DataFrame:
        """Return closing balances for all run dates, reusing cached member totals if available."""
        dates = self.run_dates
        not_recomputed = {
            day: df for day, df in self._first_sums.items() if day + DAY not in dates
        }
        cached_totals = not_recomputed | self._sums
        dfs = [df for day, df in cached_totals.items() if day in dates]
        uncached_dates = [day for day in dates if day not in cached_totals]
        if uncached_dates or not dates:
            dfs.append(self.store.snapshots.read(*uncached_dates))
        return union_by_name(*(df.select(*MEMBER_DAY_KEY, "closing") for df in dfs))


def _sum_by_member(
    wallets: DataFrame, day: date, amount_col: str, *other_cols: str
) -> DataFrame:
    """Sum snapshot columns by member; ``funded`` sums the positive values of ``amount_col``."""
    funded = total(amount_col, col(amount_col) > 0).alias("funded")
    sum_exprs = (total(name).alias(name) for name in (amount_col, *other_cols))
    totals = wallets.groupBy("member_id").agg(*sum_exprs, funded)
    return materialize(totals).withColumn("snapshot_date", lit(day))


def run_nightly(inputs: Inputs, store: Store, run_dates: Sequence[date]) -> DataFrame:
    """Run or resume the pipeline for each date in order, and compare initial and final balances.

    Returns one row per snapshot date and member with the closing total as first written and as
    currently stored, plus that run's report columns if the member was reported.
    """
    context = _NightlyContext(inputs, store, run_dates)
    for run_date in context.run_dates:
        _run_nightly_stages(context, run_date)

    final_closings = context.closings().withColumnRenamed("closing", "final_closing")
    closings = union_and_sum(
        MEMBER_DAY_KEY, store.first_closings.read(*run_dates), final_closings
    )
    reports = store.reports.read(
        *(run_date - DAY for run_date in run_dates)
    ).selectExpr(
        "report_date + 1 AS snapshot_date",
        "member_id",
        "wallet_total",
        "central_opening",
        "gap",
    )
    zero_filled = {
        name: coalesce_zero(name) for name in ("first_closing", "final_closing")
    }
    return closings.join(reports, MEMBER_DAY_KEY, "full").withColumns(zero_filled)


def _run_nightly_stages(context: _NightlyContext, run_date: date) -> None:
    """One run, which sees only the rows loaded before it starts.

    Each stage can safely be repeated, and is marked once it has finished.
    """
    store = context.store
    settings = context.inputs.settings
    yesterday = run_date - DAY
    as_of_inputs = context.step_inputs.as_known_at(settings.run_start(run_date))

    def roll_forward(day: date) -> None:
        run_daily(as_of_inputs, store, day, holders=context.holders(day - DAY))

    def recompute_yesterday() -> None:
        # The first snapshot of a series was rebuilt or imported, so it has no daily step to rerun.
        base_date = yesterday - DAY
        if base_date == settings.carried_date or store.snapshots.has(base_date):
            roll_forward(yesterday)

    def compute_today() -> None:
        roll_forward(run_date)
        totals = context.first_sums(run_date).selectExpr(
            *MEMBER_DAY_KEY, "closing AS first_closing"
        )
        store.first_closings.replace(totals, [run_date])

    def report_yesterday() -> None:
        balances = context.member_sums(yesterday).selectExpr(
            "member_id", "funded AS opening"
        )
        run_report(as_of_inputs, store, yesterday, balances)

    stages: dict[str, Callable[[], object]] = {
        "ledger": lambda: _append_ledger_entries(context, run_date),
        "redo": recompute_yesterday,
        "balances": compute_today,
        "report": report_yesterday,
    }
    for name, run_stage in stages.items():
        if _get_stage_marker(store, run_date, name).is_complete():
            logger.info("%s of %s: already finished", name, run_date)
        else:
            run_stage()
            _get_stage_marker(store, run_date, name).mark_complete()


def _append_ledger_entries(context: _NightlyContext, run_date: date) -> None:
    """Append entries loaded since the previous run, or all entries loaded so far on a first run."""
    store = context.store
    inputs = context.inputs
    watermark = None
    with stage(f"extend the monthly ledger for {run_date}"):
        if _get_stage_marker(store, run_date - DAY, "ledger").is_complete():
            inputs = inputs.replacing(account_log=context.new_entries)
            watermark = inputs.settings.run_start(run_date - DAY)
        as_of_inputs = inputs.as_known_at(inputs.settings.run_start(run_date))
        store.ledger.extend(
            as_of_inputs["account_log"], in_time_range("loaded_at", watermark)
        )


def _get_stage_marker(store: Store, run_date: date, stage_name: str) -> Location:
    return Location(
        store.spark, f"{store.path('nightly_runs')}/{run_date}/{stage_name}"
    )
