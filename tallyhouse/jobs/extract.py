"""Extract job: fetch the one-off wallet readings, apply corrections and write the result."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.inputs import Inputs
from tallyhouse.jobs.status import stage
from tallyhouse.operators.wallets import apply_corrections, get_period_readings
from tallyhouse.session import force_evaluation
from tallyhouse.store import Store

EXTRACT_TABLES = ("wallet_snapshot", "balance_corrections")


def run_extract(
    inputs: Inputs, store: Store, captured_from: date, captured_to: date
) -> DataFrame:
    """Write and return the corrected readings for a capture period (both dates inclusive).

    A single Spark job reads and writes the rows; if either fails, the previous extract is kept.
    Every run starts from the source, so corrections are never applied twice.
    """
    with stage("fetch wallet readings"):
        inputs.check(*EXTRACT_TABLES, record=store.checked)
        readings = get_period_readings(
            inputs["wallet_snapshot"], captured_from, captured_to
        )
        corrected = apply_corrections(readings, inputs["balance_corrections"])
        try:
            result = store.readings.replace(corrected)
        except Exception as error:
            # Attribute the failure to the write stage only if the read succeeds on its own.
            force_evaluation(corrected)
            result = error
    with stage("write wallet readings"):
        if isinstance(result, Exception):
            raise result
        return result
