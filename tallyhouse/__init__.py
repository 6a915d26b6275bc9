"""Spark jobs for wallet and ledger reconciliation on a gaming platform."""

import sys

from pyspark import cloudpickle

from tallyhouse.inputs import Inputs
from tallyhouse.settings import Settings
from tallyhouse.store import Store

__all__ = ["Inputs", "Settings", "Store"]

# Pickle helpers by value so they ship with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
