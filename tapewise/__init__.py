"""Price signals, threshold trading and trade-ledger reports for Spark batch and streaming jobs."""

import sys

from pyspark import cloudpickle

# Pickle the functions that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
