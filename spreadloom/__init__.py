"""Credit-spread and interest-rate analytics over many panels of time series, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
