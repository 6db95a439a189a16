"""PySpark warehouse loads, ledger posting, risk analytics and reporting for a loan marketplace."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
