"""Spark jobs for drug-response classification from gene counts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value, so executors only need numpy, pandas and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
