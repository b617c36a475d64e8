"""Spark jobs that geocode hotels and enrich them with daily temperatures."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few functions that run in Python workers, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
