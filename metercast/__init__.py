"""Hourly energy forecasting for many properties at once, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors need only NumPy,
# pandas and PyArrow and don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
