"""Monitoring, evaluation and dataset preparation for machine-learning models, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
