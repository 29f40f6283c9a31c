"""Turn the execution logs of a conversational bot into typed events, fact tables and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so that executors can run its Python helpers without installing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
