"""Price monitoring on Spark: compute windowed averages from quotes and raise alarms on deviations."""

import sys

from pyspark import cloudpickle

from tickwarden.rules import DEFAULT_RULES, WindowRule

__all__ = ["DEFAULT_RULES", "WindowRule"]

# Pickle the few executor-side functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
