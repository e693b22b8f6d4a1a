"""Event analytics for click, login, order and sensor feeds, on Spark tables and streams."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
