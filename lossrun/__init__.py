"""Insurance-claims analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy functions that run inside tasks are serialised with them, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
