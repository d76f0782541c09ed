"""Text extraction from web archives and document folders on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with each task and the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
