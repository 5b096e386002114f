"""City analytics on PySpark: from raw files and feeds to tables, reports and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
