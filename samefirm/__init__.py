"""Business record linkage on Spark: match records that describe the same firm across sources."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
