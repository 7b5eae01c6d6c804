"""Convert spreadsheet exports of stock and fund indicators into validated, keyed Spark tables."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so the package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
