"""Port-call analytics on Spark: clean and join berth records, profile them, impute gaps,
train and evaluate berth-time regressors, and explain their predictions."""

import sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside Python workers (pandas batch
# functions of mapInPandas / applyInPandas) are shipped by value, so executors
# need only PySpark and its usual dependencies, not an installed copy of the package.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
