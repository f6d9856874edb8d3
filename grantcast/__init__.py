"""Grantcast: predict which access requests will be granted, on Spark.

The package builds features from high-cardinality categorical codes, tunes classifiers by
cross-validated ROC AUC, and writes a grant probability for every request.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
