"""fjord: review cleaning, vector clustering and classification, and ego-network
graph preparation, written as Spark DataFrame jobs.

Every operator is a plain function from DataFrames to DataFrames, so it composes
with ``DataFrame.transform``. Jobs that save tables write them under the folder the
session names in ``spark.checkpoint.dir`` (see :mod:`fjord.session`).
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions this package hands to Python workers (Arrow batch steps) are shipped by
# value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
