"""hostlens: host telemetry analytics on Spark.

Reads nested metric samples and collector posts, validates and flattens them,
cleans each agent's series, derives time-series features, and builds the
tables behind forecasting, anomaly scoring, dashboards and the model registry.
Every operator takes and returns Spark DataFrames.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so pandas UDFs and
# grouped functions run on executors that do not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["config"]
