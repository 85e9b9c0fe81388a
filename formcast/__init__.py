"""Basketball form features and points forecasts on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so helpers are serialized with each task and the
# package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
