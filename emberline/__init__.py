"""Predict wildfire severity from weather data on Spark: prepare, profile, train, evaluate and score."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers used inside tasks are serialized with them. Executors
# then need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
