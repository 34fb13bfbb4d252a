"""Spark library for cleaning tables and raw JSON feeds, then training and evaluating models on them."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that executor-side helpers are serialized with each task. Executors need NumPy,
# pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
