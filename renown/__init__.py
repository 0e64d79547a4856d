"""Product-reputation analytics on Apache Spark.

Builds a product catalog from saved shop pages, collects video comments about the products,
classifies them as positive or negative, and reports where each product is liked and why.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used in Python tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
