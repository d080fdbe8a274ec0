"""Bedside observation monitoring on Apache Spark.

Readings arrive as nested JSON messages. The library decodes them, stores the critical ones in a
table, embeds those for vector search, and reports on patients, monitors and message quality.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the NumPy helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
