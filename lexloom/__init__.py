"""Index and search large text collections with Spark DataFrames.

Documents are indexed into a few Parquet tables. Queries are rows of a table, and a whole batch is
evaluated with one join, one aggregation and one top-k. See README.md for an overview.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
