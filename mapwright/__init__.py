"""Relational and spatial analytics on Spark DataFrames.

``functions`` contains Column expressions, ``operators`` contains DataFrame transformations,
``sources`` reads and writes files and tables, ``plans`` contains the batch jobs and ``streaming``
the incremental jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers used in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
