"""salesframe: order-line sales analytics on Spark.

Cleans raw order-line extracts into a typed fact table, loads it repeatably,
and computes the sales analyses, dashboard measures and datasets, data
quality profiles and feed ingestion jobs as Spark DataFrame plans.

Layout:

* ``functions`` -- Column builders: money arithmetic, dates, cell typing, measures.
* ``operators`` -- DataFrame -> DataFrame building blocks: cleaning, ranking,
  slicing, profiling.
* ``sources``   -- readers and writers: Parquet tables, CSV text, JDBC.
* ``plans``     -- the analyses, dashboard datasets and loads, one function each.
* ``streaming`` -- the order feed: stream intake, quarantine, upserts.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (the CSV splitter, the per-order state of
# the running totals) is shipped with the task by value, so executors need
# no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
