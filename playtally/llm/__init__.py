"""Text corpus preparation for LLM training: filtering, deduplication, scoring and mixing.

Operators take a DataFrame with `doc_id` and `text` and ignore its other columns. Spark handles
scans, aggregations and joins; NumPy processes bounded-size batches within each task.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
