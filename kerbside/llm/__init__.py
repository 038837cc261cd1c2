"""Training corpus preparation: filtering, deduplication, mixing, archiving and sharding.

Operators take a DataFrame of documents with the columns `doc_id` and `text`. Each provides a report
with one row per input row. Operators that select rows also provide a filter, which returns the
retained rows with all their columns. Other input columns may have any name: reports omit them and
filters pass them through unchanged. Null text is always treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
