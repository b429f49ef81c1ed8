"""Text corpus preparation for LLM training: scanning, deduplication, mixing and tokenization.

Operators take a DataFrame and the names of its id and text columns. They read only those columns,
which prevents column name collisions, and return the id as ``doc_id``.
Ids are integers, and rows with the same id are assumed to be duplicates.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
