"""Operators that turn a corpus of documents into training data: scans, filters, deduplication, mixing and packing.

Each operator reads only the specified columns, so other columns may have any name. Filters return
the input columns unchanged; all other operators return ``doc_id`` plus their own output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
