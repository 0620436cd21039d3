"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text`` and read only the columns they specify, so extra columns never
cause name collisions. Null text is treated as empty, text is never truncated, and empty input yields empty output.
Each operator documents how it handles duplicate rows and null ids. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
