"""Operators that prepare text and embeddings for training language models.

Each operator selects only the specified input columns, so other columns never collide with its internal column
names. IDs are integers. Nothing else in kerbflow imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party libraries installed, not kerbflow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
