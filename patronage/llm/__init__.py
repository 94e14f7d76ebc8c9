"""Operators that turn raw text into training data for language models.

Each operator takes a DataFrame and the names of its input columns, and is unaffected by any other columns.
Operators that compare documents use the ID as the document key: rows that share an ID must be duplicates and are
counted once, and rows with a null ID are dropped. Row-wise operators return every row.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
