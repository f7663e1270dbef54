"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value and shipped with each job, so
executors need only NumPy, pandas, PyArrow, ``regex`` and ``xxhash``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
