"""Operators that prepare text corpora for training language models.

Spark handles partitioning, shuffles and joins. Within each task, text is processed as flat NumPy
arrays in chunks of bounded size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
