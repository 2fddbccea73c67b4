"""Functions that run in Python workers on Arrow batches that Spark has partitioned and sorted.

They are pickled by value with each task, so executors do not need the package installed. These modules may
therefore import each other, but nothing else from the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
