"""Kernels that process Arrow batches in Python workers.

Kernels are pickled by value and shipped with each task, so executors do not need this package installed. They must not
import anything from it other than kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
