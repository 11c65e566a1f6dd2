"""Kernels that run inside Spark tasks, on bounded batches that Spark has partitioned and sorted.

They import only other kernels and are pickled by value with the task, so this library does not need
to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
