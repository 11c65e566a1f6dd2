"""NumPy kernels that run inside Spark tasks, for computations that SQL cannot express.

Spark partitions, sorts and shuffles their input. Kernels import nothing else from this library and
are pickled by value with the task, so executors only need NumPy and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
