"""NumPy distance kernels for clustering that operate on Arrow batches inside Spark tasks.

Spark interprets array lambdas element by element, which makes them many times slower than NumPy
for this work. These modules are pickled by value, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
