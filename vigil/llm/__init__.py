"""Operators for preparing language-model training text.

Functions of this package travel to the executors by value, so a cluster
needs the third-party libraries they use but not this package on its path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
