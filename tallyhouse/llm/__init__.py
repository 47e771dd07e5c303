"""Text corpus preprocessing for language model training.

The rest of the library does not depend on this package. Its operators take and return DataFrames.
Those that add columns replace input columns of the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
