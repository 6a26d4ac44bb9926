"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. It is pickled by value with each task, so
executors need its third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
