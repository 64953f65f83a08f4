"""Executor-side Python helpers for per-file operations and schemaless JSON.

These modules import nothing from the rest of the library and are pickled by value with the tasks,
so executors need only pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
