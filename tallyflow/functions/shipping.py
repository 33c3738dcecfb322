"""Make library functions usable inside Python workers.

Grouped pandas functions are pickled and run in Python worker processes,
which may not have this package on their path (a cluster's executors
usually don't). Registering a module here pickles its functions by value,
so the worker needs only pandas and PySpark.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
