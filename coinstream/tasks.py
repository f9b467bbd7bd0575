"""Make functions that run inside Spark tasks independent of how the package is installed.

Functions handed to ``mapInPandas`` or ``applyInPandasWithState`` are pickled and sent to
Python workers. Registering their module for pickling by value ships the code itself, so the
workers need no copy of this package on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[name])
