"""Making the Python code of Arrow UDFs available to Python workers.

Functions that run inside ``applyInPandas`` / ``mapInPandas`` are normally pickled by
reference, which needs this package installed on every executor. Registering their
module for pickling by value sends the function code with the task instead, so the
jobs also run where only the driver has the package on its path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_to_workers(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
