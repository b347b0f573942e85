"""Ship Python task code with the job.

Functions that run inside Spark tasks (grouped-map and cogroup bodies) are
pickled by value, so executors need numpy, pandas and pyarrow but not an
installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    """Pickle functions of module ``name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[name])
