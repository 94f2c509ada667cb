"""Turn periodic full snapshots into clean current-state tables with Spark.

Brazil's public company registry is the built-in configuration. To add any other keyed, delimited
export, declare a :class:`TableSpec`.
"""

import sys

from pyspark import cloudpickle

from registry_lake.dataset import Dataset
from registry_lake.lake import Lake, Run
from registry_lake.plans.monthly import refresh
from registry_lake.registry import ESTABLISHMENTS, MUNICIPALITIES, REGISTRY, TAX_REGIMES
from registry_lake.spec import TableSpec

# Pickle executor-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ESTABLISHMENTS",
    "MUNICIPALITIES",
    "REGISTRY",
    "TAX_REGIMES",
    "Dataset",
    "Lake",
    "Run",
    "TableSpec",
    "refresh",
]
