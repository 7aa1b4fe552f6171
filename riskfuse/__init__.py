"""Spark jobs that combine weather, population and map data into urban vulnerability indices."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow UDF helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
