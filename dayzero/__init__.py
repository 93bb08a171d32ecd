"""Measure the impact of one-day promotions across all campaigns at once with Spark."""

import sys

from pyspark import cloudpickle

from dayzero.settings import Settings
from dayzero.sources.tables import Tables
from dayzero.sources.workspace import run_scope
from dayzero.study import Study

__all__ = ["Settings", "Study", "Tables", "run_scope"]

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
