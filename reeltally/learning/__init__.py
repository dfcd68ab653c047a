"""Digit classifier training and scoring, distributed by Spark and computed in numpy per task."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed, only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
