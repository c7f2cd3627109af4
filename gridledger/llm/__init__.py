"""Preparing text and vectors for training: search, deduplication, filtering, mixing and packing."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are sent whole, so executors need only Spark's own Python packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
