"""Preparing text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent whole, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
