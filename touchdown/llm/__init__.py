"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the task: workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
