"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package with each job and need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
