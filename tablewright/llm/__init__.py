"""Operators for building language-model training corpora: filters, de-duplication,
scoring, sharding and packing of large document tables."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so workers need not be
# able to import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
