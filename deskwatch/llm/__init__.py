"""Operators that prepare a text corpus for training language models. See this package's README."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
