"""Operators that prepare text corpora for language-model training, one module each."""

import sys

from pyspark import cloudpickle

# Task functions travel with the code they use, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
