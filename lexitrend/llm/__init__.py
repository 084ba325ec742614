"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks get the functions of this package with the job, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
