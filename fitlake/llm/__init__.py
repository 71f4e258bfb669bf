"""Operators for preparing text corpora for language-model training.

Their code travels to the executors with each job, so executors need not have the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
