"""Operators that prepare a text corpus for training language models.

All operators treat null text as an empty string and return an empty result for empty input. When an
operator adds columns, it replaces input columns of the same name and passes the others through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
