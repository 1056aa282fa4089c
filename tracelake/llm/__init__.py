"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
