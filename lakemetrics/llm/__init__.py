"""Operators that prepare a text corpus for training language models.

They filter, deduplicate, scan, mix, tokenize and pack documents. Nothing else in the library
depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
