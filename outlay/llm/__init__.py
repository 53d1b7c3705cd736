"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Predefined queries are in `queries`.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
