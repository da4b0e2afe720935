"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and a ``*_job(spark, folder)``
function that applies it to a whole table under ``folder``. Functions that run inside tasks
are shipped by value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
