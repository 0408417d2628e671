"""Operators that prepare a text corpus for training language models.

Most take a DataFrame with ``doc_id`` and ``text`` columns; ``queries`` applies them to a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
