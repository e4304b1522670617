"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Documents are rows with an integer ``doc_id`` and a ``text``.
An operator reads only the columns that it documents, so extra columns may have any name: reports drop them, and
filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
