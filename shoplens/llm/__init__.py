"""Operators that prepare text corpora for language-model training.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text`` and any
further columns) and returns a DataFrame.  ``jobs`` holds one job per operator
over stored tables.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Python workers need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
