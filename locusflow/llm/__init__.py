"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, they take a DataFrame with the columns ``doc_id`` (an integer) and
``text``, and read no other column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
# Modules referenced by task code are pickled whole, so must not import the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
