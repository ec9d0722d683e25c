"""Operators that prepare a text corpus for training a language model.

They take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Operators that return input
rows preserve all other columns, regardless of name, and overwrite any with the same name as a column they add.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
