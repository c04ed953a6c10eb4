"""Operators that turn a raw text corpus into training data for a language model.

Each module implements one DataFrame operator; ``jobs`` applies them to the tables in a directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
