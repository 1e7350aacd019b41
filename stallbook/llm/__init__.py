"""Operators that turn raw text into training data for language models.

Each module contains one operator or a shared helper; ``queries`` applies the operators
to a directory of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
