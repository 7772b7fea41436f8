"""Operators that turn raw text, pages and embeddings into training data for language models.

Nothing else in the library depends on this package. Each operator reads only the columns listed in
its docstring, so extra columns never affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
