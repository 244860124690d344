"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames, with its defined
results for nulls, empty texts and repeated rows in the docstrings;
``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so that workers need no
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
