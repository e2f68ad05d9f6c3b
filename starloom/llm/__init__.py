"""Operators that prepare text for training language models.

Functions of this package travel to the executors by value, so a cluster needs
only numpy, pyarrow and the tokenizer libraries on its workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
