"""Operators that prepare a text corpus for training language models.

Nothing else in playtally depends on this package. ``playtally.llm.queries`` applies each operator
to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
