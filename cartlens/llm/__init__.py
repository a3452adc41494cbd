"""Corpus preparation for language-model training: filtering, deduplication, tokenization and sharding.

This package is pickled by value and shipped with each task, so executors need its third-party
dependencies but not ``cartlens`` itself. Executor-side code therefore must not use the rest of
``cartlens``, and broadcast variables must hold only built-in, NumPy and Arrow values.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
