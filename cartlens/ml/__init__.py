"""Feature preparation, models and model evaluation.

This package is pickled by value and shipped with each task, so executors need NumPy and Arrow but not
``cartlens`` itself. Code that runs on executors must therefore not depend on the rest of ``cartlens``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
