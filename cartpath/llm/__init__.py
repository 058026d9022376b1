"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library imports this package. See `README.md` in this directory for details on each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
