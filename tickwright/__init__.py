"""tickwright: market-tick analytics on Spark tables and Structured Streaming feeds.

Operators live in :mod:`tickwright.operators`, column helpers in
:mod:`tickwright.functions`, readers and writers in :mod:`tickwright.sources`,
streaming jobs in :mod:`tickwright.streaming`, and ready-made named jobs over a
data set folder in :mod:`tickwright.plans`.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions that run inside tasks (record and keyed strategies, stepwise
# compounding, streaming state functions) are shipped by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
