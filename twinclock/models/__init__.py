"""Statistical models of lag, congestion, clock skew and mismatches."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so that executors do not need the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
