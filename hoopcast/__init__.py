"""Basketball matchup analytics on Spark: from game results to win probabilities."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run on executors by value, so this package
# does not have to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
