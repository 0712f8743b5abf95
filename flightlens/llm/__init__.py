"""Text corpus preparation for language model training: filtering, deduplication and encoding."""

import sys

from pyspark import cloudpickle

# Pickle functions and models by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
