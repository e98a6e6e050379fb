"""Training, evaluation and inference for the regression models."""

import sys

from pyspark import cloudpickle

# All code that runs inside tasks is in this package. Pickle it by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
