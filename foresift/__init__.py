"""Foresift: Spark data pipelines for predictive modelling.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` estimators, and
``sources`` readers and writers. ``plans`` and ``streaming`` compose them into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need numpy, pandas and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
