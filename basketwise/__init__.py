"""Product recommendations for a retail chain, from point-of-sale exports to offers, on Apache Spark.

``functions``  column expressions and small array helpers
``sources``    schemas, readers, atomic writers and model persistence
``operators``  DataFrame-to-DataFrame transformations
``jobs``       batch jobs that take paths; each is also a subcommand of ``python -m basketwise``
``streaming``  Structured Streaming jobs that keep tables up to date
``plans``      predefined queries over a directory containing the standard tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
