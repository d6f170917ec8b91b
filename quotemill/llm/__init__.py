"""Operators for preparing large text corpora: filters, near-duplicate removal, extraction and tokenising.

Functions of this package travel to Spark's Python workers by value, so the
workers run them even where the package is not installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
