"""LLM training data preparation: text extraction, filtering, deduplication and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its code without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
